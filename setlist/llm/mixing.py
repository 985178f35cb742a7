"""Mixing sources to target weights, by a splitting tree over blocks of documents.

Every source is dealt into blocks of about equal size by a hash of its
documents, so their order is random.  A target above the size of a source
repeats its blocks; the last pass takes blocks, and then documents, up to the
target, and cuts one document there.

The blocks are divided among output shards by a tree.  At each node a
multivariate hypergeometric draw decides how many blocks of each source go to
the left half of the shards; the rest go right.  So every shard gets a random
sample of the whole mix, of one size, and all quotas are met exactly.  Draws
are seeded by their node: a task walks only to its own shards, and a task that
is repeated draws the same.  No document is moved to plan the mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from setlist.llm.batches import prepare

MOST_PASSES = 3
BLOCK_WORDS = 1 << 16
SHARD_WORDS = 1 << 24
GROUPED_BLOCKS = 4096

_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def share_out(sizes: DataFrame, weights: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Targets of all sources, which add up to the sum of their sizes.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and ``weight``.  Each source gets words in proportion to its weight, but at
    most ``most_passes`` times its size; what is above goes to the others by
    weight.  Sources without a positive weight get nothing.  Adds ``weight``
    and ``target``.
    """
    given = weights.select(F.col("source").alias("named"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    known = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    limit = (F.col("source_size") * most_passes).cast("double")
    # With the sources that stop first in front, the common level is the highest that any prefix of stopped ones leaves.
    order = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "source")
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = F.try_divide(rest, F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levelled = known.withColumn("level", level)
    highest = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levelled.select("source", "source_size", "weight", F.least(limit, F.greatest(highest, F.lit(0.0)) * F.col("weight")).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, first: int, last: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Divide ``quotas`` among ``shards``; yields each shard from ``first`` to ``last`` with the start and number of its blocks."""
    total = int(quotas.sum())
    nodes = [(0, shards, quotas, np.zeros_like(quotas))]
    while nodes:
        low, high, counts, starts = nodes.pop()
        if high <= first or low > last:
            continue
        if high - low == 1:
            yield low, starts, counts
            continue
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric
        left = draw(counts, total * middle // shards - total * low // shards, method="marginals")
        nodes += [(middle, high, counts - left, starts + left), (low, middle, left, starts)]


def _shares(quotas: np.ndarray, shards: int, seed: int):
    def share(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:  # a range: its shards follow each other
            for shard, starts, counts in split_quotas(quotas, shards, int(frame["id"].min()), int(frame["id"].max()), seed):
                found = np.flatnonzero(counts)
                yield pd.DataFrame({"shard": shard, "number": found, "start": starts[found], "blocks": counts[found]})

    return share


def _running_words(blocks: DataFrame) -> DataFrame:
    """Add ``before``, the words of all earlier blocks of the source, by groups of blocks, so that no task sums a whole source."""
    group = F.floor(F.col("block") / GROUPED_BLOCKS)
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("words").over(earlier("number", "at").orderBy("block")), F.lit(0))
    groups = blocks.groupBy("number", group.alias("at")).agg(F.sum("words").alias("words")).select(
        "number", "at", F.coalesce(F.sum("words").over(earlier("number").orderBy("at")), F.lit(0)).alias("earlier")
    )
    return blocks.withColumn("at", group).withColumn("inside", inside).join(groups, ["number", "at"]).select(
        "number", "block", "words", (F.col("earlier") + F.col("inside")).alias("before")
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, most_passes: int = MOST_PASSES, block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS, seed: int = 0,
) -> DataFrame:
    """Plan a mix as large as ``docs`` in which sources have the given ``weights``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has one row
    for each source, null included, and is small, as someone chose the weights.
    Returns one row per input row: ``doc`` (the row), ``size`` in words,
    ``source_size``, ``target`` and ``takes``, an array of ``pass``, ``shard``
    and ``words`` with one element for each time the mix takes the document.
    ``words`` is its size, but for one document of a source that is cut to meet
    the target.  Null texts have no words and aren't taken.  Repeated rows are
    documents of their own.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.struct("*").alias("doc"), count_words(F.col("text")).alias("size"), "source", F.xxhash64("doc_id", "text").alias("key"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    size = F.greatest("source_size", F.lit(1))
    passes = F.floor(F.col("words") / size)
    sources = (
        share_out(sizes, weights, most_passes)
        .withColumn("words", F.round("target").cast("long"))
        .select(
            "*", (F.row_number().over(Window.orderBy("source")) - 1).alias("number"), passes.alias("passes"),
            (F.col("words") - passes * F.col("source_size")).alias("rest"), F.ceil(size / block_words).alias("n_blocks"),
        )
        .drop("words").checkpoint()
    )
    named = F.broadcast(sources.withColumnRenamed("source", "named"))
    dealt = rows.join(named, F.col("source").eqNullSafe(F.col("named"))).withColumn("block", F.pmod("key", "n_blocks"))

    # The last pass of a source ends inside one block, and there inside one document.
    blocks = _running_words(dealt.groupBy("number", "block").agg(F.sum("size").alias("words")))
    last = (
        blocks.join(sources.select("number", "rest"), "number").filter(F.col("before") < F.col("rest"))
        .groupBy("number").agg(F.max(F.struct("block", (F.col("rest") - F.col("before")).alias("rest"))).alias("last"))
        .select("number", F.col("last.block").alias("last_block"), F.col("last.rest").alias("last_rest")).checkpoint()
    )
    in_order = Window.partitionBy("number").orderBy("key")
    ends = (
        dealt.join(F.broadcast(last), "number").filter(F.col("block") == F.col("last_block"))
        .groupBy("number", "key").agg(F.sum("size").alias("of"), F.first("last_rest").alias("last_rest"))
        .withColumn("left", F.col("last_rest") - F.sum("of").over(in_order) + F.col("of"))
        .filter("left > 0").groupBy("number").agg(F.max(F.struct("key", "left", "of")).alias("end"))
    )
    border = last.join(ends, "number", "left")

    taken = sources.join(last, "number", "left").select(
        "number", "source_size", (F.col("passes") * F.col("n_blocks") + F.coalesce(F.col("last_block") + 1, F.lit(0))).alias("blocks")
    ).orderBy("number").collect()
    quotas = np.array([row["blocks"] for row in taken], np.int64)
    shards = max(1, -(-sum(row["source_size"] for row in taken) // shard_words))
    drawn = spark.range(shards).mapInPandas(_shares(quotas, shards, seed), "shard long, number int, start long, blocks long")
    place = F.explode(F.sequence("start", F.col("start") + F.col("blocks") - 1)).alias("place")
    placed = (
        drawn.select("shard", "number", place).join(F.broadcast(sources.select("number", "n_blocks")), "number")
        .select("number", (F.col("place") % F.col("n_blocks")).alias("block"), F.struct(F.floor(F.col("place") / F.col("n_blocks")).alias("pass"), "shard").alias("take"))
        .groupBy("number", "block").agg(F.sort_array(F.collect_list("take")).alias("places"))  # one for each pass
    )
    cut = (
        F.when((F.col("block") < F.col("last_block")) | (F.col("key") < F.col("end.key")), F.col("size"))
        .when(F.col("key") == F.col("end.key"), F.least(F.col("size"), F.expr("size * end.left div greatest(end.of, 1)")))
        .otherwise(0)
    )
    take = lambda t: F.struct(t["pass"].alias("pass"), t["shard"].alias("shard"), F.when(t["pass"] < F.col("passes"), F.col("size")).otherwise(cut).alias("words"))
    takes = F.filter(F.transform("places", take), lambda t: t["words"] > 0)
    return (
        dealt.join(placed, ["number", "block"], "left").join(F.broadcast(border), "number", "left")
        .select("doc", "size", "source_size", "target", F.coalesce(takes, F.array().cast("array<struct<pass:bigint,shard:bigint,words:bigint>>")).alias("takes"))
    )


def first_words(texts: pd.Series, words: pd.Series) -> pd.Series:
    """The texts up to the end of a word; null texts stay null."""
    def cut(text: str | None, count: int) -> str | None:
        return text and text[:max((m.end() for m in islice(re.finditer(_WORD, text), int(count))), default=0)]

    return pd.Series([cut(*pair) for pair in zip(texts, words)], dtype=object)


def write_mix(mixed: DataFrame, folder: str) -> DataFrame:
    """Write the documents of a planned mix to a new folder, one partition for each shard, shuffled inside it.

    Returns the written table: ``shard``, ``pass`` and ``doc``, the row, whose
    text is cut if the mix takes only a part of it.
    """
    taken = mixed.select("doc", "size", F.explode("takes").alias("take"))
    is_part = F.col("take.words") < F.col("size")
    part = pandas_udf(first_words, "string")(F.when(is_part, F.col("doc.text")), "take.words")
    rows = taken.select("take.shard", "take.pass", F.col("doc").withField("text", F.when(is_part, part).otherwise(F.col("doc.text"))).alias("doc"))
    order = F.xxhash64("doc.doc_id", "pass", "shard")
    rows.repartition("shard").sortWithinPartitions("shard", order).write.partitionBy("shard").parquet(folder)
    return mixed.sparkSession.read.parquet(folder)
