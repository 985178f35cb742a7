"""Passages that repeat across documents, by relative Lempel-Ziv parsing.

The corpus is its own reference.  Every text is cut into blocks whose borders
depend only on the words around them, so equal passages are cut alike wherever
they stand; a block is filed under its seed, the 24 words with the least
hash.  The index holds, for every block, the least document that has it, and the
place there.  A document is then parsed greedily: a factor starts at a block
found in the reference and goes on for as long as the next block follows there
too.  So a document is a list of factors, each a passage of an earlier
document, and of words that none has.  Where a passage starts, ends or is
edited, the block is unknown although its seed is not; there, at the borders of
the factors, every window of words is looked up on its own.  No repeated window is missed, since
equal windows share their seed.

The index is a shuffled table with one row per block, about one for every
fourteen words.  Only texts with border blocks or repeats are read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from setlist import workspace
from setlist.llm.batches import prepare
from setlist.llm.membership import split_by_id
from setlist.llm.words import RunHashes, word_hashes

SEED_WORDS = 24
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def blocks(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of a text into blocks: first and last window, hash of the seed, hash of all words."""
    windows = len(hashes) - window + 1
    if windows < 1:
        none = np.empty(0, np.int64)
        return none, none, none, none
    runs = RunHashes(hashes)
    seeds = runs.every(SEED_WORDS)
    span = window - SEED_WORDS + 1
    least = np.concatenate([
        np.lib.stride_tricks.sliding_window_view(seeds[at:at + 65536 + span - 1], span).argmin(axis=1) + at
        for at in range(0, windows, 65536)
    ]) + np.arange(windows) % 65536
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], windows) - 1
    words = runs.between(first, last + window) + (last - first).astype(np.uint64)
    return first, last, seeds[least[first]].view(np.int64), words.view(np.int64)


def _block_finder(window: int):
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [blocks(word_hashes((text or b"").split()), window) for text in texts]
        return pd.DataFrame(
            [(first.astype(np.int32), last.astype(np.int32), seed, block) for first, last, seed, block in rows],
            columns=["first", "last", "seed", "block"],
        )

    return pandas_udf(find, "first array<int>, last array<int>, seed array<long>, block array<long>")


def _border_windows(window: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for doc_id, text, borders in zip(frame["id"], frame["text"], frame["borders"]):
                runs = RunHashes(word_hashes(text.split()))
                lengths = np.array([b["last"] - b["first"] + 1 for b in borders])
                firsts = np.array([b["first"] for b in borders])
                starts = np.arange(lengths.sum()) + np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths)
                parts.append(pd.DataFrame({
                    "id": doc_id, "start": starts.astype(np.int32),
                    "words": runs.between(starts, starts + window).view(np.int64),
                    "seed": np.repeat(np.array([b["seed"] for b in borders], np.int64), lengths),
                }))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return find


def _known_blocks(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Texts, and their blocks that an earlier document has or that border on such ones."""
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    texts = texts.filter("id is not null and text is not null")
    cut = texts.select("id", _block_finder(window)("text").alias("b")).filter(F.size("b.seed") > 0).checkpoint()
    parts = cut.select(
        "id", F.inline(F.arrays_zip("b.first", "b.last", "b.seed", "b.block")).alias("first", "last", "seed", "block")
    )

    # Any place in the least document will do, and finding one needs no sorting.
    index = parts.groupBy("seed", "block").agg(
        F.min("id").alias("owner"), F.min_by("first", "id").alias("place"), F.max("id").alias("latest")
    )
    seeds = (
        index.groupBy("seed")
        .agg(F.min("owner").alias("seed_owner"), F.max("latest").alias("seed_latest"), F.count(F.lit(1)).alias("blocks"))
        .filter("seed_owner < seed_latest").select("seed", "blocks")
    )
    shared = index.join(seeds, "seed").select("seed", "block", "owner", "place", "blocks")
    return texts, (
        parts.join(shared, ["seed", "block"])
        .filter((F.col("owner") < F.col("id")) | (F.col("blocks") > 1))
        .select("id", "first", "last", "seed", "owner", "place", (F.col("owner") < F.col("id")).alias("known"))
        .checkpoint()
    )


def _factors(blocks: DataFrame, window: int) -> DataFrame:
    """Join known blocks that follow each other both in the document and in the same reference."""
    order = Window.partitionBy("id").orderBy("first")
    shift = F.col("place") - F.col("first")
    goes_on = (F.lag("last").over(order) + 1 == F.col("first")) & (F.lag("owner").over(order) == F.col("owner")) & (F.lag(shift).over(order) == shift)
    numbered = blocks.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("factor", F.sum("starts").over(order))
    return numbered.groupBy("id", "factor").agg(
        F.min("first").alias("start"), (F.max("last") + window).alias("end"), F.min("owner").alias("source_id"), F.min("place").alias("source_start")
    ).drop("factor")


def find_factors(docs: DataFrame, window: int = 50) -> DataFrame:
    """Parse every document into passages of earlier ones.

    Returns one row per factor: ``doc_id``, ``start`` and ``end`` in words (end
    exclusive), and the document (``source_id``) and place (``source_start``)
    that has the same words.  Factors have at least ``window`` words and may
    share some where one ends and the next starts; words in none are the
    document's own or belong to a passage too short or found at a border.
    """
    _, blocks = _known_blocks(docs, window)
    return _factors(blocks.filter("known"), window).withColumnRenamed("id", "doc_id")


def find_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find words covered by a window that also starts in a document with a smaller id.

    ``docs`` has an integer ``doc_id`` and ``text``.  Returns one row per
    document that has such words: ``doc_id`` and ``spans``, an array of
    ``(start, end)`` in words, end exclusive; spans may overlap.  Null texts,
    texts shorter than a window and rows without an id have none.  Rows that
    share an id are one document to each other, so they don't repeat it.
    """
    texts, blocks = _known_blocks(docs, window)
    factors = _factors(blocks.filter("known"), window).select("id", "start", "end")
    borders = blocks.filter("not known").groupBy("id").agg(F.collect_list(F.struct("first", "last", "seed")).alias("borders"))
    bordering, _ = split_by_id(texts, "id", borders.select("id"))
    windows = workspace.write_table(
        borders.join(bordering, "id").select("id", "text", "borders")
        .mapInPandas(_border_windows(window), "id long, start int, words long, seed long"),
        workspace.job_dir(docs.sparkSession, "border_windows"),
    )
    owners = windows.groupBy("seed", "words").agg(F.min("id").alias("owner"), F.max("id").alias("latest"))
    checked = (
        windows.join(owners.filter("owner < latest"), ["seed", "words"]).filter("owner < id")
        .select("id", "start", (F.col("start") + window).alias("end"))
    )
    return (
        factors.unionByName(checked).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select(F.col("id").alias("doc_id"), "spans")
        .checkpoint()
    )


CUT = "text string, n_words long, n_removed long"


def cut_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Cut spans of words, with the white space after them, out of each text."""
    rows = []
    for text, found in zip(texts, spans):
        if text is None or found is None or not len(found):
            rows.append((None if text is None else text.decode(), len((text or b"").split()), 0))
            continue
        ends = [m.span() for m in _WORD.finditer(text)]
        change = np.zeros(len(ends) + 1, np.int32)
        np.add.at(change, [s["start"] for s in found], 1)
        np.add.at(change, [s["end"] for s in found], -1)
        gone = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        kept, at = [], 0
        for start, end in edges:
            kept.append(text[at:ends[start][0]])
            at = ends[end][0] if end < len(ends) else len(text)
        kept.append(text[at:])
        rows.append((b"".join(kept).decode(), len(ends), int(gone.sum())))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``docs`` without the repeated words, as ``doc`` (the row, its text cut), ``n_words`` and ``n_removed``.

    Every input row stays, whatever its other columns are called; a null text
    stays null and has no words.
    """
    spans = find_repeats(docs, window).withColumnRenamed("doc_id", "id")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"))
    repeating, others = split_by_id(rows, "id", spans.select("id"))
    rows = repeating.join(spans, "id", "left").unionByName(others, allowMissingColumns=True)
    # A filter on the counts would otherwise move below and cut every text once more, in workers of its own.
    cut_once = pandas_udf(cut_spans, CUT).asNondeterministic()
    cut = rows.select("doc", cut_once(F.col("doc.text").cast("binary"), "spans").alias("cut"))
    return cut.select(F.col("doc").withField("text", F.col("cut.text")).alias("doc"), "cut.n_words", "cut.n_removed")
