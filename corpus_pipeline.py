"""Prepares a document table for training: from raw texts to packed sequences.

Every stage reads what the one before it kept.  ``run`` writes each result as
Parquet below the session's shared folder, so a later failure repeats one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist import workspace
from setlist.llm import jobs, language, near_copies, packing, repeats, secrets
from setlist.llm.batches import prepare
from setlist.llm.membership import split_by_id
from setlist.operators.dedup import keep_first

LEAST_LANGUAGE_SCORE = 0.5


def _recount(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no known language explains better than all others together.

    Languages are learned from the rows that name one; where none does, any text with letters stays.
    """
    prepare(spark)
    net = language.train(*language.sample_labelled(docs))
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict(net, F.col("text"))
    return docs.filter((found["lang"] != language.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; of rows that share an id, the one with the least text.

    Rows without an id stay.
    """
    groups = near_copies.near_copy_groups(docs).checkpoint()
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().filter("doc_id is not null and count > 1").select("doc_id")
    several, single = split_by_id(kept, "doc_id", repeated)
    return keep_first(several, ["doc_id"], [F.col("text").asc_nulls_last()]).unionByName(single)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs).filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _recount(cut.select("doc.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a placeholder in place of every secret."""
    return _recount(secrets.mask_secrets(docs).select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.write_table(stage(spark, docs, tables_dir), workspace.job_dir(spark, name.replace(" ", "_")))
    return docs
