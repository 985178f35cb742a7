"""Jobs that run the operators over whole tables and return one row per document, vector, page or chat.

A job takes a session and the folder with the tables.  Texts, spans and files
are reduced to counts and digests, which are small enough to keep and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlist import workspace
from setlist.llm import bpe, chat, language, mixing, near_copies, packing, phrases, quality, repeats, secrets, vectors, warc
from setlist.llm.batches import prepare


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a network that has not seen the fifth of them held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = language.train(*language.sample_labelled(docs.filter(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def report_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    always = F.filter("secrets", lambda s: s["kind"].isin(secrets.KINDS[:secrets.ALWAYS]))
    spans = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans(always).cast("binary"), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every text and whether it passes the base rules and the learned ones."""
    counts = quality.text_counts(_table(spark, tables_dir, "documents")).checkpoint()
    rules = quality.fit_rules(counts, _table(spark, tables_dir, "labels"))
    failed = quality.base_failed()
    return counts.select(
        "doc_id", *quality.COUNTS[:5], failed.alias("base_failed"), (~failed & quality.rule_verdict(rules)).alias("kept")
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors; the first of each group is kept."""
    linked = vectors.link_vectors(_table(spark, tables_dir, "embeddings"))
    return linked.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def archive_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back."""
    warc.register(spark)
    folder = workspace.job_dir(spark, "web_archive")
    warc.archive_pages(_table(spark, tables_dir, "pages"), folder)
    return warc.page_records(spark, folder).select(
        "page_id", F.col("payload_length").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", "refers_to",
    )


def tokenise_documents(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode every text to byte-level BPE tokens and decode it again."""
    vocabulary = bpe.read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken", vocabulary_dir))
    encoded = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that an earlier document has."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 1,024 tokens."""
    ranks = vocabulary_path("byte_bpe_50k.tiktoken", vocabulary_dir)
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), ranks)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, and read turns and learned texts back from the result."""
    formatted = chat.format_records(chat.message_records(conversations))
    turns = formatted.select("conv_id", "segments", "formatted", chat.read_turns(F.col("formatted")).alias("turns"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat.learned_text(F.col("segments"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(joined).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 85 percent of their word shingles in common; the first of each is kept."""
    groups = near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), least_percent=85)
    return groups.select(
        "doc_id", F.col("n_shingles").cast("long"), "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words of each language."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with sources weighted 1, 2, 3 in turn; how many words of each document the mix takes."""
    docs = _table(spark, tables_dir, "documents")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))
    return mixing.mix_documents(docs, weights).select(
        "doc.doc_id", "size", "source_size", "target", F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"]).alias("taken"),
    )
