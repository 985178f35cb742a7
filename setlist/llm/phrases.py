"""Phrases that occur more often than their parts suggest, mined with stripes.

A stripe holds, for one prefix, how often each word follows it.  Tasks build
the stripes of many texts at once, and stripes of one prefix are merged element
by element.  The merged stripes answer everything else: an entry is the count
of a phrase, the entry of a shorter stripe is the total of its prefix, and the
largest entry tells whether a longer phrase covers a shorter one.

The first pass counts words and pairs.  A longer phrase can only be frequent if
all its pairs are, so the second pass counts only those.  Tasks know frequent
pairs from a bitmap of fixed size (4 MB); a false hit there costs some work and
changes no result.  Long stripes are merged in parts, so no word is too common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm.batches import prepare
from setlist.llm.membership import BITMAP_BITS, BITMAPS

NO_LANGUAGE = "und"
LONGEST = 4
BYTES_COUNTED = 20_000_000
ENTRIES_PER_ROWS = 50_000

_BORDER = "."
_BORDERS = bytes.maketrans(b",;:!?\n\v\f\r", _BORDER.encode() * 9)
_HASH_SEED = 42  # the one of Spark's xxhash64
_STRIPES = "lang string, prefix string, next array<string>, n array<long>"


def number_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, as numbers into an array of distinct words.

    ASCII letters are in lower case.  Number 0 is no word: it stands wherever a
    piece or a text ends.
    """
    text = f" {_BORDER} ".encode().join(texts).lower().translate(_BORDERS).replace(_BORDER.encode(), f" {_BORDER} ".encode())
    coded = pc.ascii_split_whitespace(pa.array([text], pa.binary()).cast(pa.string())).flatten().dictionary_encode()
    is_word = pc.invert(pc.is_in(coded.dictionary, pa.array(["", _BORDER]))).to_numpy(zero_copy_only=False)
    numbers = np.cumsum(is_word) * is_word
    return numbers[coded.indices.to_numpy()], pa.concat_arrays([pa.array([""]), coded.dictionary.filter(pa.array(is_word))])


def _place(prefix: np.ndarray, word: np.ndarray, lang: int) -> np.ndarray:
    return (word ^ (prefix << np.uint64(1)) ^ np.uint64(lang)) % np.uint64(BITMAP_BITS * BITMAPS)


def _place_column() -> Column:
    mixed = F.xxhash64("next").bitwiseXOR(F.shiftleft(F.xxhash64("prefix"), 1)).bitwiseXOR(F.xxhash64("lang"))
    return F.pmod(mixed, F.lit(BITMAP_BITS * BITMAPS))


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks all ``pairs`` of a one-word prefix and its next word."""
    marked = pairs.select(_place_column().alias("place"))
    maps = marked.groupBy(F.shiftright("place", 15).alias("at")).agg(
        F.bitmap_construct_agg(F.pmod("place", F.lit(BITMAP_BITS))).alias("bits")
    )
    bits = np.zeros((BITMAPS, BITMAP_BITS // 8), np.uint8)
    for at, found in maps.collect():
        bits[at] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _rows(lang: str, prefixes: pa.Array, words: pa.Array, entries: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes from sorted entries, ``prefix * len(words) + next``; one too long for a batch comes in parts."""
    for at in range(0, len(entries), ENTRIES_PER_ROWS):
        prefix, following = np.divmod(entries[at:at + ENTRIES_PER_ROWS], len(words))
        firsts = np.flatnonzero(np.diff(prefix, prepend=-1))
        ends = pa.array(np.append(firsts, len(prefix)), pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(firsts), pa.string()), prefixes.take(pa.array(prefix[firsts])),
            pa.ListArray.from_arrays(ends, words.take(pa.array(following))),
            pa.ListArray.from_arrays(ends, pa.array(counts[at:at + ENTRIES_PER_ROWS], pa.int64())),
        ], ["lang", "prefix", "next", "n"])


def stripes(lang: str, texts: list[bytes], sizes: range, frequent: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Stripes of all phrases of the given sizes, if a bitmap is given only of those whose pairs are ``frequent``.

    Words are the stripe of the empty prefix, whose empty word counts them all.
    """
    ids, words = number_words(texts)
    if 1 in sizes:
        counts = np.bincount(ids, minlength=len(words))
        counts[0] = counts[1:].sum()
        yield from _rows(lang, pa.array([""]), words, np.arange(len(words)), counts)
    goes_on = (ids[:-1] > 0) & (ids[1:] > 0)
    if frequent is not None:
        hashes = np.array([xxhash.xxh64_intdigest(word, _HASH_SEED) for word in words.to_pylist()], np.uint64)
        place = _place(hashes[ids[:-1]], hashes[ids[1:]], xxhash.xxh64_intdigest(lang, _HASH_SEED))
        goes_on &= (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    at, prefixes = np.flatnonzero(goes_on), words
    known = ids[at]
    for size in range(2, sizes.stop):
        following = known * len(words) + ids[at + size - 1]
        entries, counts = np.unique(following, return_counts=True)
        if size in sizes:
            yield from _rows(lang, prefixes, words, entries, counts)
        if size + 1 < sizes.stop:
            prefix, last = (pa.array(x) for x in np.divmod(entries, len(words)))
            prefixes = pc.binary_join_element_wise(prefixes.take(prefix), words.take(last), " ")
            longer = np.append(goes_on, [False] * size)[at + size - 1]
            at, known = at[longer], np.searchsorted(entries, following[longer])


def _count(texts: DataFrame, sizes: range, frequent: np.ndarray | None = None) -> DataFrame:
    """Stripes of each task's texts; those of many texts at a time are built together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[bytes]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(text)
                held += len(text)
                if held >= BYTES_COUNTED:
                    for one in list(found):
                        yield from stripes(one, found.pop(one), sizes, frequent)
                    held = 0
        for lang, rest in found.items():
            yield from stripes(lang, rest, sizes, frequent)

    return texts.mapInArrow(count, _STRIPES)


def _merge(counted: DataFrame, least: int) -> DataFrame:
    """Merge stripes element by element and keep the entries that reach ``least``."""
    entries = counted.select("lang", "prefix", F.inline(F.arrays_zip("next", "n")))
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).checkpoint()


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The best phrases of two to four words of each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored, and a null
    language counts as ``und``.  Texts are split into pieces at ``. , ; : ! ?``
    and line ends, then into words; phrases don't cross pieces.  A phrase found
    ``a`` times (at least ``least``) is cut into two parts found ``l`` and
    ``r`` times; its score is ``2000000 * a / (l + r)``, rounded down, for the
    cut where that is lowest.  Phrases of which ``covered_percent`` percent lie
    inside one longer phrase are left out.

    Returns the first ``most`` phrases of each language by score, then count,
    then text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  Null and empty texts add nothing;
    repeated rows count as often as they occur.
    """
    prepare(docs.sparkSession)
    texts = docs.filter(F.col("text").isNotNull()).select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    short = _merge(_count(texts, range(1, 3)), least)
    frequent = _frequent_pairs(short.filter("prefix != '' and next != ''"))
    entries = short.unionByName(_merge(_count(texts, range(3, LONGEST + 1), frequent), least))

    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counts = entries.filter("next != ''").select("lang", phrase.alias("phrase"), F.col("n").alias("a"))
    words = F.split("phrase", " ", -1)
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    size = F.size(words)
    covers = (
        counts.filter(size > 2)
        .select("lang", F.explode(F.array(join(F.lit(1), size - 1), join(F.lit(2), size - 1))).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    candidates = (
        counts.filter(size > 1).join(covers, ["lang", "phrase"], "left")
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    )
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), words.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    of_part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    scored = (
        cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
        .join(of_part("first", "l"), ["lang", "first"]).join(of_part("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = entries.filter("next = ''").select("lang", "n")
    return (
        scored.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= most)
        .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
