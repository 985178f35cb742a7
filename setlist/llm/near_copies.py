"""Near-duplicate documents by b-bit MinHash.

Every text gets 128 minima of hashed word shingles.  Rows of five minima form
the band keys that generate candidates; of each minimum only two bits are kept
for estimating similarity, so a signature takes 32 bytes.  Chance agreement of
the kept bits is corrected for.

Texts with equal shingle sets count as one, so a text copied a million times
costs one row.  Within a band, a search over the signatures connects texts
whose estimated similarity comes near the threshold, so texts that share no
more than a boilerplate part here.  The clusters that result hold every likely
pair.  Inside a cluster, a second search confirms links on the full shingle
sets.  Both skip texts they have already connected, and bands or clusters too
large for one task are searched in pairs of bounded tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from setlist.llm.batches import prepare
from setlist.llm.tiles import tile_pairs
from setlist.llm.words import RunHashes, word_hashes
from setlist.operators.graph import connected_components

SHINGLE_WORDS = 5
MINIMA = 128
BANDS, BAND_ROWS = 25, 5
KEPT_BITS = 2
# A pair at the threshold is estimated this much lower once in ten million times.
ESTIMATE_SLACK = 0.2
TILE_SHINGLES = 500_000
TILE_SIGNATURES = 10_000

_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(0, 1 << 64, (MINIMA, 1), np.uint64)
_FACTORS = _rng.integers(0, 1 << 64, (MINIMA, 1), np.uint64) | np.uint64(1)

SKETCH = "n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; ASCII letters compare in either case.

    A text of one to four words has one shingle, the whole sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(RunHashes(word_hashes(words)).every(min(SHINGLE_WORDS, len(words))))


def minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        hashed = (shingles[at:at + 2048] ^ _FLIPS) * _FACTORS
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def pack(least: np.ndarray) -> bytes:
    """The lowest bits of each minimum, one bit plane after the other."""
    planes = [(least >> np.uint64(bit)) & np.uint64(1) for bit in range(KEPT_BITS)]
    return np.packbits(np.concatenate(planes).astype(np.uint8)).tobytes()


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to others (rows of 64-bit words), corrected for chance agreement."""
    planes = (one ^ many).reshape(len(many), KEPT_BITS, len(one) // KEPT_BITS)
    differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
    chance = 0.5 ** KEPT_BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        shingles = shingle_set(text)
        if not len(shingles):
            rows.append((0, 0, 0, None, None))
            continue
        least = minima(shingles)
        bands = RunHashes(least[:BANDS * BAND_ROWS]).every(BAND_ROWS)[::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64)
        ends = (int(shingles.sum()), int(np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1)))))
        set_a, set_b = (x - (1 << 64) if x >> 63 else x for x in ends)
        rows.append((len(shingles), set_a, set_b, bands.view(np.int64), pack(least)))
    return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "signature"])


def _connect(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Edges that connect all rows linked with each other; rows already connected are not compared again.

    ``linked`` tells for one row which of the others it is linked with.
    """
    found = []
    rest = np.arange(len(ids))
    reached: list[int] = []
    while len(rest):
        if reached:
            this = reached.pop()
        else:
            this, rest = rest[0], rest[1:]
        met = linked(this, rest)
        found += [(ids[this], ids[other]) for other in rest[met]]
        reached += rest[met].tolist()
        rest = rest[~met]
    return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(table), -1)


def _likely_links(floor: float):
    """A function from texts that share a band to edges that connect those with an estimate of at least ``floor``."""

    def links(table: pa.Table) -> pa.Table:
        signatures = _signatures(table)
        return _connect(table["id"].to_numpy(), lambda this, rest: estimate(signatures[this], signatures[rest]) >= floor)

    return links


def _links(least_percent: int, floor: float):
    """A function from one tile pair of a cluster to edges that connect all texts linked within it."""

    def links(table: pa.Table) -> pa.Table:
        signatures = _signatures(table)
        sets = [shingle_set(text) for text in table["text"].to_pylist()]
        sizes = np.array([len(x) for x in sets])

        def linked(this: int, rest: np.ndarray) -> np.ndarray:
            met = estimate(signatures[this], signatures[rest]) >= floor
            met &= 100 * np.minimum(sizes[rest], sizes[this]) >= least_percent * np.maximum(sizes[rest], sizes[this])
            for at in np.flatnonzero(met):
                small, large = sorted((sets[this], sets[rest[at]]), key=len)
                place = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = np.count_nonzero(large[place] == small)
                met[at] = 100 * shared >= least_percent * (len(small) + len(large) - shared)
            return met

        return _connect(table["id"].to_numpy(), linked)

    return links


def candidate_clusters(sketches: DataFrame, floor: float) -> DataFrame:
    """Clusters of texts that share a band and have an estimated similarity of at least ``floor``.

    ``sketches`` has ``id``, ``bands`` and ``signature``.  Returns ``node`` and
    ``component`` for the members of clusters of two texts or more.
    """
    keys = sketches.select("id", F.explode("bands").alias("band"))
    crowded = (
        keys.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
        .select("band", F.ceil(F.col("texts") / TILE_SIGNATURES).cast("int").alias("tiles"))
    )
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    likely = (
        keys.join(crowded, "band").select("id", "band", F.explode(tile_pairs(tile, F.col("tiles"), within=False)).alias("pair"))
        .join(sketches.select("id", "signature"), "id")
        .groupBy("band", "pair").applyInArrow(_likely_links(floor), "src long, dst long")
    )
    clusters = connected_components(likely)
    return clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())


def near_copy_groups(docs: DataFrame, least_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Two texts are linked if their shared shingles are at least
    ``least_percent`` percent of all their shingles.  Returns one row per
    input row: ``doc_id``, ``n_shingles`` (distinct), and ``component_id``, the
    least document id of its group.  A null or empty text has no shingles and
    is a group of its own; so is a null id, whose component is null.  Texts
    that share one id link through it.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    sketches = texts.select("id", pandas_udf(sketch, SKETCH)("text").alias("s")).select("id", "s.*").checkpoint()
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = (
        sketches.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy(*same_set).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    )
    copies = classes.filter(F.col("first") < F.col("last")).select(*same_set, "first")
    firsts = (
        sketches.filter(F.col("n_shingles") > 0).join(copies, same_set, "left")
        .filter(F.col("id") == F.coalesce("first", "id"))
    )

    floor = least_percent / 100 - ESTIMATE_SLACK
    clusters = candidate_clusters(firsts, floor)
    members = clusters.join(firsts.select(F.col("id").alias("node"), "n_shingles", "signature"), "node")
    tiles = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = tile_pairs(tile, F.col("tiles"), within=False)
    spread = members.join(tiles, "component").select("node", "component", "signature", F.explode(pairs).alias("pair"))
    searched = spread.join(texts.withColumnRenamed("id", "node"), "node")
    found = (
        searched.select("component", "pair", F.col("node").alias("id"), "signature", "text")
        .groupBy("component", "pair").applyInArrow(_links(least_percent, floor), "src long, dst long")
    )
    groups = connected_components(found)

    first = F.coalesce("first", "id")
    return (
        sketches.select("id", *same_set).join(copies, same_set, "left")
        .select("id", "n_shingles", first.alias("node"))
        .join(groups, "node", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
