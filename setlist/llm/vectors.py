"""Near-duplicate vectors by quantised tile products.

Vectors are scaled to length one and rounded to 8-bit integers.  The product
of two rounded vectors differs from the true cosine by no more than what the
rounding errors of the two allow, and these errors are known for each vector.
So whole tiles are multiplied in the rounded form, and only pairs that the
bound leaves open are computed again in double precision; no pair is missed.

Equal vectors count as one.  Groups are compared in pairs of tiles of bounded
size, and a task returns one row per linked vector, never one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.batches import prepare
from setlist.llm.tiles import tile_pairs
from setlist.operators.graph import connected_components

TILE_VECTORS = 2048


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Round unit vectors to 8-bit integers: the integers, their scale, and the length of the rounding error."""
    scale = np.abs(units).max(axis=1) / 127
    rounded = np.rint(units / scale[:, None]).astype(np.int8)
    return rounded, scale, np.linalg.norm(units - rounded * scale[:, None], axis=1)


def tile_product(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit vectors; sums of up to 1,024 products stay exact in single precision."""
    total = 0
    for at in range(0, one.shape[1], 1024):
        total = total + (one[:, at:at + 1024].astype(np.float32) @ other[:, at:at + 1024].astype(np.float32).T).astype(np.float64)
    return total


def linked(one: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of vectors have a cosine of at least ``threshold``."""
    lengths = [np.linalg.norm(x, axis=1) for x in (one, other)]
    (qa, sa, ea), (qb, sb, eb) = (quantise(x / n[:, None]) for x, n in zip((one, other), lengths))
    about = tile_product(qa, qb) * sa[:, None] * sb
    bound = ea[:, None] * (1 + eb) + eb + 1e-9
    found = np.zeros(about.shape, bool)
    rows, columns = np.nonzero(about + bound >= threshold)
    for at in range(0, len(rows), 100_000):
        i, j = rows[at:at + 100_000], columns[at:at + 100_000]
        cosine = np.einsum("ij,ij->i", one[i], other[j]) / (lengths[0][i] * lengths[1][j])
        found[i, j] = cosine >= threshold
    return found


def _tile_links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        ids, copies, tiles = (table[name].to_numpy() for name in ("id", "copies", "tile"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        one = np.flatnonzero(tiles == tiles.min())
        other = np.flatnonzero(tiles == tiles.max())
        met = linked(vectors[one], vectors[other], threshold)
        if tiles.min() == tiles.max():
            np.fill_diagonal(met, False)
        counts = np.zeros(len(ids), np.int64)
        counts[one] = met @ copies[other]
        if tiles.min() != tiles.max():
            counts[other] = copies[one] @ met
        least = ids.copy()
        highest = np.iinfo(np.int64).max
        while True:
            before = least.copy()
            least[one] = np.minimum(least[one], np.where(met, least[other], highest).min(axis=1))
            least[other] = np.minimum(least[other], np.where(met, least[one][:, None], highest).min(axis=0))
            if (least == before).all():
                break
        kept = counts > 0
        return pa.table({"id": ids[kept], "least": least[kept], "links": counts[kept]})

    return links


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has an integer ``vec_id``, an ``embedding`` array and a
    ``label``.  Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly) and ``component_id`` (the least id reachable).
    A vector that is null, empty, zero or has a null or non-finite component,
    one without a label, and one whose length differs from the other's link
    with nothing.
    """
    prepare(vectors.sparkSession)
    highest = F.lit(float("inf"))
    size = F.col("embedding").cast("array<double>")
    finite = F.forall(size, lambda x: F.coalesce((F.abs(x) < highest) & ~F.isnan(x), F.lit(False)))
    usable = F.coalesce(finite & F.exists(size, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.when(usable, F.col("label")).alias("label"), F.when(usable, size).alias("vector")
    )
    classes = (
        rows.filter(F.col("vector").isNotNull()).groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    )
    group = ["label", "size"]
    sized = classes.select("label", F.size("vector").alias("size"), F.col("first").alias("id"), "copies", "vector")
    counts = sized.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).cast("int").alias("tiles"))
    tiled = sized.join(counts, group).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    links = (
        tiled.select("*", F.explode(tile_pairs(F.col("tile"), F.col("tiles"), within=True)).alias("pair"))
        .select(*group, "pair", "id", "copies", "tile", "vector")
        .groupBy(*group, "pair").applyInArrow(_tile_links(threshold), "id long, least long, links long").checkpoint()
    )
    components = connected_components(links.select(F.col("id").alias("src"), F.col("least").alias("dst")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        classes.select("label", "vector", F.col("first").alias("node"), "copies")
        .join(totals.withColumnRenamed("id", "node"), "node", "left").join(components, "node", "left")
    )
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
