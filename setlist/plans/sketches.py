"""Approximate aggregates with bounded memory per group.

* distinct tracks per artist: HyperLogLog sketches (mergeable, fixed size);
* duration quantiles: Greenwald-Khanna summaries via ``percentile_approx``;
* frequent titles: Misra-Gries summaries, one per partition, merged.

Each keeps a fixed-size summary per group and task, so a hot group (the
catch-all artist, the title "Intro") costs no more memory than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, relative standard error about 0.8 %.
HLL_LG_K = 14


def approx_distinct_tracks_by_artist(details_flat: DataFrame) -> DataFrame:
    ids = details_flat.filter(F.col("track_id") != F.lit(""))
    return ids.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("track_id", HLL_LG_K)).cast("bigint").alias("approx_tracks")
    )


def approx_duration_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of duration per artist; rank error at most 1/accuracy."""
    timed = raw.filter(F.col("duration_ms").isNotNull())
    return timed.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_ms", 0.5, accuracy).alias("approx_median"),
        F.percentile_approx("duration_ms", 0.9, accuracy).alias("approx_p90"),
    )


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _partition_summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for b in batches:
            counts = counts.add(b["track_name"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > 2 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        yield pd.DataFrame({"track_name": counts.index.astype(str), "c": counts.to_numpy(dtype="int64")})

    return summarise


def approx_title_heavy_hitters(raw: DataFrame, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Titles with count >= support * N, with counts that undercount by at most error * N.

    Each partition keeps a Misra-Gries summary of k = ceil(1 / error)
    counters (vectorised over Arrow batches).  Summaries are merged by summing
    per title and subtracting the (k+1)-th largest sum, which keeps every
    estimate within ``[count - N / (k + 1), count]``.  Reporting estimates
    >= (support - error) * N then lists every title at or above the support
    and none below ``support - error``.
    """
    k = math.ceil(1 / error)
    titled = raw.select("track_name").filter(F.col("track_name").isNotNull())
    n_rows = titled.select(F.count(F.lit(1))).scalar()
    local = titled.mapInPandas(_partition_summaries(k), "track_name string, c bigint")
    merged = local.groupBy("track_name").agg(F.sum("c").alias("c"))
    cut = merged.orderBy(F.col("c").desc()).limit(k + 1)
    kth = F.when(cut.select(F.count(F.lit(1))).scalar() > k, cut.select(F.min("c")).scalar()).otherwise(F.lit(0))
    estimates = merged.withColumn("approx_count", (F.col("c") - kth).cast("bigint"))
    return estimates.filter(
        (F.col("approx_count") > 0) & (F.col("approx_count") >= F.lit(support - error) * n_rows)
    ).select("track_name", "approx_count")
