"""Statistics as DataFrame expressions: exact quantiles, box plots, safe correlation.

Exact quantiles never gather a group's values into one buffer.  Values are
first counted per distinct ``(group, value)`` (a map-side combined
aggregation), then ranks come from a running sum over each group's distinct
values, which a task streams in sorted order and can spill.  A group's memory
is therefore bounded by its number of distinct values, not its rows, which
keeps a hot group (one artist holding a large share of all tracks) cheap.

Quantile definition (linear interpolation between order statistics): for m
sorted values v(0) <= ... <= v(m-1) and p = q * (m - 1), the quantile is
v(floor p) + (p - floor p) * (v(ceil p) - v(floor p)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _value_at(rank: Column, w) -> Column:
    """The value whose rank interval [lo, hi) holds ``rank``, broadcast over the group."""
    return F.max(F.when((F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col("_v"))).over(w)


def value_counts_with_ranks(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Distinct ``(by, value)`` with count ``_c``, rank interval ``[_lo, _hi)`` and group size ``_n``."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w_group = Window.partitionBy(*by)
    w_run = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("_hi", F.sum("_c").over(w_run))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(w_group))
    )


def with_quantiles(ranked: DataFrame, by: Sequence[str], qs: dict[str, float]) -> DataFrame:
    """Add one column per named quantile to the output of :func:`value_counts_with_ranks`."""
    w_group = Window.partitionBy(*by)
    out = ranked
    for name, q in qs.items():
        p = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(p), F.ceil(p)
        v_lo, v_hi = _value_at(lo, w_group), _value_at(hi, w_group)
        out = out.withColumn(name, v_lo + (p - lo) * (v_hi - v_lo))
    return out


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: dict[str, float]) -> DataFrame:
    """One row per group: ``n`` (non-null values) and each named exact quantile."""
    ranked = with_quantiles(value_counts_with_ranks(df, by, value), by, qs)
    return ranked.groupBy(*by).agg(
        F.first("_n").alias("n"), *[F.first(name).cast("double").alias(name) for name in qs]
    )


def box_stats(df: DataFrame, by: Sequence[str], value: str, count_name: str = "n") -> DataFrame:
    """Box-plot statistics per group: count, quartiles, IQR, whiskers and outlier count.

    Whiskers are the most extreme values inside the 1.5 × IQR fences; outliers
    are values outside them.  The final aggregation reuses the window's
    partitioning, so the whole computation shuffles once.
    """
    ranked = with_quantiles(
        value_counts_with_ranks(df, by, value), by, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    return ranked.groupBy(*by).agg(
        F.first("_n").cast("bigint").alias(count_name),
        F.first("q1").cast("double").alias("q1"),
        F.first("median").cast("double").alias("median"),
        F.first("q3").cast("double").alias("q3"),
        F.first(iqr).cast("double").alias("iqr"),
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).cast("bigint").alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).cast("bigint").alias("upper_whisker"),
        F.coalesce(
            F.sum(F.when((F.col("_v") < low_fence) | (F.col("_v") > high_fence), F.col("_c"))), F.lit(0)
        ).cast("bigint").alias("outliers"),
    )


def pearson(y: str, x: str) -> Column:
    """Pearson correlation that is null (never an error) for constant sides or < 2 rows."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def ols_line(y: str, x: str) -> list[Column]:
    """Least-squares slope and intercept, null when x is constant or fewer than 2 rows."""
    ok = F.regr_sxx(y, x) > 0
    return [
        F.when(ok, F.regr_slope(y, x)).alias("slope"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
    ]
