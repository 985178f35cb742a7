"""Dashboard analyses over the clean catalog (and two over the raw catalog).

Each function takes catalog DataFrames and returns the table behind one
chart or card.  Group-bys combine map-side before their shuffle, so hot
groups (one artist, one year) cost one partial row per task.  Catalog-wide
scalars (a percentile, a regression line, a baseline's means) are scalar
subqueries: computed once and inlined, never a join of all rows against all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlist.functions import dates, metrics, text
from setlist.operators import stats
from setlist.operators.dedup import keep_first, top_n
from setlist.operators.ranking import global_row_number


def _minutes() -> Column:
    return metrics.minutes("duration_ms")


def _mean(c: Column | str) -> Column:
    return F.avg(c).cast("double")


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def popularity_desc_title() -> list[Column]:
    return [F.col("popularity").desc_nulls_last(), F.col("track_name").asc_nulls_last()]


# --- trends ---------------------------------------------------------------------

def release_trend_yearly(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tracks and distinct artists per release year (and optional extra groups)."""
    return clean.groupBy("release_year", *by).agg(
        F.count(F.lit(1)).alias("tracks"), F.count_distinct("artist").alias("artists")
    )


def release_trend_quarterly(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tracks per release year and quarter; dates without a usable month have a null quarter."""
    return clean.groupBy("release_year", dates.quarter("release_date").alias("quarter"), *by).agg(
        F.count(F.lit(1)).alias("tracks")
    )


def artist_release_calendar(clean: DataFrame) -> DataFrame:
    """Tracks per artist and calendar month of release, from dates with a valid month.

    Shows release seasons: months are pooled across years, and each cell's
    share is of the artist's tracks that have a month.
    """
    dated = clean.select("artist", dates.release_month("release_date").alias("month")).filter(
        F.col("month").isNotNull()
    )
    cells = dated.groupBy("artist", "month").agg(F.count(F.lit(1)).alias("tracks"))
    return cells.withColumn("share", _share(F.col("tracks"), F.sum("tracks").over(Window.partitionBy("artist"))))


def duration_trend(clean: DataFrame, grain: str = "year") -> DataFrame:
    """Mean minutes per release period and its change from the nearest earlier period with a mean.

    ``grain`` is ``year`` or ``quarter`` (dates without a usable month form a
    null quarter, ordered first in their year).  The change is a window over
    the per-period aggregate: one row per period, so the unpartitioned window
    holds at most the number of distinct periods.
    """
    periods = ["release_year"] if grain == "year" else ["release_year", dates.quarter("release_date").alias("quarter")]
    if grain not in ("year", "quarter"):
        raise ValueError(f"unknown grain {grain!r}")
    per_period = clean.groupBy(*periods).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(_minutes()).alias("timed"),
        _mean(_minutes()).alias("mean_minutes"),
    )
    order = [F.col("release_year")] + ([F.col("quarter").asc_nulls_first()] if grain == "quarter" else [])
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("mean_minutes", ignorenulls=True).over(earlier)
    return per_period.withColumn("change", F.col("mean_minutes") - prev)


def artist_catalog_growth(clean: DataFrame) -> DataFrame:
    """Per artist and release year: tracks released, and the artist's running total so far.

    The running total is a window over the per-(artist, year) aggregate, so a
    very large artist contributes one row per year to it, not its tracks.
    """
    yearly = clean.groupBy("artist", "release_year").agg(F.count(F.lit(1)).alias("tracks"))
    so_far = Window.partitionBy("artist").orderBy("release_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative_tracks", F.sum("tracks").over(so_far))


def album_type_mix_by_year(clean: DataFrame) -> DataFrame:
    mix = clean.groupBy("release_year", "album_type").agg(F.count(F.lit(1)).alias("tracks"))
    year_total = F.sum("tracks").over(Window.partitionBy("release_year"))
    return mix.withColumn("share", _share(F.col("tracks"), year_total))


def yearly_top_tracks(clean: DataFrame, n: int = 5) -> DataFrame:
    top = top_n(clean, ["release_year"], popularity_desc_title(), n)
    return top.select("release_year", "rank", "track_name", "artist", "popularity")


# --- artist profiles --------------------------------------------------------------

def artist_popularity(clean: DataFrame) -> DataFrame:
    """Count, mean, median and maximum popularity per artist.

    The exact median uses ``percentile``, whose buffer is a map of distinct
    values; popularity has at most 101 of them, so the buffer is bounded.
    """
    return clean.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count("popularity").alias("rated"),
        _mean("popularity").alias("mean_popularity"),
        F.percentile("popularity", 0.5).cast("double").alias("median_popularity"),
        F.max("popularity").alias("max_popularity"),
    )


def group_profile(clean: DataFrame, by: Sequence[str] = ("artist",)) -> DataFrame:
    return clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("tracks"),
        _mean("popularity").alias("mean_popularity"),
        _mean(_minutes()).alias("mean_minutes"),
        _mean("staying_index").alias("mean_staying_index"),
    )


def explicit_share(clean: DataFrame, by: Sequence[str] = ("artist",)) -> DataFrame:
    out = clean.groupBy(*by).agg(
        F.count("explicit").alias("flagged"), F.count_if(F.col("explicit")).alias("explicit_tracks")
    )
    return out.withColumn("share", _share(F.col("explicit_tracks"), F.col("flagged")))


def collab_share(clean: DataFrame, by: Sequence[str] = ("artist",)) -> DataFrame:
    out = clean.groupBy(*by).agg(
        F.count("track_name").alias("titled"), F.count_if(text.is_collab("track_name")).alias("collab_tracks")
    )
    return out.withColumn("share", _share(F.col("collab_tracks"), F.col("titled")))


def popularity_distribution(clean: DataFrame, by: Sequence[str] = ("artist",), width: int = 10) -> DataFrame:
    rated = clean.filter(F.col("popularity").isNotNull())
    buckets = rated.groupBy(*by, F.floor(F.col("popularity") / F.lit(width)).cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("tracks")
    )
    total = F.sum("tracks").over(Window.partitionBy(*by))
    return buckets.withColumn("share", _share(F.col("tracks"), total))


def top_tracks_per_artist(clean: DataFrame, artists: Sequence[str] | None = None, n: int = 10) -> DataFrame:
    chosen = clean if artists is None else clean.filter(F.col("artist").isin(*artists))
    top = top_n(chosen, ["artist"], popularity_desc_title(), n)
    return top.select("artist", "rank", "track_name", "popularity")


def sort_by_popularity(clean: DataFrame) -> DataFrame:
    ordered = global_row_number(clean.select("artist", "track_name", "popularity"), popularity_desc_title(), "pos")
    return ordered.select("pos", "artist", "track_name", "popularity")


def compare_to_baseline(
    profile: DataFrame, baseline: str = "Midnight Compilation House", artists: Sequence[str] | None = None
) -> DataFrame:
    """Each chosen artist's profile means minus the baseline artist's."""
    base = profile.filter(F.col("artist") == F.lit(baseline))
    chosen = profile.filter(F.col("artist") != F.lit(baseline)) if artists is None else profile.filter(
        F.col("artist").isin(*artists)
    )
    base_value = {c: base.select(F.max(c)).scalar() for c in ("mean_popularity", "mean_minutes", "mean_staying_index")}
    return chosen.select(
        "artist",
        "tracks",
        (F.col("mean_popularity") - base_value["mean_popularity"]).alias("d_popularity"),
        (F.col("mean_minutes") - base_value["mean_minutes"]).alias("d_minutes"),
        (F.col("mean_staying_index") - base_value["mean_staying_index"]).alias("d_staying_index"),
    )


def artist_year_rollup(clean: DataFrame) -> DataFrame:
    """Per (artist, year), per artist, per year and in total, told apart by ``level``."""
    cube = clean.cube("artist", "release_year").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("tracks"), _mean("popularity").alias("mean_popularity")
    )
    level = (
        F.when(F.col("_g") == 0, "artist_year")
        .when(F.col("_g") == 1, "artist")
        .when(F.col("_g") == 2, "year")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), "artist", "release_year", "tracks", "mean_popularity")


def age_cohort_popularity(clean: DataFrame, edges: Sequence[int] = (0, 2, 4, 6, 11)) -> DataFrame:
    """Mean popularity per artist and left-closed age bucket (``0-1`` ... ``11+``)."""
    age = F.col("song_age_years")
    bucket = None
    for lo, hi in zip(edges, edges[1:]):
        cond, label = (age >= lo) & (age < hi), f"{lo}-{hi - 1}"
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    last = F.when(age >= edges[-1], f"{edges[-1]}+") if bucket is None else bucket.when(age >= edges[-1], f"{edges[-1]}+")
    return clean.groupBy("artist", last.alias("bucket")).agg(
        F.count(F.lit(1)).alias("tracks"), _mean("popularity").alias("mean_popularity")
    )


def activity_vs_popularity(clean: DataFrame) -> DataFrame:
    per_artist = clean.groupBy("artist").agg(
        F.count(F.lit(1)).cast("double").alias("tracks"),
        F.count_distinct("release_date").cast("double").alias("release_dates"),
        F.count_distinct("release_year").cast("double").alias("active_years"),
        _mean("popularity").alias("mean_popularity"),
    ).filter(F.col("mean_popularity").isNotNull())
    return per_artist.agg(
        F.count(F.lit(1)).alias("artists"),
        stats.pearson("mean_popularity", "tracks").alias("r_tracks"),
        stats.pearson("mean_popularity", "release_dates").alias("r_release_dates"),
        stats.pearson("mean_popularity", "active_years").alias("r_active_years"),
    )


def catalog_kpis(clean: DataFrame, q: float = 0.9) -> DataFrame:
    threshold = hit_threshold(clean, q)
    return clean.agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("artist").alias("artists"),
        _mean("popularity").alias("mean_popularity"),
        F.count_if(F.col("popularity") >= threshold).alias("hits"),
    )


def duration_box_stats(clean: DataFrame, by: Sequence[str] = ("artist",)) -> DataFrame:
    return stats.box_stats(clean, list(by), "duration_ms", count_name="n")


def album_size_box_stats(raw: DataFrame) -> DataFrame:
    """Box-plot statistics of tracks per album by album type (raw catalog keeps album ids)."""
    sizes = raw.filter(F.col("album_id").isNotNull()).groupBy("album_id").agg(
        F.count(F.lit(1)).alias("size"), F.min("album_type").alias("album_type")
    )
    return stats.box_stats(sizes, ["album_type"], "size", count_name="albums")


# --- hits and longevity -----------------------------------------------------------

def hit_threshold(clean: DataFrame, q: float = 0.9) -> Column:
    """The exact ``q`` percentile of popularity as a scalar subquery (bounded buffer: <= 101 values)."""
    return clean.select(F.percentile("popularity", q).cast("double")).scalar()


def is_hit(clean: DataFrame, q: float = 0.9) -> Column:
    return F.coalesce(F.col("popularity") >= hit_threshold(clean, q), F.lit(False))


def hit_tracks(clean: DataFrame, q: float = 0.9) -> DataFrame:
    threshold = hit_threshold(clean, q)
    return clean.agg(
        F.first(threshold).alias("threshold"),
        F.count_if(F.col("popularity") >= threshold).alias("hits"),
        F.count("popularity").alias("rated"),
        F.count(F.lit(1)).alias("tracks"),
    )


def label_attributes(roster: DataFrame, attrs: DataFrame) -> DataFrame:
    """Generation and gender per artist label: the label's first roster artist's attributes."""
    first = keep_first(roster, ["artist"], [F.col("roster_pos").asc()])
    return first.join(attrs, "artist_id", "left").select("artist", "generation", "gender")


def hit_staying_by_segment(clean: DataFrame, roster: DataFrame, attrs: DataFrame, q: float = 0.9) -> DataFrame:
    hits = clean.filter(is_hit(clean, q))
    segmented = hits.join(label_attributes(roster, attrs), "artist", "left")
    return segmented.groupBy("generation", "gender").agg(
        F.count(F.lit(1)).alias("hits"),
        _mean("staying_index").alias("mean_staying_index"),
        _mean("song_age_years").alias("mean_age"),
    )


def generation_comparison(clean: DataFrame, roster: DataFrame, attrs: DataFrame) -> DataFrame:
    """Explicit share, collaboration share and distribution of popularity per artist generation."""
    rows = clean.join(label_attributes(roster, attrs), "artist", "left")
    quartile = lambda q: F.percentile("popularity", q).cast("double")  # at most 101 distinct values
    return rows.groupBy("generation").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("artist").alias("artists"),
        _mean(F.col("explicit").cast("int")).alias("explicit_share"),
        _mean(text.is_collab("track_name").cast("int")).alias("collab_share"),
        _mean("popularity").alias("mean_popularity"),
        quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"),
    )


def hit_profile(clean: DataFrame, q: float = 0.9) -> DataFrame:
    flagged = clean.withColumn("is_hit", is_hit(clean, q))
    return flagged.groupBy("is_hit", "album_type").agg(
        F.count(F.lit(1)).alias("tracks"),
        _mean(_minutes()).alias("mean_minutes"),
        _mean("song_age_years").alias("mean_age"),
        _mean(F.col("explicit").cast("int")).alias("explicit_share"),
        _mean(text.is_collab("track_name").cast("int")).alias("collab_share"),
    )


def long_lived_tracks(clean: DataFrame, min_age: int = 3, n: int = 20) -> DataFrame:
    """Top ``n`` by staying index among tracks at least ``min_age`` years old.

    ``orderBy().limit(n)`` plans as a per-task top-n followed by a merge of at
    most ``n`` rows per task; the rank window then sees only those ``n`` rows.
    """
    order = [F.col("staying_index").desc_nulls_last(), F.col("track_name").asc_nulls_last()]
    top = clean.filter(F.col("song_age_years") >= min_age).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "artist", "track_name", "song_age_years", "popularity", "staying_index")


def age_popularity_regression(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    rated = clean.filter(F.col("popularity").isNotNull()).withColumn(
        "_y", F.col("popularity").cast("double")
    ).withColumn("_x", F.col("song_age_years").cast("double"))
    r = stats.pearson("_y", "_x")
    return rated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), *stats.ols_line("_y", "_x"), (r * r).alias("r2")
    )


def popularity_residuals(clean: DataFrame) -> DataFrame:
    line = age_popularity_regression(clean)
    slope, intercept = line.select("slope").scalar(), line.select("intercept").scalar()
    rated = clean.filter(F.col("popularity").isNotNull())
    fitted = intercept + slope * F.col("song_age_years")
    return rated.select(
        "track_name", "artist", "song_age_years", "popularity",
        fitted.alias("fitted"), (F.col("popularity") - fitted).alias("residual"),
    )


def artist_popularity_residuals(clean: DataFrame) -> DataFrame:
    """Each track's popularity relative to its own artist's age regression line; null where there is no line."""
    lines = age_popularity_regression(clean, by=["artist"]).select("artist", "slope", "intercept")
    fitted = F.col("intercept") + F.col("slope") * F.col("song_age_years")
    return clean.filter(F.col("popularity").isNotNull()).join(lines, "artist").select(
        "track_name", "artist", "song_age_years", "popularity",
        fitted.alias("fitted"), (F.col("popularity") - fitted).alias("residual"),
    )


def popularity_decay_fit(clean: DataFrame) -> DataFrame:
    """Per artist, OLS of ln(1 + popularity) on age: decay rate and half-life."""
    rated = clean.filter(F.col("popularity").isNotNull()).withColumn(
        "_y", F.log1p(F.col("popularity").cast("double"))
    ).withColumn("_x", F.col("song_age_years").cast("double"))
    fit = rated.groupBy("artist").agg(F.count(F.lit(1)).alias("n"), *stats.ols_line("_y", "_x"))
    decay = -F.col("slope")
    return fit.select(
        "artist", "n", "intercept", decay.alias("decay"),
        F.when(decay > 0, F.log(F.lit(2.0)) / decay).alias("half_life_years"),
    )
