"""Jobs behind the dashboard pages: trends, profiles, hits, longevity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from setlist import schemas, workspace
from setlist.functions import metrics
from setlist.jobs import inputs
from setlist.jobs.catalog import save_catalog
from setlist.plans import analyses as A
from setlist.plans import artists, dashboard, sketches

BASELINE_ARTIST = "Midnight Compilation House"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.clean_catalog(spark, tables_dir)


def _clean_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.clean_catalog_once(spark, tables_dir)


def release_trend_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-catalog tracks and artists per release year."""
    return A.release_trend_yearly(_clean(spark, tables_dir))


def release_trend_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-catalog tracks per release year and quarter (null quarter without a usable month)."""
    return A.release_trend_quarterly(_clean(spark, tables_dir))


def artist_release_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per artist and calendar month of release, with each month's share."""
    return A.artist_release_calendar(_clean(spark, tables_dir))


def duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per release year and the change from the previous year with data."""
    return A.duration_trend(_clean(spark, tables_dir))


def artist_catalog_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per artist and release year with the artist's running total."""
    return A.artist_catalog_growth(_clean(spark, tables_dir))


def album_type_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and share per album type within each release year."""
    return A.album_type_mix_by_year(_clean(spark, tables_dir))


def yearly_top_tracks(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most popular tracks of each release year."""
    return A.yearly_top_tracks(_clean(spark, tables_dir), n)


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity count, mean, median and maximum per artist."""
    return A.artist_popularity(_clean(spark, tables_dir))


def group_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: artists compared on popularity, minutes and staying index.

    Written as a table and returned as read back.
    """
    report = A.group_profile(_clean(spark, tables_dir))
    return workspace.write_table(report, workspace.job_dir(spark, "group_profile"))


def explicit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of explicit tracks per artist among flagged tracks."""
    return A.explicit_share(_clean(spark, tables_dir))


def collab_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of titles crediting a collaborator per artist."""
    return A.collab_share(_clean(spark, tables_dir))


def popularity_distribution(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Popularity buckets per artist with each bucket's share."""
    return A.popularity_distribution(_clean(spark, tables_dir), width=width)


def top_tracks_per_artist(
    spark: SparkSession, tables_dir: str, artists: Sequence[str] | None = None, n: int = 10
) -> DataFrame:
    """The ``n`` most popular tracks of each chosen artist (all artists by default)."""
    return A.top_tracks_per_artist(_clean(spark, tables_dir), artists, n)


def sort_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean-catalog row with its position in popularity order."""
    return A.sort_by_popularity(_clean(spark, tables_dir))


def compare_to_baseline(
    spark: SparkSession, tables_dir: str, baseline: str = BASELINE_ARTIST, artists: Sequence[str] | None = None
) -> DataFrame:
    """Differences of each chosen artist's profile from a baseline artist's."""
    return A.compare_to_baseline(A.group_profile(_clean_once(spark, tables_dir)), baseline, artists)


def artist_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and mean popularity per artist and year with all subtotals."""
    return A.artist_year_rollup(_clean(spark, tables_dir))


def age_cohort_popularity(spark: SparkSession, tables_dir: str, edges: Sequence[int] = (0, 2, 4, 6, 11)) -> DataFrame:
    """Mean popularity per artist and age bucket."""
    return A.age_cohort_popularity(_clean(spark, tables_dir), edges)


def activity_vs_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation across artists of activity measures with mean popularity."""
    return A.activity_vs_popularity(_clean(spark, tables_dir))


def catalog_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers: tracks, artists, mean popularity and hits."""
    return A.catalog_kpis(_clean_once(spark, tables_dir))


def duration_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of track length per artist."""
    return A.duration_box_stats(_clean(spark, tables_dir))


def album_size_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of album sizes per album type, from the raw catalog."""
    return A.album_size_box_stats(inputs.raw_catalog(spark, tables_dir))


def hit_tracks(spark: SparkSession, tables_dir: str, q: float = 0.9) -> DataFrame:
    """The hit threshold and the number of hits."""
    return A.hit_tracks(_clean_once(spark, tables_dir), q)


def hit_staying_by_segment(spark: SparkSession, tables_dir: str, q: float = 0.9) -> DataFrame:
    """Staying power of hits by artist generation and gender."""
    return A.hit_staying_by_segment(
        _clean_once(spark, tables_dir), inputs.table(spark, tables_dir, "roster"),
        inputs.table(spark, tables_dir, "artist_attrs"), q,
    )


def generation_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist generations compared on explicit share, collaborations and popularity."""
    return A.generation_comparison(
        _clean(spark, tables_dir), inputs.table(spark, tables_dir, "roster"), inputs.table(spark, tables_dir, "artist_attrs")
    )


def hit_profile(spark: SparkSession, tables_dir: str, q: float = 0.9) -> DataFrame:
    """Hits and other tracks compared per album type."""
    return A.hit_profile(_clean_once(spark, tables_dir), q)


def long_lived_tracks(spark: SparkSession, tables_dir: str, min_age: int = 3, n: int = 20) -> DataFrame:
    """Top tracks by staying index among tracks of a minimum age."""
    return A.long_lived_tracks(_clean(spark, tables_dir), min_age, n)


def age_popularity_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of popularity on song age."""
    return A.age_popularity_regression(_clean(spark, tables_dir))


def popularity_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's popularity relative to the age regression line."""
    return A.popularity_residuals(_clean_once(spark, tables_dir))


def artist_popularity_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's popularity relative to what its artist's tracks of that age usually have."""
    return A.artist_popularity_residuals(_clean_once(spark, tables_dir))


def popularity_decay_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-artist decay rate and half-life of popularity with age."""
    return A.popularity_decay_fit(_clean(spark, tables_dir))


def approx_distinct_tracks_by_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct track ids fetched per artist crawl (HyperLogLog)."""
    return sketches.approx_distinct_tracks_by_artist(inputs.track_details_flat(spark, tables_dir, drop_repeats=False))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of track length per artist."""
    return sketches.approx_duration_quantiles(inputs.raw_catalog(spark, tables_dir))


def approx_title_heavy_hitters(spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Frequent raw-catalog titles with bounded-error counts (Misra-Gries)."""
    return sketches.approx_title_heavy_hitters(inputs.raw_catalog_once(spark, tables_dir), support, error)


def refresh_dashboard_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of all dashboard pages from a saved catalog, which is saved first unless ``tables_dir`` holds one."""
    is_saved = inputs.saved_catalog(spark, tables_dir, schemas.TRACKS, metrics.DEFAULT_AS_OF_YEAR) is not None
    saved = tables_dir if is_saved else save_catalog(spark, tables_dir)
    return dashboard.dashboard_pages(
        inputs.clean_catalog(spark, saved), inputs.table(spark, saved, "roster"), inputs.table(spark, saved, "artist_attrs")
    )


def credited_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster artists that each track title credits as collaborators."""
    return artists.credited_artists(inputs.raw_catalog(spark, tables_dir), inputs.table(spark, tables_dir, "roster"))


def artist_release_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases of steady release activity in each artist's career."""
    return artists.artist_release_phases(inputs.raw_catalog(spark, tables_dir))


def artist_rank_certainty(spark: SparkSession, tables_dir: str, min_rated: int = 30) -> DataFrame:
    """Each artist's popularity rank with the range of ranks that chance alone would give it."""
    return artists.artist_rank_certainty(_clean_once(spark, tables_dir), min_rated)
