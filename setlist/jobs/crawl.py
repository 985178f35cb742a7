"""Jobs on crawl health and catalog quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist import workspace
from setlist.jobs import inputs
from setlist.jobs.catalog import dedup_albums, dedup_artist_track_ids, distinct_release_dates
from setlist.plans import cleaning, crawl, quality, requests


def _responses(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inputs.table(spark, tables_dir, "album_pages"),
        inputs.table(spark, tables_dir, "album_track_pages"),
        inputs.table(spark, tables_dir, "track_details"),
    )


def crawl_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums and tracks listed, kept, detailed and catalogued per roster artist."""
    pages, track_pages, details = _responses(spark, tables_dir)
    return crawl.crawl_coverage_report(
        inputs.table(spark, tables_dir, "roster"), pages, track_pages, details, inputs.raw_catalog(spark, tables_dir)
    )


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected response elements (with reasons) and the accepted ones; return the rejects."""
    pages, track_pages, details = _responses(spark, tables_dir)
    out = workspace.job_dir(spark, "quarantine")
    for name, accepted in crawl.accepted_elements(pages, track_pages, details).items():
        accepted.write.parquet(f"{out}/accepted/{name}")
    rejected = crawl.quarantine_bad_responses(pages, track_pages, details)
    return workspace.write_table(rejected, f"{out}/rejected")


def plan_missing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing page, album track page and batch of track ids that the crawl still has to ask for."""
    pages, track_pages, _ = _responses(spark, tables_dir)
    return requests.plan_missing_requests(
        inputs.table(spark, tables_dir, "roster"), dedup_albums(spark, tables_dir), dedup_artist_track_ids(spark, tables_dir),
        pages, track_pages, inputs.track_details_flat(spark, tables_dir, drop_repeats=False),
    )


def market_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets in which each artist's albums are listed."""
    return crawl.market_availability(inputs.table(spark, tables_dir, "album_pages"))


def album_track_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared album sizes against listed and detailed track ids."""
    pages, track_pages, details = _responses(spark, tables_dir)
    return crawl.album_track_completeness(inputs.table(spark, tables_dir, "roster"), pages, track_pages, details)


def shared_tracks_across_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks listed by several roster artists, with the artist that keeps them."""
    return crawl.shared_tracks_across_artists(dedup_artist_track_ids(spark, tables_dir))


def artist_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of roster artists connected by albums they both list."""
    return crawl.artist_collaboration_components(
        inputs.table(spark, tables_dir, "roster"), inputs.table(spark, tables_dir, "album_pages")
    )


def cross_artist_title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several artists, which the title dedup collapses."""
    return quality.cross_artist_title_collisions(cleaning.non_variant_rows(inputs.raw_catalog(spark, tables_dir)))


def isrc_shared_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording codes shared by several track ids."""
    return quality.isrc_shared_recordings(inputs.raw_catalog(spark, tables_dir))


def album_popularity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, popularity and lead track per album."""
    return quality.album_popularity_summary(inputs.raw_catalog(spark, tables_dir))


def popularity_rank_in_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's popularity rank within its album."""
    return quality.popularity_rank_in_album(inputs.raw_catalog(spark, tables_dir))


def release_gap_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive release dates per artist."""
    return quality.release_gap_per_artist(inputs.raw_catalog(spark, tables_dir))


def artist_activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year, active years, tracks and albums per artist."""
    return quality.artist_activity_timeline(inputs.raw_catalog(spark, tables_dir))


def variant_removal_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows matched by each variant keyword."""
    return quality.variant_removal_by_keyword(inputs.raw_catalog(spark, tables_dir))


def title_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean titles differing only in case, spacing or Unicode form."""
    return quality.title_case_collisions(inputs.clean_catalog(spark, tables_dir))


def title_similarity_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differently written titles of one artist that name the same song."""
    return quality.title_similarity_variants(inputs.raw_catalog(spark, tables_dir))


def coerce_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed parts and precision of every distinct release date text."""
    return quality.coerce_release_dates(distinct_release_dates(spark, tables_dir))
