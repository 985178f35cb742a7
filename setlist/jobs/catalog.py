"""Jobs of the catalog build and cleaning, and of each of their stages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist import schemas, workspace
from setlist.functions import dates, metrics
from setlist.jobs import inputs, refresh
from setlist.operators import filters, ranking
from setlist.plans import albums, analyses, catalog, changes, cleaning, history, songs
from setlist.sources import csv, responses
from setlist.streaming.sinks import committed_versions, file_status

log = logging.getLogger(__name__)


# --- scans -------------------------------------------------------------------

def scan_album_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed album of each distinct listing page, every market."""
    return responses.scan_album_pages(inputs.table(spark, tables_dir, "album_pages"))


def scan_album_track_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed track entry of each distinct album track page."""
    return responses.scan_album_track_pages(inputs.table(spark, tables_dir, "album_track_pages"))


def scan_track_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per non-null track object of each distinct detail batch."""
    return inputs.track_details_flat(spark, tables_dir)


def track_detail_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One detail record per track id, from the earliest batch."""
    return catalog.track_detail_lookup(inputs.track_details_flat(spark, tables_dir, drop_repeats=False))


def track_detail_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each track's details with the time it held, written as a table."""
    states = history.track_detail_history(inputs.track_details_flat(spark, tables_dir, drop_repeats=False))
    return workspace.write_table(states, workspace.job_dir(spark, "track_detail_history"))


# --- build stages --------------------------------------------------------------

def filter_album_scope(
    spark: SparkSession, tables_dir: str, groups: Sequence[str] = filters.DEFAULT_GROUPS, market: str = filters.DEFAULT_MARKET
) -> DataFrame:
    """Listed albums and singles of one market."""
    return filters.filter_album_scope(scan_album_pages(spark, tables_dir), groups, market)


def filter_year_range(
    spark: SparkSession, tables_dir: str, start: int = filters.YEAR_START, end: int = filters.YEAR_END
) -> DataFrame:
    """In-scope listed albums whose date text has a year in the range."""
    return filters.filter_year_range(filter_album_scope(spark, tables_dir), start, end)


def filter_valid_track_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed track entries with a usable id."""
    return filters.filter_valid_track_id(scan_album_track_pages(spark, tables_dir))


def release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed year of every distinct release date text in listings and detail records."""
    texts = distinct_release_dates(spark, tables_dir)
    return texts.select("release_date", dates.release_year("release_date").alias("release_year"))


def distinct_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-null release date text of listing items and detail albums."""
    pages = inputs.table(spark, tables_dir, "album_pages")
    listed = pages.select(F.explode("items.release_date").alias("release_date"))
    batches = inputs.table(spark, tables_dir, "track_details")
    detailed = batches.select(F.explode("tracks.album.release_date").alias("release_date"))
    return listed.union(detailed).filter(F.col("release_date").isNotNull()).distinct()


def track_metrics(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Song age, minutes and staying index of every detailed track with a release year."""
    lookup = track_detail_lookup(spark, tables_dir)
    year = dates.release_year("release_date")
    with_year = lookup.select("track_id", "popularity", "duration_ms", year.alias("release_year")).filter(
        F.col("release_year").isNotNull()
    )
    age = metrics.song_age_years("release_year", as_of_year)
    return with_year.select(
        "track_id",
        "release_year",
        age.alias("song_age_years"),
        metrics.duration_min("duration_ms").alias("duration_min"),
        metrics.staying_index("popularity", age).alias("staying_index"),
    )


def join_artist_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range listed albums with the roster label and order of their artist."""
    return catalog.join_artist_albums(filter_year_range(spark, tables_dir), inputs.table(spark, tables_dir, "roster"))


def dedup_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First in-scope listing of each album per roster artist."""
    return catalog.dedup_albums(join_artist_albums(spark, tables_dir))


def join_album_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept albums expanded to their valid listed track ids."""
    entries = catalog.valid_track_entries(inputs.table(spark, tables_dir, "album_track_pages"))
    return catalog.join_album_tracks(dedup_albums(spark, tables_dir), entries)


def dedup_artist_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's distinct track ids at their first-seen position."""
    return catalog.dedup_artist_track_ids(join_album_tracks(spark, tables_dir))


def join_track_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's track ids with their detail record."""
    albums = catalog.build_albums(inputs.table(spark, tables_dir, "roster"), inputs.table(spark, tables_dir, "album_pages"))
    pairs = catalog.build_pairs(albums, inputs.table(spark, tables_dir, "album_track_pages"), carry=())
    return catalog.join_track_details(catalog.dedup_artist_track_ids(pairs), track_detail_lookup(spark, tables_dir))


def track_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster artist that keeps each catalog track, and how many artists list it."""
    return catalog.track_owner(join_track_details(spark, tables_dir))


# --- catalogs --------------------------------------------------------------------

def build_raw_catalog(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Build the raw catalog, write it as a table and return the table."""
    raw = inputs.raw_catalog(spark, tables_dir, as_of_year)
    return workspace.write_table(raw, workspace.job_dir(spark, "raw_catalog"))


def clean_catalog(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Build and clean the catalog, write the clean table and its audit, return the clean table.

    The raw catalog is written first so that the clean table and the audit both
    read the materialised table instead of rebuilding it from responses.
    """
    out = workspace.job_dir(spark, "clean_catalog")
    raw = workspace.write_table(inputs.raw_catalog(spark, tables_dir, as_of_year), f"{out}/raw")
    clean = workspace.write_table(cleaning.clean_catalog(raw), f"{out}/clean")
    audit = workspace.write_table(cleaning.cleaning_audit(raw, clean), f"{out}/audit")
    log.info("cleaning audit: %s", audit.first().asDict())
    return clean


def save_catalog(spark: SparkSession, tables_dir: str, path: str | None = None, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> str:
    """Save both catalogs with roster and artist attributes to a new folder, and return its path.

    The folder can be given to any analysis in place of the responses.
    """
    out = path or workspace.job_dir(spark, "saved_catalog")
    write = lambda df, name: workspace.write_table(df, responses.table_path(out, name))
    for name in ("roster", "artist_attrs"):
        write(inputs.table(spark, tables_dir, name), name)
    raw = write(inputs.raw_catalog(spark, tables_dir, as_of_year), inputs.RAW_TABLE)
    write(cleaning.clean_catalog(raw), inputs.CLEAN_TABLE)
    return out


def build_song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per song of the raw catalog; both the songs and which track belongs to which are written as tables."""
    out = workspace.job_dir(spark, "song_catalog")
    raw = inputs.raw_catalog_once(spark, tables_dir)
    membership = workspace.write_table(songs.song_membership(raw), f"{out}/membership")
    return workspace.write_table(songs.song_catalog(raw, membership), f"{out}/songs")


def build_album_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per album that listings or track details name, written as a table."""
    listed = responses.scan_album_pages(inputs.table(spark, tables_dir, "album_pages"), drop_repeats=False)
    detailed = inputs.track_details_flat(spark, tables_dir, drop_repeats=False)
    return workspace.write_table(albums.album_catalog(listed, detailed), workspace.job_dir(spark, "album_catalog"))


def catalog_change_feed(spark: SparkSession, tables_dir: str, since: str = "2025-05-16T00:00:00Z") -> DataFrame:
    """Tracks that responses fetched from ``since`` on added to, removed from or changed in the raw catalog, written as a table.

    Both states take each track's last fetched details.
    """
    saved = [inputs.table(spark, tables_dir, name) for name in ("album_pages", "album_track_pages", "track_details")]
    before = [table.filter(F.col("fetched_at") < F.lit(since).cast("timestamp")) for table in saved]
    roster = inputs.table(spark, tables_dir, "roster")
    old, new = (catalog.build_raw_catalog(roster, *tables, latest_details=True) for tables in (before, saved))
    return workspace.write_table(changes.catalog_changes(old, new), workspace.job_dir(spark, "catalog_changes"))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts reconciling the cleaning."""
    raw = inputs.raw_catalog_once(spark, tables_dir)
    return cleaning.cleaning_audit(raw, cleaning.clean_catalog(raw))


def filter_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog rows that are not variant recordings."""
    kept = cleaning.non_variant_rows(inputs.raw_catalog(spark, tables_dir))
    return kept.select("track_id", "artist", "track_name")


def filter_artist(spark: SparkSession, tables_dir: str, artist: str = "Midnight Compilation House") -> DataFrame:
    """One artist's rows of the clean catalog."""
    return filters.filter_artist(inputs.clean_catalog(spark, tables_dir), artist)


def title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact title among non-variant raw rows."""
    return cleaning.title_counts(cleaning.non_variant_rows(inputs.raw_catalog(spark, tables_dir)))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles on more than one non-variant raw row."""
    return cleaning.duplicate_titles(cleaning.non_variant_rows(inputs.raw_catalog(spark, tables_dir)))


def best_per_artist_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most popular non-variant row per artist and title."""
    return cleaning.best_per_artist_title(inputs.raw_catalog(spark, tables_dir))


def export_clean_catalog_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean catalog as CSV (header, byte-order mark, most popular first); return it read back.

    Each export gets a numbered folder ``v=<n>`` below ``path`` (by default a
    folder of its own); the highest one replaces those before it.  A folder
    that holds anything else is left alone and is an error.
    ``row_no`` numbers the rows read back in file order: part files by name,
    rows by their position in the file.
    """
    root = path or workspace.job_dir(spark, "clean_catalog_csv")
    versions = committed_versions(spark, root)
    if not versions and file_status(spark, root) is not None:
        raise FileExistsError(f"{root} exists and holds no earlier export")
    out = f"{root.rstrip('/')}/v={max(committed_versions(spark, root, marker=''), default=-1) + 1}"
    clean = inputs.clean_catalog(spark, tables_dir)
    csv.write_csv(clean.orderBy(*analyses.popularity_desc_title()), out)
    back = csv.scan_csv(spark, out, schemas.TRACKS).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_pos")
    )
    numbered = ranking.number_in_order(back.orderBy("_file", "_pos"), "row_no", 0)
    return numbered.select("row_no", *schemas.CLEAN_COLUMNS)


def incremental_catalog_refresh(spark: SparkSession, tables_dir: str, cutoff: str = refresh.DEFAULT_CUTOFF) -> DataFrame:
    """Build the raw catalog from responses before ``cutoff``, stop, resume with the rest."""
    return refresh.incremental_catalog_refresh(spark, tables_dir, cutoff)
