"""Incremental catalog build: persist reduced state, then fold in new responses.

The catalog depends on responses only through three reductions, each of which
absorbs new rows by the same reduction:

* listed albums:  least ``album_pos`` per (artist, album) in scope;
* track entries:  the set of valid (album, track position, track id);
* detail records: the entry with the least (batch, position) per track id.

A refresh reduces only the new rows, adds them to the saved state, and
recomputes catalog rows only for tracks the new rows can affect: ids on new
entries, ids with new detail records, and ids listed on albums whose
listing changed.  Those rows replace the old ones; all others are kept.

Albums and entries are saved clustered by album id, details and catalog rows by
track id.  So they are merged and joined where they lie: only new rows and
narrow rows of ids are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist import schemas
from setlist.functions import dates, metrics
from setlist.operators.dedup import asc, keep_first
from setlist.plans import catalog
from setlist.sources import responses


@dataclass
class CatalogState:
    albums: DataFrame   # artist_id, album_id, album_pos
    entries: DataFrame  # album_id, track_pos, track_id
    details: DataFrame  # catalog.DETAIL_COLUMNS

    KEYS = {"albums": "album_id", "entries": "album_id", "details": "track_id"}

    def tables(self) -> dict[str, DataFrame]:
        return {"albums": self.albums, "entries": self.entries, "details": self.details}


def _first_listings(albums: DataFrame) -> DataFrame:
    return albums.repartition("album_id").groupBy("artist_id", "album_id").agg(F.min("album_pos").alias("album_pos"))


def _distinct_entries(entries: DataFrame) -> DataFrame:
    return entries.repartition("album_id").distinct()


def reduce_responses(album_pages: DataFrame, album_track_pages: DataFrame, track_details: DataFrame) -> CatalogState:
    """Reduce a set of responses to catalog state, for all artists, as the roster may gain some later."""
    albums = _first_listings(catalog.listed_albums(album_pages))
    entries = _distinct_entries(catalog.valid_track_entries(album_track_pages).select("album_id", "track_pos", "track_id"))
    details = catalog.track_detail_lookup(responses.scan_track_details(track_details, drop_repeats=False))
    return CatalogState(albums, entries, details)


def merge_state(added: CatalogState) -> CatalogState:
    """Reduce state that several refreshes have added to; rows added twice change nothing."""
    details = keep_first(added.details, ["track_id"], asc("batch_no", "entry_pos"))
    return CatalogState(_first_listings(added.albums), _distinct_entries(added.entries), details)


def catalog_from_state(
    state: CatalogState, roster: DataFrame, only_tracks: DataFrame | None = None,
    as_of_year: int = metrics.DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Raw catalog rows from state, optionally only for the track ids in ``only_tracks``."""
    label = ["artist"]
    albums = state.albums.join(roster.select("artist_id", "artist", "roster_pos"), "artist_id")
    pairs = albums.join(state.entries, "album_id").repartition("track_id")
    if only_tracks is not None:
        pairs = pairs.join(only_tracks, "track_id", "left_semi")
    track_ids = catalog.dedup_artist_track_ids(pairs, label)
    detailed = catalog.join_track_details(track_ids, state.details, label).filter(dates.in_year_range("release_date"))
    owned = catalog.dedup_track_id(detailed)
    year = dates.release_year("release_date")
    age = metrics.song_age_years(year, as_of_year)
    return owned.select(
        "artist", "artist_id", F.col("detail_album_id").alias("album_id"), "album_name", "album_type", "track_id",
        "track_name", "isrc", "release_date", year.alias("release_year"), "popularity", "duration_ms",
        metrics.duration_min("duration_ms").alias("duration_min"), "explicit", "disc_number", "track_number",
        age.alias("song_age_years"), metrics.staying_index("popularity", age).alias("staying_index"),
    ).select(*schemas.RAW_COLUMNS)


def affected_tracks(merged: CatalogState, new: CatalogState) -> DataFrame:
    """Track ids whose catalog row may change because of ``new`` state rows."""
    from_entries = new.entries.select("track_id")
    from_details = new.details.select("track_id")
    from_albums = merged.entries.join(new.albums.select("album_id").distinct(), "album_id", "left_semi").select("track_id")
    return from_entries.unionByName(from_details).unionByName(from_albums).distinct()


def upsert_catalog(old_catalog: DataFrame, recomputed: DataFrame, affected: DataFrame) -> DataFrame:
    """Replace the rows of affected track ids (a track that no longer qualifies is removed)."""
    return old_catalog.join(affected, "track_id", "left_anti").select(*schemas.RAW_COLUMNS).unionByName(recomputed)


def before(df: DataFrame, cutoff: str) -> DataFrame:
    return df.filter(F.col("fetched_at") < F.to_timestamp(F.lit(cutoff)))


def at_or_after(df: DataFrame, cutoff: str) -> DataFrame:
    return df.filter(F.col("fetched_at") >= F.to_timestamp(F.lit(cutoff)))

