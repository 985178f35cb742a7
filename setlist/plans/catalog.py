"""The catalog build: saved crawl responses to the raw track catalog.

The collector walks roster artists, lists their albums, lists each album's
tracks and looks up full track objects in batches.  Here the same walk is one
lazy plan of scans, filters, equi-joins and keep-first steps:

    album listings --scope/year--> roster join --> first listing per (artist, album)
        --album_id--> listed track ids --> first occurrence per (artist, track)
        --track_id--> earliest detail record --> detail year check
        --> first roster artist per track --> derived measures

Each stage is a public function so it can be inspected or reused alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist import schemas
from setlist.functions import dates, metrics
from setlist.operators import filters
from setlist.operators.dedup import asc, keep_first
from setlist.sources import responses


def join_artist_albums(albums: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach roster label and order; albums of artists not in the roster drop out.

    The roster is a small dimension; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and falls back to a
    sort-merge join otherwise.
    """
    r = roster.select("artist_id", "artist", "roster_pos")
    joined = albums.join(r, "artist_id")
    rest = [c for c in albums.columns if c != "artist_id"]
    return joined.select("artist", "roster_pos", "artist_id", *rest)


def listed_albums(
    album_pages: DataFrame,
    groups: Sequence[str] = filters.DEFAULT_GROUPS,
    market: str = filters.DEFAULT_MARKET,
    start: int = filters.YEAR_START,
    end: int = filters.YEAR_END,
    drop_repeats: bool = False,
) -> DataFrame:
    """Listed albums in scope (market, group, year), of all artists."""
    albums = responses.scan_album_pages(
        album_pages, drop_repeats=drop_repeats, columns=["album_id", "release_date", "album_group", "album_type"]
    )
    return filters.filter_year_range(filters.filter_album_scope(albums, groups, market), start, end)


def scoped_albums(roster: DataFrame, album_pages: DataFrame, **scope) -> DataFrame:
    """Listed albums in scope for roster artists, with roster columns."""
    return join_artist_albums(listed_albums(album_pages, **scope), roster)


def dedup_albums(joined_albums: DataFrame) -> DataFrame:
    """First in-scope listing of each album per artist (least ``album_pos``, then ``fetched_at``)."""
    first = keep_first(joined_albums, ["artist_id", "album_id"], asc("album_pos", "fetched_at"))
    return first.select(
        "artist", "roster_pos", "artist_id", "album_id", "album_pos",
        "release_date", "release_year", "album_group", "album_type",
    )


def valid_track_entries(album_track_pages: DataFrame, drop_repeats: bool = False) -> DataFrame:
    """Listed track entries with a usable id."""
    entries = responses.scan_album_track_pages(album_track_pages, drop_repeats=drop_repeats, columns=["track_id"])
    return filters.filter_valid_track_id(entries)


def join_album_tracks(kept_albums: DataFrame, entries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Expand each kept album to the valid track ids on its pages (fetched under any artist).

    The result is a set: pages fetched twice, or under two artists, add nothing.
    Entries (the largest input) are shuffled once, by ``album_id``: the
    duplicate removal and the join both reuse that partitioning.
    """
    ids = entries.select("album_id", "track_pos", "track_id").repartition("album_id").dropDuplicates(
        ["album_id", "track_pos", "track_id"]
    )
    albums = kept_albums.select("artist_id", "roster_pos", "album_id", "album_pos", *carry)
    return albums.join(ids, "album_id").select(
        "artist_id", "roster_pos", "album_id", "album_pos", "track_pos", "track_id", *carry
    )


def dedup_artist_track_ids(album_tracks: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each artist's distinct track ids at their first-seen position across its albums."""
    first = keep_first(album_tracks, ["artist_id", "track_id"], asc("album_pos", "track_pos", "album_id"))
    return first.select("artist_id", "roster_pos", "track_id", "album_id", "album_pos", "track_pos", *carry)


DETAIL_COLUMNS = [
    "track_id", "batch_no", "entry_pos", "track_name", "popularity", "duration_ms", "explicit",
    "disc_number", "track_number", "isrc", "album_id", "album_name", "album_type", "release_date",
]


def track_detail_lookup(details: DataFrame, latest: bool = False) -> DataFrame:
    """One detail record per track id: the entry from the least batch, then least position.

    With ``latest`` it is the last fetched one, of several the last of the greatest batch.
    ``details`` is the flat output of :func:`setlist.sources.responses.scan_track_details`.
    """
    valid = filters.filter_valid_track_id(details)
    order = [F.desc(c) for c in ("fetched_at", "batch_no", "entry_pos")] if latest else asc("batch_no", "entry_pos")
    return keep_first(valid, ["track_id"], order).select(*DETAIL_COLUMNS)


def join_track_details(track_ids: DataFrame, lookup: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Attach the detail record to each artist's track id; ids without details drop out."""
    detail = lookup.select(
        "track_id", "track_name", "popularity", "duration_ms", "explicit", "disc_number",
        "track_number", "isrc", F.col("album_id").alias("detail_album_id"), "album_name",
        "album_type", "release_date",
    )
    ids = track_ids.select("artist_id", "roster_pos", "track_id", "album_pos", "track_pos", *carry)
    return ids.join(detail, "track_id").select(
        "artist_id", "roster_pos", "track_id", "album_pos", "track_pos", "track_name", "popularity",
        "duration_ms", "explicit", "disc_number", "track_number", "isrc", "detail_album_id",
        "album_name", "album_type", "release_date", *carry,
    )


def dedup_track_id(detailed: DataFrame, order: Sequence[str] = ("roster_pos", "album_pos", "track_pos")) -> DataFrame:
    """One row per track id across all artists: the least under ``order`` (earliest roster artist)."""
    return keep_first(detailed, ["track_id"], asc(*order))


def track_owner(detailed: DataFrame, start: int = filters.YEAR_START, end: int = filters.YEAR_END) -> DataFrame:
    """Owner of each in-range track: the listing artist earliest in the roster.

    One partial/final aggregation on ``track_id``: the least
    ``(roster_pos, album_pos, track_pos)`` wins, and the candidate count is the
    row count because input rows are unique per ``(artist_id, track_id)``.
    """
    in_range = detailed.filter(dates.in_year_range("release_date", start, end))
    agg = in_range.groupBy("track_id").agg(
        F.min(F.struct("roster_pos", "album_pos", "track_pos", "artist_id")).alias("w"),
        F.count(F.lit(1)).alias("candidate_artists"),
    )
    return agg.select(
        "track_id", F.col("w.artist_id").alias("artist_id"), F.col("w.roster_pos").alias("roster_pos"),
        "candidate_artists",
    )


def build_albums(
    roster: DataFrame, album_pages: DataFrame, groups: Sequence[str] = filters.DEFAULT_GROUPS,
    market: str = filters.DEFAULT_MARKET, start: int = filters.YEAR_START, end: int = filters.YEAR_END,
) -> DataFrame:
    """Kept albums as the build computes them: partitioned by album id once, so the
    first-listing dedup and the join with track entries share that shuffle."""
    return dedup_albums(scoped_albums(roster, album_pages, groups=groups, market=market, start=start, end=end).repartition("album_id"))


def build_pairs(albums: DataFrame, album_track_pages: DataFrame, carry: Sequence[str] = ("artist",)) -> DataFrame:
    """Listed (artist, album, track) rows as the build computes them, partitioned by track id once:
    the per-artist dedup, the detail join and the owner choice all cluster by track id."""
    return join_album_tracks(albums, valid_track_entries(album_track_pages), carry).repartition("track_id")


def build_raw_catalog(
    roster: DataFrame,
    album_pages: DataFrame,
    album_track_pages: DataFrame,
    track_details: DataFrame,
    as_of_year: int = metrics.DEFAULT_AS_OF_YEAR,
    groups: Sequence[str] = filters.DEFAULT_GROUPS,
    market: str = filters.DEFAULT_MARKET,
    start: int = filters.YEAR_START,
    end: int = filters.YEAR_END,
    latest_details: bool = False,
) -> DataFrame:
    """The 18-column raw catalog, one row per track id (lazy; nothing runs until an action).

    Details are those of a track's first batch, or with ``latest_details`` the last fetched.
    Exact repeated responses need no separate pass: every keep-first step is
    idempotent under copies.
    """
    albums = build_albums(roster, album_pages, groups, market, start, end)
    # The roster label rides along from the roster join, so no second join is needed.
    label = ["artist"]
    pairs = build_pairs(albums, album_track_pages, label)
    track_ids = dedup_artist_track_ids(pairs, label)
    lookup = track_detail_lookup(responses.scan_track_details(track_details, drop_repeats=False), latest_details)
    detailed = join_track_details(track_ids, lookup, label).filter(dates.in_year_range("release_date", start, end))
    owned = dedup_track_id(detailed)
    year = dates.release_year("release_date")
    age = metrics.song_age_years(year, as_of_year)
    out = owned.select(
        "artist",
        "artist_id",
        F.col("detail_album_id").alias("album_id"),
        "album_name",
        "album_type",
        "track_id",
        "track_name",
        "isrc",
        "release_date",
        year.alias("release_year"),
        "popularity",
        "duration_ms",
        metrics.duration_min("duration_ms").alias("duration_min"),
        "explicit",
        "disc_number",
        "track_number",
        age.alias("song_age_years"),
        metrics.staying_index("popularity", age).alias("staying_index"),
    )
    return out.select(*schemas.RAW_COLUMNS)
