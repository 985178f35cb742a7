"""Declared schemas for every table the library reads or writes.

Saved crawl responses are nested (one row per response page or batch); the
catalogs are flat.  Every reader passes one of these schemas explicitly so a
drifting file never silently changes a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ROSTER = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("roster_pos", T.LongType()),
    ]
)

ARTIST_ATTRS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("gender", T.StringType()),
    ]
)

ALBUM_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("album_group", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField("total_tracks", T.LongType()),
    ]
)

ALBUM_PAGES = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(ALBUM_ITEM)),
    ]
)

TRACK_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("disc_number", T.LongType()),
        T.StructField("track_number", T.LongType()),
    ]
)

ALBUM_TRACK_PAGES = T.StructType(
    [
        T.StructField("album_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(TRACK_ITEM)),
    ]
)

TRACK_OBJECT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("disc_number", T.LongType()),
        T.StructField("track_number", T.LongType()),
        T.StructField(
            "external_ids", T.StructType([T.StructField("isrc", T.StringType())])
        ),
        T.StructField(
            "album",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("album_type", T.StringType()),
                    T.StructField("release_date", T.StringType()),
                ]
            ),
        ),
    ]
)

TRACK_DETAILS = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("tracks", T.ArrayType(TRACK_OBJECT)),
    ]
)

RESPONSE_TABLES = {
    "album_pages": ALBUM_PAGES,
    "album_track_pages": ALBUM_TRACK_PAGES,
    "track_details": TRACK_DETAILS,
}

TABLES = {
    "roster": ROSTER,
    "artist_attrs": ARTIST_ATTRS,
    **RESPONSE_TABLES,
}

# The raw catalog: one row per track id, as the collector saves it.
TRACKS_RAW = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("isrc", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("release_year", T.LongType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("duration_min", T.DoubleType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("disc_number", T.LongType()),
        T.StructField("track_number", T.LongType()),
        T.StructField("song_age_years", T.LongType()),
        T.StructField("staying_index", T.DoubleType()),
    ]
)

RAW_COLUMNS = [f.name for f in TRACKS_RAW.fields]

# Columns the cleaning step drops from the raw catalog.
DROPPED_BY_CLEANING = ["album_name", "artist_id", "album_id", "track_id", "isrc", "duration_min"]

# The clean catalog: one row per exact title.
TRACKS = T.StructType([f for f in TRACKS_RAW.fields if f.name not in DROPPED_BY_CLEANING])

CLEAN_COLUMNS = [f.name for f in TRACKS.fields]
