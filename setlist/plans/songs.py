"""Songs: catalog tracks that are the same song under several ids, titles or releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.functions import text
from setlist.operators.graph import connected_components


def _links(rows: DataFrame, *keys: str) -> DataFrame:
    """Link every track to the least one with the same keys; a group of n tracks gives n - 1 links."""
    least = rows.groupBy(*keys).agg(F.min("track_id").alias("dst"), F.max("track_id").alias("last")).filter("dst < last")
    return rows.join(least, [*keys]).filter("track_id > dst").select(F.col("track_id").alias("src"), "dst")


def song_membership(raw: DataFrame) -> DataFrame:
    """The song of every raw catalog track: ``track_id`` and ``song_id``, the least track id of the song.

    Two tracks are the same song if they share a recording code, or the artist
    and :func:`setlist.functions.text.song_key`, directly or through others.
    Null and empty codes and titles without any text link nothing.
    """
    keyed = raw.select("track_id", "isrc", "artist_id", text.song_key(F.col("track_name")).alias("song_key"))
    same_code = _links(keyed.filter("isrc != ''").select("track_id", "isrc"), "isrc")
    same_title = _links(keyed.filter("song_key != '' and artist_id is not null").drop("isrc"), "artist_id", "song_key")
    songs = connected_components(same_code.unionByName(same_title))
    return raw.select("track_id").join(songs.withColumnRenamed("node", "track_id"), "track_id", "left").select(
        "track_id", F.coalesce("component", "track_id").alias("song_id")
    )


def _best_first() -> Column:
    """Orders by popularity, highest first and null last, then by track id."""
    return F.struct(F.col("popularity").isNull(), -F.col("popularity"), "track_id", "track_name", "artist", "popularity")


def song_catalog(raw: DataFrame, membership: DataFrame) -> DataFrame:
    """One row per song with its size, artists, first year and most popular track."""
    songs = raw.join(membership, "track_id").groupBy("song_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.min("release_year").alias("first_year"),
        F.min(_best_first()).alias("lead"),
    )
    return songs.select(
        "song_id", "tracks", "artists", "first_year", F.col("lead.track_id").alias("lead_track_id"),
        "lead.track_name", "lead.artist", "lead.popularity",
    )
