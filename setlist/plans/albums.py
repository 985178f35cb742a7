"""Albums as listings and track details together know them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.functions import dates

PRECISIONS = ("day", "month", "year")  # the most precise first
_FACTS = ["album_id", "fetched_at", "album_name", "album_type", "release_date"]


def _latest(value: str) -> Column:
    """The latest fetched value that isn't null, of several the least."""
    known = F.when(F.col(value).isNotNull(), F.struct(-F.unix_micros("fetched_at"), F.col(value).alias("value")))
    return F.min(known)["value"].alias(value)


def album_catalog(listed: DataFrame, detailed: DataFrame) -> DataFrame:
    """One row per album id, settled where the sources disagree.

    ``listed`` and ``detailed`` are the outputs of
    :func:`setlist.sources.responses.scan_album_pages` and ``scan_track_details``.
    The most precise valid release date wins, then the latest fetched.
    ``date_conflict`` tells whether another valid date contradicts it; a less
    precise one that it starts with doesn't.  Every figure is a mergeable
    aggregate, so an album on very many rows is reduced before the shuffle.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = listed.select(*_FACTS, "total_tracks", "artist_id").unionByName(
        detailed.select(*_FACTS, nothing("long").alias("total_tracks"), nothing("string").alias("artist_id"))
    ).filter("album_id != ''").withColumn("precision", dates.date_precision("release_date"))

    rank = F.array_position(F.array(*map(F.lit, PRECISIONS)), F.col("precision"))
    dated = F.struct(rank, -F.unix_micros("fetched_at"), "release_date", "precision")
    ends = {
        f"{end.__name__}_{p}": end(F.when(F.col("precision") == p, F.col("release_date")))
        for p in PRECISIONS for end in (F.min, F.max)
    }
    albums = rows.groupBy("album_id").agg(
        F.min(F.when(F.col("precision").isNotNull(), dated)).alias("date"),
        _latest("album_name"), _latest("album_type"),
        F.max(F.when(F.col("total_tracks").isNotNull(), F.struct("fetched_at", "total_tracks")))["total_tracks"].alias("total_tracks"),
        F.count_distinct("artist_id").alias("artists"),
        *[column.alias(name) for name, column in ends.items()],
    )
    # Dates of one precision all agree with the chosen one if the least and the greatest do.
    conflict = F.exists(F.array(*ends), lambda d: F.coalesce(~F.col("date.release_date").startswith(d), F.lit(False)))
    return albums.select(
        "album_id", "album_name", "album_type", "date.release_date", "date.precision", conflict.alias("date_conflict"),
        "total_tracks", "artists",
    )
