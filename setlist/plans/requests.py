"""What the crawl still has to ask for: listing pages, album track pages and track details.

A listing is complete when the pages lead from offset 0 to an empty one, each
page pointing at the offset after its last item.  Pages may overlap or lie
beyond a gap, so counting them is not enough; they are walked in order of
offset.  The walk needs one number per listing however long that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.operators import filters, ranking
from setlist.operators.dedup import asc, keep_first

IDS_PER_REQUEST = 50


def _walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The needed offset of each listing; pages come in order of listing, whether wanted, and offset."""
    listing, needed = None, None  # no offset is needed once an empty page is reached, or where none was asked for
    for frame in frames:
        found = []
        for name, is_wanted, offset, items in zip(frame["listing"], frame["is_wanted"], frame["offset"], frame["n_items"]):
            if name != listing:
                if needed is not None:
                    found.append((listing, needed))
                listing, needed = name, 0 if is_wanted else None
            elif not is_wanted and offset == needed:
                needed = needed + items if items else None
        yield pd.DataFrame(found, columns=["listing", "page_offset"])
    if needed is not None:
        yield pd.DataFrame([(listing, needed)], columns=["listing", "page_offset"])


def missing_pages(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """The next offset to ask for, for each incomplete listing.

    ``wanted`` has one column, the distinct ids of the listings to complete;
    ``pages`` has ``listing``, ``offset``, ``fetched_at`` and ``items``.  Pages
    without a list don't count; of several at one offset, the latest does, then
    the longest.  Returns ``listing`` and ``page_offset``.
    """
    first = wanted.select(F.col(wanted.columns[0]).alias("listing"), F.lit(True).alias("is_wanted"), F.lit(0).cast("long").alias("offset"), F.lit(0).alias("n_items"))
    saved = pages.filter(F.col("items").isNotNull()).select("listing", "offset", "fetched_at", F.size("items").alias("n_items"))
    counted = keep_first(saved, ["listing", "offset"], [F.desc("fetched_at"), F.desc("n_items")])
    rows = first.unionByName(counted.select("listing", F.lit(False).alias("is_wanted"), "offset", "n_items"))
    return (
        rows.repartition("listing").sortWithinPartitions("listing", F.desc("is_wanted"), "offset")
        .mapInPandas(_walk, "listing string, page_offset long")
    )


def missing_details(track_ids: DataFrame, details: DataFrame, per_request: int = IDS_PER_REQUEST) -> DataFrame:
    """Requests for listed tracks without details: ``artist_id``, ``page_offset`` and up to ``per_request`` ``track_ids``.

    A track that several artists list is asked for once, for the first of them
    in the roster.  Tracks are numbered by one distributed sort, so an artist
    with a large share of them is no single task.
    """
    known = filters.filter_valid_track_id(details).select("track_id").distinct()
    missing = keep_first(track_ids.join(known, "track_id", "left_anti"), ["track_id"], asc("roster_pos"))
    columns = ["artist_id", "album_pos", "track_pos", "album_id", "track_id"]
    numbered = ranking.global_row_number(missing.select(columns), [F.col(c) for c in columns], "row_no")
    firsts = numbered.groupBy("artist_id").agg(F.min("row_no").alias("first_no"))
    position = F.col("row_no") - F.col("first_no")
    return (
        numbered.join(firsts, "artist_id").select("artist_id", (position - position % per_request).alias("page_offset"), "row_no", "track_id")
        .groupBy("artist_id", "page_offset").agg(F.sort_array(F.collect_list(F.struct("row_no", "track_id"))).alias("ids"))
        .select("artist_id", "page_offset", F.col("ids.track_id").alias("track_ids"))
    )


def plan_missing_requests(
    roster: DataFrame, albums: DataFrame, track_ids: DataFrame, album_pages: DataFrame, album_track_pages: DataFrame,
    details: DataFrame, market: str = filters.DEFAULT_MARKET,
) -> DataFrame:
    """Every request that completes the crawl: ``kind``, ``artist_id``, ``album_id``, ``page_offset`` and ``track_ids``.

    ``albums`` and ``track_ids`` are the kept albums and the artists' track ids
    of the catalog build, ``details`` the flat detail records.
    """
    listings = missing_pages(
        roster.select("artist_id").distinct(), album_pages.filter(F.col("market") == market).withColumnRenamed("artist_id", "listing")
    )
    tracks = missing_pages(albums.select("album_id").distinct(), album_track_pages.withColumnRenamed("album_id", "listing"))
    request = lambda rows, kind, **columns: rows.select(
        F.lit(kind).alias("kind"), *[columns.get(c, F.lit(None).cast("string")).alias(c) for c in ("artist_id", "album_id")],
        "page_offset", columns.get("track_ids", F.lit(None).cast("array<string>")).alias("track_ids"),
    )
    return (
        request(listings, "albums", artist_id=F.col("listing"))
        .unionByName(request(tracks, "album_tracks", album_id=F.col("listing")))
        .unionByName(request(missing_details(track_ids, details), "tracks", artist_id=F.col("artist_id"), track_ids=F.col("track_ids")))
    )
