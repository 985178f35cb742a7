"""The history of track details: every state a track went through, and which one held at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.operators import filters
from setlist.operators.dedup import keep_first

STATE_COLUMNS = ["track_name", "popularity", "duration_ms", "explicit", "album_id", "release_date", "isrc"]


def track_detail_history(details: DataFrame) -> DataFrame:
    """One row per run of equal states of a track, with the time it held.

    ``details`` is the flat output of :func:`setlist.sources.responses.scan_track_details`.
    Of several records fetched at one time, the one from the greatest batch and
    then the last position counts.  A state holds from its first fetch until
    the next state's; the last one has no end.  The periods of a track have no
    gaps and don't overlap.  Records are shuffled once, by track id.
    """
    valid = filters.filter_valid_track_id(details).select("track_id", "fetched_at", "batch_no", "entry_pos", *STATE_COLUMNS)
    observed = keep_first(valid.repartition("track_id"), ["track_id", "fetched_at"], [F.desc("batch_no"), F.desc("entry_pos")])
    in_time = Window.partitionBy("track_id").orderBy("fetched_at")
    state = F.struct(*STATE_COLUMNS)
    starts = observed.withColumn("is_new", ~state.eqNullSafe(F.lag(state).over(in_time))).filter("is_new")
    return starts.select(
        "track_id", *STATE_COLUMNS, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to")
    )


def details_at(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the details that held at ``at`` to rows of ``track_id`` and ``at``.

    A time on the border of two states belongs to the later one.  Tracks
    without a record by then get nulls; every lookup stays one row.
    """
    past = history.select(F.col("track_id").alias("known_id"), *[F.col(c).alias(f"{c}_then") for c in STATE_COLUMNS], "valid_from", "valid_to")
    held = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    return lookups.join(past, (F.col("track_id") == F.col("known_id")) & held, "left").drop("known_id")
