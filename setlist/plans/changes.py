"""Differences between two states of the raw catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist import schemas


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that turn the raw catalog ``old`` into ``new``.

    One row per track that only one of them has (``added``, ``removed``) or
    whose columns differ (``changed``, with their names in ``changed_columns``).
    Nulls equal each other.  The catalog columns hold the new values, or the
    old ones of a removed track.  Both catalogs come partitioned by track id,
    so comparing them moves no rows.
    """
    columns = schemas.RAW_COLUMNS
    one = old.select("track_id", F.struct(*columns).alias("old"))
    other = new.select("track_id", F.struct(*columns).alias("new"))
    both = one.join(other, "track_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]
    names = F.when(F.col("change") == "changed", F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    return (
        both.withColumn("change", change).withColumn("changed_columns", names)
        .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select("change", "changed_columns", F.coalesce("new", "old").alias("row")).select("change", "changed_columns", "row.*")
    )
