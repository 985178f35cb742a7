"""Cleaning: raw catalog to the 12-column clean catalog, and its audit.

Steps: drop id columns, remove variant recordings by title keyword, then keep
the most popular row per exact title.  Title dedup ignores the artist, so two
artists' different songs with one title collapse; ``keys`` makes it per artist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist import schemas
from setlist.functions import text
from setlist.operators import filters
from setlist.operators.dedup import keep_first

# Ties in popularity go to the earliest release, then the remaining columns;
# rows still tied are equal in every kept column, so the result is deterministic.
TIE_BREAK = ("release_date", "artist", "album_type", "disc_number", "track_number", "duration_ms", "explicit")


def popularity_order(tie_break: Sequence[str] = TIE_BREAK) -> list[Column]:
    return [F.col("popularity").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def drop_columns(df: DataFrame, cols: Sequence[str] = schemas.DROPPED_BY_CLEANING) -> DataFrame:
    """Drop the named columns; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def best_per_title(df: DataFrame, keys: Sequence[str] = ("track_name",)) -> DataFrame:
    """The most popular row per title (null titles form one group).

    A partial window limit keeps one row per title in each map task before the
    shuffle, so common titles ("Intro") and the null title do not skew it.
    """
    order = popularity_order([c for c in TIE_BREAK if c not in keys])
    return keep_first(df, list(keys), order)


def clean_catalog(raw: DataFrame, keywords=text.VARIANT_KEYWORDS, mode: str = "regex") -> DataFrame:
    """The clean catalog: one row per exact title, no variant titles, 12 columns."""
    kept = filters.filter_variants(drop_columns(raw), keywords, mode)
    return best_per_title(kept).select(*schemas.CLEAN_COLUMNS)


def non_variant_rows(raw: DataFrame, keywords=text.VARIANT_KEYWORDS, mode: str = "regex") -> DataFrame:
    """Raw rows passing the variant rule, all raw columns kept."""
    return filters.filter_variants(raw, keywords, mode)


def title_counts(rows: DataFrame) -> DataFrame:
    """Rows per non-null exact title."""
    return (
        rows.filter(F.col("track_name").isNotNull())
        .groupBy("track_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_titles(rows: DataFrame) -> DataFrame:
    """Titles on more than one row."""
    return title_counts(rows).filter(F.col("n") > 1)


def best_per_artist_title(raw: DataFrame, keywords=text.VARIANT_KEYWORDS, mode: str = "regex") -> DataFrame:
    """Most popular non-variant row per (artist, exact title): the per-artist dedup."""
    kept = filters.filter_variants(drop_columns(raw), keywords, mode)
    return best_per_title(kept, keys=("artist", "track_name")).select(*schemas.CLEAN_COLUMNS)


def cleaning_audit(raw: DataFrame, clean: DataFrame, keywords=text.VARIANT_KEYWORDS, mode: str = "regex") -> DataFrame:
    """One row reconciling the cleaning: rows in, variants out, repeats before and after.

    Per-title counts are computed once (one shuffle on the title, combined
    map-side); the variant flag depends only on the title, so all other counts
    are sums over those title groups.  The clean side is counted from the clean
    catalog itself, so the row checks the dedup rather than restating it.
    """
    per_title = raw.groupBy("track_name").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "variant", text.is_variant("track_name", keywords, mode)
    )
    before = per_title.agg(
        F.sum("n").alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("variant"), F.col("n"))), F.lit(0)).alias("variant_rows"),
        F.count_if(~F.col("variant") & F.col("track_name").isNotNull() & (F.col("n") > 1)).alias(
            "repeated_titles_before"
        ),
    )
    after = clean.groupBy("track_name").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("final_rows"),
        F.count_if(F.col("track_name").isNotNull() & (F.col("n") > 1)).alias("repeated_titles_after"),
    )
    final_rows = after.select(F.coalesce(F.col("final_rows"), F.lit(0))).scalar()
    repeated_after = after.select("repeated_titles_after").scalar()
    input_rows = F.coalesce(F.col("input_rows"), F.lit(0))
    return before.select(
        input_rows.cast("bigint").alias("input_rows"),
        F.col("variant_rows").cast("bigint").alias("variant_rows"),
        (input_rows - F.col("variant_rows")).cast("bigint").alias("remaining_rows"),
        F.col("repeated_titles_before").cast("bigint").alias("repeated_titles_before"),
        final_rows.cast("bigint").alias("final_rows"),
        repeated_after.cast("bigint").alias("repeated_titles_after"),
    )
