"""Row filters of the catalog build and cleaning.

All are plain Column predicates, so Catalyst pushes what it can into the scan
and evaluates the rest in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import dates, text

DEFAULT_GROUPS = ("album", "single")
DEFAULT_MARKET = "KR"
YEAR_START, YEAR_END = 2010, 2025


def filter_album_scope(albums: DataFrame, groups: Sequence[str] = DEFAULT_GROUPS, market: str = DEFAULT_MARKET) -> DataFrame:
    """Listed albums of the requested groups in one market (exact, case-sensitive)."""
    return albums.filter(F.col("album_group").isin(*groups) & (F.col("market") == F.lit(market)))


def with_release_year(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    return df.withColumn("release_year", dates.release_year(date_col))


def filter_year_range(df: DataFrame, start: int = YEAR_START, end: int = YEAR_END, date_col: str = "release_date") -> DataFrame:
    """Rows whose date text has a year in ``[start, end]``; adds ``release_year``."""
    out = df if "release_year" in df.columns else with_release_year(df, date_col)
    return out.filter(F.col("release_year").between(start, end))


def filter_valid_track_id(entries: DataFrame, id_col: str = "track_id") -> DataFrame:
    """Entries with a usable id: not null and not empty (ids are not trimmed)."""
    return entries.filter(F.col(id_col) != F.lit(""))


def filter_variants(df: DataFrame, keywords=text.VARIANT_KEYWORDS, mode: str = "regex") -> DataFrame:
    """Drop variant recordings by title keyword; null titles are kept."""
    return df.filter(~text.is_variant("track_name", keywords, mode))


def filter_artist(df: DataFrame, artist: str) -> DataFrame:
    """One artist label's rows, compared exactly (no trimming or case folding)."""
    return df.filter(F.col("artist") == F.lit(artist))
