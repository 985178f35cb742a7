"""Keep-first deduplication.

Saved responses have no row order, so "first" is always an explicit total
order over columns.  ``row_number() == 1`` over a window lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle: every map task already keeps
only its own best row per key, so a hot key (a common title, the null title,
a catch-all artist) sends one row per task, not all of its rows, through the
exchange.  ``dropDuplicates`` is not a substitute: it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_first_rn"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the least row under ``order`` (a list of sort Columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def top_n(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per ``keys`` under ``order``, with a 1-based ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).filter(F.col(rank_col) <= n)


def asc(*cols: str) -> list[Column]:
    """Ascending, nulls last, for each column."""
    return [F.col(c).asc_nulls_last() for c in cols]
