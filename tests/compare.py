"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("roster", "artist_attrs", "album_pages", "album_track_pages", "track_details")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def rows_of_spark(df, columns) -> list:
    return [tuple(_norm(r[c], 12) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], 12) for i in idx) for row in rel.fetchall()]


def assert_same(df, con, sql: str, columns=None) -> int:
    """Assert equal multisets of rows (floats equal to 1e-9 relative); returns the row count."""
    columns = list(columns or df.columns)
    got = sorted(rows_of_spark(df, columns), key=_sort_key)
    want = sorted(rows_of_duck(con, sql, columns), key=_sort_key)
    if len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)):
        return len(got)
    extra = list((Counter(got) - Counter(want)).items())[:5]
    missing = list((Counter(want) - Counter(got)).items())[:5]
    raise AssertionError(
        f"rows differ: spark {len(got)}, duckdb {len(want)}; only in spark {extra}; only in duckdb {missing}"
    )
