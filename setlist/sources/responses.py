"""Readers and scans for saved crawl responses.

The crawl saves each service response as one row: an album listing page, an
album's track page, or a batch of full track objects.  Readers apply the
declared schemas; scans unnest the nested lists into one flat row per element,
carrying the element's position so that "first seen" orders survive the
distributed read (Spark rows have no inherent order).

Retried responses are saved as exact copies.  The scans can drop them by the
columns that identify a response; downstream keep-first steps are unaffected
by copies, so the catalog build skips that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist import schemas

# Columns that identify one saved response; rows equal in them are copies.
RESPONSE_KEYS = {
    "album_pages": ["artist_id", "market", "fetched_at", "offset"],
    "album_track_pages": ["album_id", "artist_id", "fetched_at", "offset"],
    "track_details": ["batch_no"],
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema (Parquet or JSON Lines)."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    path = table_path(tables_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt in ("json", "jsonl"):
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def drop_copies(df: DataFrame, table: str) -> DataFrame:
    """Drop exact repeated responses (retries) by the response's identifying columns."""
    return df.dropDuplicates(RESPONSE_KEYS[table])


# Output column -> field of a listed item, for each listing table.
ALBUM_ITEM_FIELDS = {
    "album_id": "id", "album_name": "name", "release_date": "release_date",
    "album_group": "album_group", "album_type": "album_type", "total_tracks": "total_tracks",
}
TRACK_ITEM_FIELDS = {"track_id": "id", "track_name": "name", "disc_number": "disc_number", "track_number": "track_number"}


def _explode_items(pages: DataFrame, keys: list[str], fields: dict[str, str], pos_name: str) -> DataFrame:
    """One row per list item with ``pos_name = offset + index`` and the chosen item fields.

    Items are read as parallel arrays of only the chosen fields
    (``items.<field>``), which lets the Parquet reader skip every other nested
    column, for example the long title strings when only ids are needed.
    """
    zipped = F.arrays_zip(*[F.col(f"items.{src}").alias(out) for out, src in fields.items()])
    exploded = pages.select(*keys, "offset", F.posexplode(zipped).alias("pos", "e"))
    return exploded.select(
        *keys, (F.col("offset") + F.col("pos")).alias(pos_name), *[F.col(f"e.{out}").alias(out) for out in fields]
    )


def _chosen(all_fields: dict[str, str], columns) -> dict[str, str]:
    return all_fields if columns is None else {c: all_fields[c] for c in columns}


def scan_album_pages(pages: DataFrame, drop_repeats: bool = True, columns=None) -> DataFrame:
    """One row per listed album with ``album_pos = offset + index`` in its page.

    ``columns`` limits the item fields read (default: all).
    """
    if drop_repeats:
        pages = drop_copies(pages, "album_pages")
    return _explode_items(
        pages, ["artist_id", "market", "fetched_at"], _chosen(ALBUM_ITEM_FIELDS, columns), "album_pos"
    )


def scan_album_track_pages(pages: DataFrame, drop_repeats: bool = True, columns=None) -> DataFrame:
    """One row per listed track entry, ``track_pos = offset + index``; ids kept as given.

    ``columns`` limits the item fields read (default: all).
    """
    if drop_repeats:
        pages = drop_copies(pages, "album_track_pages")
    return _explode_items(
        pages, ["artist_id", "album_id", "fetched_at"], _chosen(TRACK_ITEM_FIELDS, columns), "track_pos"
    )


def flatten_tracks(t: Column) -> list[Column]:
    """Flat columns of a nested track object; ``isrc`` and album fields are null when their struct is."""
    return [
        t["id"].alias("track_id"),
        t["name"].alias("track_name"),
        t["popularity"].alias("popularity"),
        t["duration_ms"].alias("duration_ms"),
        t["explicit"].alias("explicit"),
        t["disc_number"].alias("disc_number"),
        t["track_number"].alias("track_number"),
        t["external_ids"]["isrc"].alias("isrc"),
        t["album"]["id"].alias("album_id"),
        t["album"]["name"].alias("album_name"),
        t["album"]["album_type"].alias("album_type"),
        t["album"]["release_date"].alias("release_date"),
    ]


def scan_track_details(batches: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """One flat row per non-null track object, with its 0-based ``entry_pos`` in the batch."""
    if drop_repeats:
        batches = drop_copies(batches, "track_details")
    exploded = batches.select(
        "batch_no", "artist_id", "fetched_at", F.posexplode("tracks").alias("entry_pos", "t")
    ).filter(F.col("t").isNotNull())
    return exploded.select(
        "batch_no",
        "artist_id",
        "fetched_at",
        F.col("entry_pos").cast("bigint").alias("entry_pos"),
        *flatten_tracks(F.col("t")),
    )
