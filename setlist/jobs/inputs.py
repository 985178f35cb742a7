"""Shared inputs of the jobs: the saved tables and the catalogs derived from them.

A folder written by ``setlist.jobs.catalog.save_catalog`` can be given wherever
a job takes a folder of tables.  Jobs that need only the catalog then read the
saved one and no responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from setlist import schemas, workspace
from setlist.functions import metrics
from setlist.plans import catalog, cleaning
from setlist.sources import responses
from setlist.streaming.sinks import file_status

RAW_TABLE, CLEAN_TABLE = "tracks_raw", "tracks"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return responses.read_table(spark, tables_dir, name)


def saved_catalog(spark: SparkSession, tables_dir: str, schema: T.StructType, as_of_year: int) -> DataFrame | None:
    """The saved catalog of this schema with ages as of a year; None if the folder holds none."""
    path = responses.table_path(tables_dir, RAW_TABLE if schema == schemas.TRACKS_RAW else CLEAN_TABLE)
    if file_status(spark, f"{path}/_SUCCESS") is None:
        return None
    age = metrics.song_age_years("release_year", as_of_year)
    return spark.read.schema(schema).parquet(path).withColumns(
        {"song_age_years": age, "staying_index": metrics.staying_index("popularity", age)}
    )


def raw_catalog(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The raw catalog: the saved one, or a lazy plan over the saved responses."""
    saved = saved_catalog(spark, tables_dir, schemas.TRACKS_RAW, as_of_year)
    return saved if saved is not None else catalog.build_raw_catalog(
        table(spark, tables_dir, "roster"),
        table(spark, tables_dir, "album_pages"),
        table(spark, tables_dir, "album_track_pages"),
        table(spark, tables_dir, "track_details"),
        as_of_year=as_of_year,
    )


def clean_catalog(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The clean catalog: the saved one, or a lazy plan over the saved responses."""
    saved = saved_catalog(spark, tables_dir, schemas.TRACKS, as_of_year)
    return saved if saved is not None else cleaning.clean_catalog(raw_catalog(spark, tables_dir, as_of_year))


def track_details_flat(spark: SparkSession, tables_dir: str, drop_repeats: bool = True) -> DataFrame:
    return responses.scan_track_details(table(spark, tables_dir, "track_details"), drop_repeats=drop_repeats)


def _once(df: DataFrame) -> DataFrame:
    workspace.shared_dir(df.sparkSession)
    return df.checkpoint()


def raw_catalog_once(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The raw catalog computed once and checkpointed to the shared folder.

    For jobs that read the catalog more than once in one plan (a scalar
    subquery plus the rows): without it each use would rebuild the catalog
    from all responses.
    """
    return _once(raw_catalog(spark, tables_dir, as_of_year))


def clean_catalog_once(spark: SparkSession, tables_dir: str, as_of_year: int = metrics.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The clean catalog computed once and checkpointed (see :func:`raw_catalog_once`)."""
    return _once(clean_catalog(spark, tables_dir, as_of_year))
