"""Where jobs persist tables, checkpoints and stream state.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; every job
writes below it so that outputs and checkpoints survive the loss of an
executor.  Only a local-mode session without that setting gets a fresh
private folder (as in tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables"
        )
    local = tempfile.mkdtemp(prefix="setlist-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, unique so concurrent runs never collide."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back (cuts the lineage)."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_count(spark: SparkSession) -> int:
    """How many parts Spark deals a shuffled table into; tables clustered so join with it as they are."""
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _clustered(spark: SparkSession, path: str, schema: T.StructType, key: str, count: int) -> Iterator[str]:
    """A catalog entry for the files at ``path``, as only that can tell Spark how they are clustered."""
    name, location = f"setlist_{uuid.uuid4().hex}", path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {count} BUCKETS LOCATION '{location}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")  # the entry alone: files at a given location stay


def read_clustered(spark: SparkSession, path: str, schema: T.StructType, key: str, count: int) -> DataFrame:
    """A table saved by :func:`append_clustered`; joins and groups by ``key`` need no shuffle of it."""
    with _clustered(spark, path, schema, key, count) as name:
        return spark.table(name)


def append_clustered(df: DataFrame, path: str, key: str, count: int) -> DataFrame:
    """Add ``df`` to the Parquet table at ``path``, in ``count`` parts by ``key``; return the whole table read back."""
    with _clustered(df.sparkSession, path, df.schema, key, count) as name:
        # Spark leaves this shuffle out where rows are dealt like that already.
        df.repartition(count, key).write.insertInto(name)
    return read_clustered(df.sparkSession, path, df.schema, key, count)
