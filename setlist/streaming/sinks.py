"""Tables that streaming micro-batches write to.

Every micro-batch writes only its own rows, to ``<root>/batch=<id>/run=<name>``,
so the bytes written follow the batch, not the table.  Of a batch that was
replayed after a stop, one finished run counts; unfinished ones are ignored.  Readers combine the
batches: by an aggregate, or by taking each key from the newest batch that
has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_status(spark: SparkSession, path: str):
    """Hadoop's file status of a path in any store, or None if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def committed_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbers of fully written versions ``v=<n>`` under ``root`` (those holding ``marker``), ascending."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/" + marker)):
            out.append(int(name[2:]))
    return sorted(out)


def _finished_runs(spark: SparkSession, folder: str) -> list[str]:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [status.getPath() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(run.toString() for run in runs if fs.exists(run.suffix("/_SUCCESS")))


def write_batch(rows: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of a micro-batch, unless an earlier run of the same batch did."""
    folder = f"{root}/batch={batch_id}"
    if not _finished_runs(rows.sparkSession, folder):
        rows.write.partitionBy(*partitions).parquet(f"{folder}/run={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """Rows of all batches with their ``batch``; none if nothing was written yet."""
    columns = spark.createDataFrame([], schema).schema.add("batch", T.LongType())
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [status.getPath().toString() for status in fs.listStatus(p)] if fs.exists(p) else []
    runs = [run for batch in batches for run in _finished_runs(spark, batch)[:1]]
    if not runs:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("basePath", root).parquet(*runs).select(*columns.fieldNames())


def first_copies(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Responses of a micro-batch that no earlier batch had, each once.

    ``batch`` has ``source``, ``key`` and ``fetched_at``.  The keys seen so far
    are kept by fetch day below ``root``.  Copies of a response share their
    fetch time, so only the days that the batch touches are compared, however
    late it arrives, and no state is held in memory.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("day", F.to_date("fetched_at")).dropDuplicates(["source", "key"])
    days = [row.day for row in rows.select("day").distinct().collect()]
    seen = read_batches(spark, root, "source string, key string, day date")
    seen = seen.filter((F.col("batch") < batch_id) & F.col("day").isin(days)).select("source", "key")
    fresh = rows.join(seen, ["source", "key"], "left_anti")
    write_batch(fresh.select("source", "key", "day"), root, batch_id, "day")
    return fresh.drop("day")


class KeyedTable:
    """A table whose keys are replaced as a whole by each batch that touches them.

    The touched keys are written beside the rows, so a key that a batch leaves
    without rows disappears.
    """

    def __init__(self, root: str, schema: T.StructType, replace_keys: Sequence[str]):
        self.root = root.rstrip("/")
        self.schema = schema
        self.replace_keys = list(replace_keys)

    def read(self, spark: SparkSession) -> DataFrame:
        keys = T.StructType([self.schema[name] for name in self.replace_keys])
        newest = (
            read_batches(spark, f"{self.root}/keys", keys).groupBy(*self.replace_keys).agg(F.max("batch").alias("batch"))
        )
        rows = read_batches(spark, f"{self.root}/rows", self.schema)
        return rows.join(newest, [*self.replace_keys, "batch"]).select(*self.schema.fieldNames())

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the keys present in ``batch`` with the batch's rows."""
        updates = batch.persist()
        self.replace(updates, updates.select(*self.replace_keys).distinct(), batch_id)
        updates.unpersist()

    def replace(self, rows: DataFrame, keys: DataFrame, batch_id: int) -> None:
        """Replace ``keys`` by ``rows``; readers see the change once the keys are written."""
        write_batch(rows.select(*self.schema.fieldNames()), f"{self.root}/rows", batch_id)
        write_batch(keys.select(*self.replace_keys), f"{self.root}/keys", batch_id)
