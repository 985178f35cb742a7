"""Session settings for operators that hand long texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from setlist import workspace

TEXTS_PER_BATCH = 1000
BYTES_PER_BATCH = 4_000_000


def prepare(spark: SparkSession) -> None:
    """Name the shared folder for checkpoints, and keep batches small: a row may be a whole book."""
    workspace.shared_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
