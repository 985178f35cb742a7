"""CSV sink and source for catalogs shared with spreadsheet users.

The sink writes a folder of part files, each with a header whose first name is
prefixed with a byte-order mark, so a spreadsheet opening any part detects
UTF-8.  Values are written exactly: fields with commas, quotes, line breaks or
edge white space are quoted with inner quotes doubled, null is an empty field
and the empty string a quoted empty field.
The source reads such a folder back with a declared schema and keeps null and
empty strings apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

# Marker handed to the reader as its null text.  Unquoted empty fields become
# this marker and then null, while a quoted empty field stays the empty string.
_NULL_MARKER = "\u0000"

_COMMON = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _field(col: str, dtype: T.DataType) -> Column:
    """One CSV field: null -> empty; text quoted when empty or holding a comma, quote,
    line break or edge white space, inner quotes doubled; booleans as true/false."""
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        needs_quotes = (c == F.lit("")) | c.rlike(r'[",\r\n]') | c.rlike(r"\A\s|\s\z")
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write ``df`` as CSV part files with a header to the new folder ``path``.

    Each line is built by column expressions and written as text, one part
    file per partition, so the rows keep the frame's order.  The header (with
    the byte-order mark) is put in front of the first row of every partition;
    that row is recognised by its row id inside the partition, in the same
    stage, so no extra shuffle is needed.  Without rows, one part file holds
    the header alone.
    """
    header = ",".join(df.columns)
    if bom:
        header = BOM + header
    line = F.concat_ws(",", *[_field(f.name, f.dataType) for f in df.schema.fields])
    first_in_partition = (
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    ) == F.lit(0)
    text = F.when(first_in_partition, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    df.select(text.alias("value")).write.text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("append").text(path)
    _name_parts_csv(spark, path)


def _name_parts_csv(spark: SparkSession, path: str) -> None:
    """Give the part files just written the ``.csv`` extension spreadsheets expect."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(folder, name[: -len(".txt")] + ".csv"))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder with a header using ``schema`` (the header itself is not trusted).

    ``multi_line`` lets quoted values hold line breaks; it reads each file in
    one task, which suits folders of part files written by :func:`write_csv`.
    """
    return spark.read.schema(schema).csv(
        path, header=True, multiLine=multi_line, nullValue=_NULL_MARKER, emptyValue="", encoding="UTF-8", **_COMMON
    )
