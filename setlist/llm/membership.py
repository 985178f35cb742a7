"""Telling rows that may be in a set of ids from those that surely aren't, before a shuffle.

A join moves every text although few may have a partner.  The ids of the
smaller side are therefore marked in a bitmap of fixed size, which is
broadcast: 4 MB, whatever the number of ids.  With very many ids the bitmap
fills up and lets more rows pass, but it never holds a partner back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 32768  # the size that Spark's bitmap functions use
BITMAPS = 1024


def split_by_id(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be in the only column of ``ids``, and rows whose key is null or surely isn't."""
    place = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(BITMAP_BITS * BITMAPS))
    bucket, bit = (lambda p: F.shiftright(p, 15)), (lambda p: F.pmod(p, F.lit(BITMAP_BITS)))
    marked = place(F.col(ids.columns[0]))
    maps = ids.groupBy(bucket(marked).alias("bucket")).agg(F.bitmap_construct_agg(bit(marked)).alias("bits"))
    packed = rows.select(F.struct("*").alias("row"), F.when(F.col(key).isNotNull(), place(F.col(key))).alias("place"))
    probed = packed.join(F.broadcast(maps), bucket(F.col("place")) == F.col("bucket"), "left")
    position = bit(F.col("place"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    inside = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), F.pmod(position, F.lit(8))).cast("int")) != 0, F.lit(False))
    return probed.filter(inside).select("row.*"), probed.filter(~inside).select("row.*")
