"""Typed columns from text columns, recording which values failed to convert.

Text sources (CSV exports, hand-edited sheets) carry every value as text.
``coerce_types`` casts each column to the declared type with ``try_cast``
(never an error) and lists, per row, the columns whose non-null text did not
convert, so bad values are flagged instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def coerce_types(df: DataFrame, schema: T.StructType, failed_col: str = "failed_columns") -> DataFrame:
    """``df``'s columns cast to ``schema``, plus an array of the names that failed per row."""
    casts, failures = [], []
    for field in schema.fields:
        source = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            text = F.lower(F.trim(source.cast("string")))
            typed = F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
        else:
            typed = source.try_cast(field.dataType)
        casts.append(typed.alias(field.name))
        failures.append(F.when(source.isNotNull() & typed.isNull(), F.lit(field.name)))
    failed = F.filter(F.array(*failures), lambda c: c.isNotNull())
    return df.select(*casts, failed.alias(failed_col))
