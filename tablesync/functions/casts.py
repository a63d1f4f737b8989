"""Casting text fields to column types.

All three functions follow one rule: a text is bad if it does not convert or has
another written form than the feeds use.  :func:`strict_cast` fails the query on a
bad value, :func:`lenient_cast` gives NULL, and :func:`cast_fails` tells which are bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType, TimestampType

# Spark's casts take more than these, such as 2024 for a timestamp and 1.5d for a number.
TIMESTAMP_FORM = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\s*\z"
NUMBER_FORM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def well_formed(col: Column, data_type: DataType) -> Column:
    """Whether a text has the written form of a timestamp or a number; other types take any text."""
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return col.rlike(TIMESTAMP_FORM)
    return col.rlike(NUMBER_FORM) if isinstance(data_type, NumericType) else F.lit(True)


def strict_cast(col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return col
    refused = F.raise_error(F.concat(F.lit(f"not a {data_type.simpleString()}: "), col)).cast(data_type)
    return F.when(col.isNotNull() & ~well_formed(col, data_type), refused).otherwise(col.cast(data_type))


def lenient_cast(col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return col
    return F.when(well_formed(col, data_type), col.try_cast(data_type))


def cast_fails(col: Column, data_type: DataType) -> Column:
    """True when a non-NULL text value does not convert to ``data_type``."""
    if isinstance(data_type, StringType):
        return F.lit(False)
    return col.isNotNull() & (~well_formed(col, data_type) | col.try_cast(data_type).isNull())
