"""The export dialect: comma-separated, numbers bare, everything else quoted.

No header; numbers are written bare; strings and timestamps are enclosed in
double quotes with inner quotes doubled; timestamps are ``yyyy-MM-dd HH:mm:ss``
plus ``.ffffff`` only when the fraction is non-zero; NULL is written ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus six fraction digits when the fraction is non-zero."""
    text = ts.cast("string")
    fraction = F.regexp_extract(text, r"\.(\d+)$", 1)
    return F.concat(
        F.substring(text, 1, 19),
        F.when(fraction != "", F.concat(F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(F.lit("")),
    )


def encode_field(col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        raise TypeError("binary columns cannot be exported as delimited text")
    if isinstance(data_type, NumericType):
        value = col.cast("string")
        return F.coalesce(value, F.lit('""'))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = timestamp_text(col.cast("timestamp_ntz"))
    elif isinstance(data_type, DateType):
        text = F.concat(col.cast("string"), F.lit(" 00:00:00"))
    else:
        text = col.cast("string")
    return F.coalesce(_quoted(text), F.lit('""'))


def export_line(schema: StructType) -> Column:
    """One export-dialect line (without its line end) for each row."""
    return F.concat_ws(",", *[encode_field(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields])
