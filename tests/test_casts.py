"""Every job refuses the same values."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, TimestampNTZType

from tablesync.functions.casts import cast_fails, lenient_cast, strict_cast

GOOD = [
    ("2024-01-02 03:04:05", TimestampNTZType()), ("2024-01-02 03:04:05.123456", TimestampNTZType()), ("3", DecimalType(5, 2)),
    ("1e3", DoubleType()), ("12", LongType()), ("anything", StringType()), (None, LongType()), (None, TimestampNTZType()),
]
BAD = [
    ("2024", TimestampNTZType()), ("2024-01-02", TimestampNTZType()), ("2024-02-30 00:00:00", TimestampNTZType()),
    ("1.5d", DoubleType()), ("x", LongType()), ("", DoubleType()), ("12345.00", DecimalType(5, 2)),
]


@pytest.mark.parametrize("value, data_type", GOOD + BAD)
def test_all_casts_follow_one_rule(spark, value, data_type):
    df = spark.createDataFrame([(value,)], "v string")
    bad = (value, data_type) in BAD
    lenient, fails = df.select(lenient_cast(F.col("v"), data_type), F.coalesce(cast_fails(F.col("v"), data_type), F.lit(False))).first()
    assert fails == bad and (lenient is None) == (bad or value is None)
    strict = df.select(strict_cast(F.col("v"), data_type))
    if bad:
        with pytest.raises(Exception):
            strict.collect()
    else:
        assert strict.first()[0] == lenient
