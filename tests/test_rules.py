"""Written forms, dictionary types and records of tables that cannot be synced."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, TimestampNTZType

from tablesync.functions.casts import cast_fails
from tablesync.operators.dictionary import _schema_type, dictionary_schemas, owner_key_conflicts
from tablesync.plans.reconciliation import sampled_mismatch_rate_job


@pytest.mark.parametrize(
    "text, kind, fails",
    [
        ("2026-12-01 10:00:00", TimestampNTZType(), False),
        ("2026-12-01 10:00:00.25", TimestampNTZType(), False),
        ("2026-02-30 10:00:00", TimestampNTZType(), True),
        ("2024", TimestampNTZType(), True),
        ("1.5d", DoubleType(), True),
        ("1.50", DecimalType(5, 2), False),
        (None, DoubleType(), False),
    ],
)
def test_only_the_written_forms_are_taken(spark, text, kind, fails):
    row = spark.range(1).select(F.lit(text).cast("string").alias("t")).select(cast_fails(F.col("t"), kind).alias("fails")).first()
    assert row.fails is fails


def test_number_types_hold_all_their_values():
    assert _schema_type("decimal(5,-2)") == DecimalType(7, 0)
    assert _schema_type("decimal(2,4)") == DecimalType(4, 4)
    assert _schema_type("decimal(38,45)") == DoubleType()


def test_columns_without_a_spark_type_are_left_out(spark):
    columns = "owner string, table_name string, column_name string, data_type string, column_id long, data_length long, data_precision long, data_scale long, nullable string"
    rows = [("O", "T", "A", "NUMBER", 1, 22, 5, 0, "N"), ("O", "T", "B", "INTERVAL YEAR(2) TO MONTH", 2, 5, None, None, "Y")]
    assert dictionary_schemas(spark.createDataFrame(rows, columns), "O", ["T"])["T"].names == ["a"]


def test_a_key_of_another_owner_conflicts_with_a_table_without_one(spark):
    keys = spark.createDataFrame([("OTHER", "T", "A")], "owner string, table_name string, column_name string")
    tables = spark.createDataFrame([("T",)], "table_name string")
    assert [tuple(r) for r in owner_key_conflicts(keys, "MINE", tables).collect()] == [("T", "A", "OTHER")]


def test_the_sampled_rate_is_near_the_full_one(spark, medium_dir):
    full, half = (sampled_mismatch_rate_job(spark, medium_dir, share).first() for share in (1.0, 0.5))
    assert 0 < half.sample_keys < full.sample_keys
    assert abs(half.mismatch_rate - full.mismatch_rate) < 0.2 * full.mismatch_rate
