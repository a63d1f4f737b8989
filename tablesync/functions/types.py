"""Mapping source dictionary types to warehouse and Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's pass-through rule: VARCHAR2 is widened to the largest
# VARCHAR, every other type name is kept as it is.
PASSTHROUGH_VARCHAR2 = "VARCHAR (16777216)"

# Source type names that hold text, floating point numbers and raw bytes.
TEXT_TYPES = ["CHAR", "NCHAR", "VARCHAR2", "NVARCHAR2", "CLOB", "NCLOB", "LONG"]
FLOAT_TYPES = ["FLOAT", "BINARY_FLOAT", "BINARY_DOUBLE"]
BINARY_TYPES = ["RAW", "BLOB"]

# NUMBER with no declared precision keeps 38 digits with 10 after the point.
UNCONSTRAINED_NUMBER = "decimal(38,10)"


def passthrough_type(data_type: Column) -> Column:
    """Warehouse type under the pass-through rule."""
    return F.when(data_type == "VARCHAR2", F.lit(PASSTHROUGH_VARCHAR2)).otherwise(data_type)


def spark_type(data_type: Column, precision: Column, scale: Column) -> Column:
    """Spark SQL type name that keeps values, times of day and precision; NULL if unsupported."""
    return (
        F.when(data_type.isin(TEXT_TYPES), F.lit("string"))
        .when(
            (data_type == "NUMBER") & precision.isNotNull(),
            F.format_string("decimal(%d,%d)", precision, F.coalesce(scale, F.lit(0))),
        )
        .when(data_type == "NUMBER", F.lit(UNCONSTRAINED_NUMBER))
        .when(data_type.isin(FLOAT_TYPES), F.lit("double"))
        .when((data_type == "DATE") | data_type.rlike(r"^TIMESTAMP\(\d+\)$"), F.lit("timestamp_ntz"))
        .when(data_type.rlike(r"^TIMESTAMP\(\d+\) WITH (LOCAL )?TIME ZONE$"), F.lit("timestamp"))
        .when(data_type.isin(BINARY_TYPES), F.lit("binary"))
    )
