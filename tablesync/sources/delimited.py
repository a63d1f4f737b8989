"""Delimited text at the edges: exports and bulk-load extracts.

Records may hold line ends inside quoted fields; files of any size are split
at the line ends outside quotes (see :mod:`tablesync.sources.record_lines`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.casts import cast_fails, lenient_cast
from tablesync.functions.export import export_line
from tablesync.functions.fields import field_at, load_file_fields
from tablesync.sources.record_lines import join_lines, read_lines

# Records per written file, so that compressed files, which are read by one task each, stay small.
MAX_RECORDS_PER_FILE = 200_000


def read_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``file, record_no, record``: every record of every text file under ``path``."""
    return join_lines(read_lines(spark, path), sep)


# --- export dialect -------------------------------------------------------


def encode_export_rows(df: DataFrame) -> DataFrame:
    """``line``: each row as one export-dialect line, without writing it."""
    return df.select(export_line(df.schema).alias("line"))


def export_table(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> int:
    """Write ``df`` as export-dialect text files under ``path``; returns the rows written (counted while writing)."""
    counted = Observation("export")
    lines = encode_export_rows(df).observe(counted, F.count(F.lit(1)).alias("rows"))
    lines.write.option("maxRecordsPerFile", max_records_per_file).mode("errorifexists").text(path)
    return int(counted.get["rows"])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each table to ``<out_dir>/<name>``; ``table_name, row_count`` per table."""
    counts = [(name, export_table(df, f"{out_dir.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: the written records read back, without their line ends."""
    return read_records(spark, path).select(F.col("record").alias("line"))


# --- bulk-load dialect ----------------------------------------------------


def parse_load_records(records: DataFrame, schema: StructType, header: bool = True) -> DataFrame:
    """Split comma-separated records (``file_name, record_no, record``) and flag bad ones.

    Adds ``fields`` and ``bad``: a wrong field count or a field that does not
    cast to its column's type.  With ``header`` the first record of each file
    is skipped.
    """
    body = records.where(F.col("record_no") > 1) if header else records
    parsed = body.withColumn("fields", load_file_fields(F.col("record")))
    wrong_count = F.size("fields") != len(schema.fields)
    bad_cast = reduce(
        lambda a, b: a | b,
        [cast_fails(field_at(F.col("fields"), i + 1), f.dataType) for i, f in enumerate(schema.fields)],
    )
    return parsed.withColumn("bad", wrong_count | bad_cast)


def load_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Records that were split into ``fields`` as typed rows."""
    return parsed.select(
        *[lenient_cast(field_at(F.col("fields"), i + 1), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def bulk_load(records: DataFrame, schema: StructType, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(loaded rows, rejected files)``: a file with any bad record loads nothing.

    ``rejected`` has ``file_name, bad_records``.
    """
    parsed = parse_load_records(records, schema, header)
    rejected = parsed.groupBy("file_name").agg(F.count(F.when(F.col("bad"), 1)).alias("bad_records")).where(
        F.col("bad_records") > 0
    )
    good = parsed.join(rejected.select("file_name"), "file_name", "left_anti")
    return load_rows(good, schema), rejected.select("file_name", F.col("bad_records").cast("bigint"))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read export-dialect files back by position, no header; ``""`` and empty fields are NULL."""
    records = read_records(spark, path).withColumnRenamed("file", "file_name")
    fields = load_file_fields(F.col("record"))
    return records.select(
        *[field_at(fields, i + 1).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )
