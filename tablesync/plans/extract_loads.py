"""Loading full extracts from disk, each file once.

An extract is a comma-separated file with a header line.  A file with a bad
record loads nothing and is looked at again by the next run, as it may have been
replaced; a loaded file is never loaded again.  The record of what was loaded
lies beside the rows, and one log entry of the warehouse table names both, so a
run that stops has either loaded its files and recorded them, or neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.session import settle
from tablesync.sources.delimited import load_rows, parse_load_records, read_records
from tablesync.sources.record_lines import whole_file
from tablesync.sources.warehouse import Warehouse, stamp_comment

REPORT = "file_name string, status string, n_records bigint, n_loaded bigint, first_bad_record bigint"
LOADS = "loads"


def _file_name(path: Column) -> Column:
    return F.substring_index(whole_file(path), "/", -1)


def _extracts(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of every extract in ``folder``, empty ones included, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).inputFiles()
    return spark.createDataFrame([(f,) for f in files], "path string").select(_file_name(F.col("path")).alias("file_name")).distinct()


def loaded_files(warehouse: Warehouse, table_name: str) -> DataFrame:
    """The report rows of all files that the table's rows were loaded from."""
    folders = warehouse.meta(table_name).get(LOADS, [])
    spark = warehouse.spark
    return spark.read.schema(REPORT).parquet(*folders) if folders else spark.createDataFrame([], REPORT)


def load_extract_files(spark: SparkSession, folder: str, warehouse: Warehouse, table_name: str, schema: StructType) -> DataFrame:
    """Append the records of all new, faultless extracts in ``folder`` to a table; one report row per new file.

    A file is new if no file of its name was loaded before.  Report: ``file_name``;
    ``status``, ``loaded`` or ``rejected``; ``n_records``, without the header;
    ``n_loaded``; and ``first_bad_record``, counted from the header, which is 1.
    """
    new = settle(_extracts(spark, folder).join(loaded_files(warehouse, table_name), "file_name", "left_anti"))
    records = read_records(spark, folder).withColumn("file_name", _file_name(F.col("file"))).join(new, "file_name", "left_semi")
    parsed = settle(parse_load_records(records.select("file_name", "record_no", "record"), schema).select("file_name", "record_no", "fields", "bad"))
    found = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("bad"), F.col("record_no"))).alias("first_bad_record"))
    good = F.col("first_bad_record").isNull()
    n = F.coalesce("n", F.lit(0))
    report = settle(
        new.join(found, "file_name", "left").select(
            "file_name",
            F.when(good, "loaded").otherwise("rejected").alias("status"),
            n.alias("n_records"),
            F.when(good, n).otherwise(0).alias("n_loaded"),
            "first_bad_record",
        )
    )
    loaded = report.where("status = 'loaded'")
    if not loaded.isEmpty():
        rows = load_rows(parsed.join(loaded.select("file_name"), "file_name", "left_semi"), schema)
        loads = warehouse.write_folder(table_name, loaded)
        meta = warehouse.meta(table_name)
        warehouse.append(table_name, rows, comment=stamp_comment(), meta={**meta, LOADS: [*meta.get(LOADS, []), loads]})
    return report
