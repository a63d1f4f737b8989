"""Jobs over the source dictionary: keys, layouts, types and DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import dictionary as d
from tablesync.plans.context import DEFAULT_OWNER, Replication
from tablesync.sources.change_files import file_table


def _dict(spark: SparkSession, data_dir: str):
    rep = Replication(spark, data_dir)
    return rep, rep.table("dict_columns"), d.unique_key_columns(rep.table("dict_indexes"), rep.table("dict_index_columns"))


def unique_key_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's merge key: the columns of all its unique indexes, in index then position order."""
    _, _, keys = _dict(spark, data_dir)
    return keys.drop("index_name")


def non_key_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's columns outside its key, in table order."""
    _, cols, keys = _dict(spark, data_dir)
    return d.non_key_columns(cols, keys)


def change_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's change-file field layout: key columns first, then the rest in table order."""
    _, cols, keys = _dict(spark, data_dir)
    return d.change_layout(cols, keys)


def tables_without_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that cannot be synced because no unique index defines a key."""
    _, cols, keys = _dict(spark, data_dir)
    return d.tables_without_key(cols, keys)


def function_index_key_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns coming from function-based indexes rather than real table columns."""
    _, cols, keys = _dict(spark, data_dir)
    return d.function_index_key_columns(cols, keys)


def owner_key_conflicts_job(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Columns an owner-blind key lookup would wrongly add to the owner's keys."""
    _, cols, keys = _dict(spark, data_dir)
    return d.owner_key_conflicts(keys, owner, cols.where(F.col("owner") == owner))


def map_column_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse type of every source column under the pass-through rule."""
    return d.map_column_types(Replication(spark, data_dir).table("dict_columns"))


def spark_table_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark type of every source column, keeping values, times of day and precision."""
    return d.spark_table_schema(Replication(spark, data_dir).table("dict_columns"))


def table_ddl_job(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """One CREATE statement per table of the owner."""
    return d.table_ddl(Replication(spark, data_dir).table("dict_columns"), owner)


def build_table_ddl_job(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """DDL for every table named by landed change files, and whether the warehouse already has it."""
    rep = Replication(spark, data_dir)
    named = rep.table("landed_file").select(file_table(F.col("file_name")).alias("table_name")).where(
        F.col("table_name").isNotNull()
    ).distinct()
    ddl = d.table_ddl(rep.table("dict_columns"), owner)
    warehouse = (
        rep.table("table_inventory")
        .where(F.col("table_type") == "BASE TABLE")
        .select("table_name")
        .distinct()
        .withColumn("in_warehouse", F.lit(True))
    )
    return named.join(ddl, "table_name", "left").join(warehouse, "table_name", "left").select(
        "table_name", "ddl", F.coalesce(F.col("in_warehouse"), F.lit(False)).alias("in_warehouse")
    )
