"""Making change sets: the change files that bring a warehouse copy up to date with its source."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.merge import key_not_null
from tablesync.operators.reconcile import outdated_keys
from tablesync.plans.context import Replication
from tablesync.session import new_work_dir, settle
from tablesync.sources.change_files import DELETE_SUFFIX, UPDATE_SUFFIX, bind_fields, encode_record, parse_change_records, read_change_files, write_change_file


def change_set_name(node: str, when: datetime | None = None) -> str:
    """Name of a new change-set directory: extract time, so that names sort by it, and node."""
    return f"{when or datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{node}"


def extract_change_set(rep: Replication, table_name: str, area: str, landing_dir: str) -> None:
    """Write the update and delete file of one table into a new change-set directory of ``area``.

    The update file has every source row that the warehouse copy lacks or holds
    with other values, the delete file every key that only the copy has.  Applied
    by the null-safe merge rules, the set gives the copy the source's rows.
    Warehouse rows with a NULL key part cannot be named, so they stay.
    """
    layout = rep.layout(table_name)
    source, keys = rep.source(table_name), layout.keys
    outdated = settle(outdated_keys(source, rep.warehouse_copy(table_name), keys))
    updates = source.join(outdated.where("in_source"), keys, "left_semi").unionByName(source.where(~key_not_null(keys)))
    deletes = outdated.where("NOT in_source")
    for rows, columns, suffix in ((updates, layout.columns, UPDATE_SUFFIX), (deletes, keys, DELETE_SUFFIX)):
        write_change_file(rows.select(encode_record(columns, source.schema).alias("raw")), area, landing_dir, table_name + suffix)


def read_change_set(rep: Replication, table_name: str, area: str) -> DataFrame:
    """A table's change records in ``area`` as typed rows: ``kind`` (update or delete) and the warehouse copy's columns."""
    layout, schema = rep.layout(table_name), rep.warehouse_copy(table_name).schema
    parsed = settle(parse_change_records(read_change_files(rep.spark, area)))
    updates = bind_fields(parsed.where(F.col("file_name") == table_name + UPDATE_SUFFIX), layout, schema)
    deletes = bind_fields(parsed.where(F.col("file_name") == table_name + DELETE_SUFFIX), layout, schema, keys_only=True)
    named = updates.select(F.lit("update").alias("kind"), *updates.columns)
    return named.unionByName(deletes.select(F.lit("delete").alias("kind"), *layout.keys), allowMissingColumns=True)


def extract_change_set_job(spark: SparkSession, data_dir: str, table_name: str = "ENROLLMENT", node: str = "REPL") -> DataFrame:
    """The change set that brings a warehouse copy up to date, written as change files and read back from them."""
    rep = Replication(spark, data_dir)
    area = new_work_dir(spark, "extract")
    extract_change_set(rep, table_name, area, change_set_name(node))
    return read_change_set(rep, table_name, area)
