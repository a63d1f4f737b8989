"""Putting warehouse tables right after a sync.

* :func:`withdraw_change_set` takes a wrongly sent change set back out.
* :func:`finish_table` applies the change sets at which a table stopped, without
  the records that do not cast.
* :func:`refresh_rows` brings a copy in line with a new full extract.

A repaired table is committed together with a note on the change sets concerned,
so the next sync neither stops at them nor applies them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.fields import field_at
from tablesync.operators import merge
from tablesync.plans.context import Replication, SyncError
from tablesync.plans.sync import REPAIRED, sync_landing_dir, sync_table
from tablesync.session import new_work_dir, settle
from tablesync.sources.change_files import bind_fields, cast_failures, table_records
from tablesync.sources.delimited import load_rows, parse_load_records
from tablesync.sources.warehouse import Warehouse, stamp_comment

WITHDRAWN = "withdrawn"


def _commit_repair(warehouse: Warehouse, table_name: str, rows: DataFrame, outcomes: dict[str, dict]) -> None:
    """Replace a table and note, in the same log entry, what became of its change sets."""
    meta = warehouse.meta(table_name)
    repaired = {**meta.get(REPAIRED, {}), **outcomes}
    warehouse.write(table_name, rows, comment=stamp_comment(), meta={**meta, REPAIRED: repaired})


# --- withdrawing a change set ----------------------------------------------


def correction(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables hold in different numbers, with ``copies``: the number in ``after`` less that in ``before``."""
    columns = before.columns
    signed = before.withColumn("copies", F.lit(-1)).unionByName(after.withColumn("copies", F.lit(1)))
    return signed.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def withdraw_change_set(rep: Replication, warehouse: Warehouse, table_name: str, landing_dir: str) -> DataFrame:
    """Rewrite a synced table as if one of its change sets had never landed; returns the :func:`correction`.

    The other applied sets are applied again, in the order of their names, to the
    copy from before the first of them.  Only rows whose key the withdrawn set
    names, and the rows without a full key that it brought, can differ, so only
    those are compared.
    """
    if landing_dir not in rep.change_set_names:
        raise SyncError(f"{table_name}: there is no change set {landing_dir}")
    meta = warehouse.meta(table_name)
    outcomes = {**meta.get("handled", {}), **meta.get(REPAIRED, {})}
    applied = sorted(name for name, outcome in outcomes.items() if outcome["status"] == "applied")
    layout, start, current = rep.layout(table_name), rep.warehouse_copy(table_name), warehouse.read(table_name)
    if landing_dir not in applied:
        return current.limit(0).withColumn("copies", F.lit(0).cast("bigint"))

    # Sets that were applied without their bad records are applied so again.
    updates, deletes, _ = split_castable(rep, table_name, start.schema, applied)
    others = F.col("landing_dir") != landing_dir
    corrected, _ = merge.fold_change_sets(start, updates.where(others), deletes.where(others), layout.keys, layout.non_keys, settle)
    _commit_repair(warehouse, table_name, corrected, {landing_dir: {"status": WITHDRAWN}})

    sent = updates.where(~others)
    named = settle(sent.select(*layout.keys).unionByName(deletes.where(~others).select(*layout.keys)).distinct())
    before, after = (merge.rows_named_by(table, named, layout.keys).select(*current.columns) for table in (current, warehouse.read(table_name)))
    unkeyed = sent.where(~merge.key_not_null(layout.keys)).select(*current.columns)
    return correction(before.unionByName(unkeyed), after)


def withdraw_change_set_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None, table_name: str = "ENROLLMENT") -> DataFrame:
    """Sync a table, then take one change set (default: the first by name) back out of it; the rows that this adds and removes."""
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'withdraw')}/warehouse")
    run = sync_table(spark, data_dir, warehouse, table_name)
    if run.error:
        raise SyncError(run.error)
    rep = Replication(spark, data_dir)
    return withdraw_change_set(rep, warehouse, table_name, landing_dir or rep.first_change_set())


# --- finishing tables that stopped at a bad record --------------------------

FINISHED = "table_name string, landing_dir string, set_aside bigint, " + ", ".join(f"{a} bigint" for a in merge.REPORT_ACTIONS)


def split_castable(rep: Replication, table_name: str, schema: StructType, sets: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed update rows and delete keys of some change sets, and the records that do not cast.

    Those have ``table_name, landing_dir, file_name, record_no, bad_column, fields``.
    """
    layout, good, bad = rep.layout(table_name), [], []
    for kind, keys_only in (("update", False), ("delete", True)):
        records = table_records(rep.records(), table_name, kind).where(F.col("landing_dir").isin(sets))
        checked = settle(cast_failures(records, layout, schema, keys_only=keys_only))
        castable = checked.where(F.col("bad_column").isNull())
        good.append(bind_fields(castable, layout, schema, keys_only=keys_only, extra=["landing_dir"]))
        bad.append(checked.where(F.col("bad_column").isNotNull()))
    columns = ["landing_dir", "file_name", "record_no", "bad_column", "fields"]
    return *good, bad[0].unionByName(bad[1]).select(F.lit(table_name).alias("table_name"), *columns)


def finish_table(rep: Replication, warehouse: Warehouse, table_name: str, sets: list[str], set_aside: str) -> list[tuple]:
    """Apply change sets to a table without the records that do not cast, which are written to the folder ``set_aside``.

    Returns a row per set: table, set, records set aside, and the counts of a change report.
    """
    layout, current = rep.layout(table_name), warehouse.read(table_name)
    updates, deletes, bad = split_castable(rep, table_name, current.schema, sets)
    bad.write.mode("errorifexists").parquet(set_aside)
    left_out = {r.landing_dir: r["count"] for r in bad.groupBy("landing_dir").count().collect()}
    result, changes = merge.fold_change_sets(current, updates, deletes, layout.keys, layout.non_keys, settle)
    counts = {name: dict.fromkeys(merge.REPORT_ACTIONS, 0) for name in sets}
    for r in changes.collect():
        counts[r.set][r.action] = r.row_count
    _commit_repair(warehouse, table_name, result, {name: {"status": "applied", "set_aside": left_out.get(name, 0), **counts[name]} for name in sets})
    return [(table_name, name, left_out.get(name, 0), *counts[name].values()) for name in sets]


def recover_failed_sync(spark: SparkSession, data_dir: str, warehouse: Warehouse, set_aside: str) -> DataFrame:
    """Sync the landing area, then finish every table that stopped at a record that does not cast.

    One row per finished table and change set.  The records left out are kept in ``<set_aside>/<table>``.
    """
    runs = [run for run in sync_landing_dir(spark, data_dir, warehouse) if run.bad_set is not None]
    rep = Replication(spark, data_dir)
    rows = []
    for run in runs:
        sets = sorted(r["landing_dir"] for r in run.report if r["status"] != "applied")
        rows += finish_table(rep, warehouse, run.table_name, sets, f"{set_aside}/{run.table_name}")
    return spark.createDataFrame(rows, FINISHED)


def recover_failed_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was applied and left out to finish the tables whose sync stopped at a bad record."""
    work = new_work_dir(spark, "recover")
    return recover_failed_sync(spark, data_dir, Warehouse(spark, f"{work}/warehouse"), f"{work}/set_aside")


# --- refreshing a copy from a full extract -----------------------------------


def refresh_rows(current: DataFrame, records: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(refreshed rows, rejected files)`` of a copy and a new full extract (``file_name, record_no, record``).

    A file with a bad record is rejected whole.  As the source may still have the
    rows that it sends, the copy keeps its rows whose ``key`` only rejected files
    send.  All its other rows give way to the records of the good files.
    """
    schema = current.schema
    parsed = settle(parse_load_records(records, schema).select("file_name", "fields", "bad"))
    rejected = settle(parsed.where("bad").groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_records")))
    sent = field_at(F.col("fields"), schema.names.index(key) + 1).alias("_sent")
    good = parsed.join(rejected, "file_name", "left_anti")
    unsure = parsed.join(rejected, "file_name", "left_semi").select(sent).distinct().join(good.select(sent), "_sent", "left_anti")
    kept = current.join(unsure, F.col(key).cast("string") == F.col("_sent"), "left_semi")
    return load_rows(good, schema).unionByName(kept), rejected


def refresh_from_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The STUDENT copy after a refresh from a full extract: students that the source no longer has are gone.

    The refreshed table is written, and the rejected files are listed in ``rejected_files`` beside the warehouse.
    """
    rep, work = Replication(spark, data_dir), new_work_dir(spark, "refresh")
    warehouse = Warehouse(spark, f"{work}/warehouse")
    rows, rejected = refresh_rows(rep.warehouse_copy("STUDENT"), rep.table("load_record"), "student_id")
    rejected.write.parquet(f"{work}/rejected_files")
    warehouse.write("STUDENT", rows, comment=stamp_comment())
    return warehouse.read("STUDENT")
