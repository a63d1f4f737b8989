"""Why synced tables still differ from their sources, or do not fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.fields import field_at
from tablesync.operators import merge, reconcile
from tablesync.plans.context import Replication
from tablesync.plans.sync import sync_table
from tablesync.session import new_work_dir, settle
from tablesync.sources.change_files import table_records
from tablesync.sources.warehouse import Warehouse


def explain_differences(differing: DataFrame, source: DataFrame, updates: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    """``differing`` (keys and any other columns) with the ``cause`` and the change set, ``landing_dir``, to look at.

    * ``not sent``: no change record names the key.
    * ``not carried``: some do, but none has the source's present state; the last set that names the key.
    * ``not kept``: one does, and the copy still differs; the last set that has that state.

    An update record has the source's state if it equals the key's source row, a
    delete record if the source lacks the key.
    """
    named = differing.select(*keys).distinct()
    state = merge.rows_named_by(source, named, keys).select(*keys, F.struct(*source.columns).alias("_state"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_state")[c]) for c in source.columns])
    sent = merge.rows_named_by(updates, named, keys).join(state, keys, "left")
    sent = sent.select(*keys, "landing_dir", (F.col("_state").isNotNull() & same).alias("_carries"))
    removed = merge.rows_named_by(deletes, named, keys).join(state.select(*keys).distinct().withColumn("_held", F.lit(True)), keys, "left")
    removed = removed.select(*keys, "landing_dir", F.col("_held").isNull().alias("_carries"))
    last = sent.unionByName(removed).groupBy(*keys).agg(
        F.max("landing_dir").alias("_named"), F.max(F.when(F.col("_carries"), F.col("landing_dir"))).alias("_carried")
    )
    cause = F.when(F.col("_carried").isNotNull(), "not kept").when(F.col("_named").isNotNull(), "not carried").otherwise("not sent")
    explained = differing.join(last, keys, "left")
    return explained.select(*differing.columns, cause.alias("cause"), F.coalesce("_carried", "_named").alias("landing_dir"))


def explain_sync_differences_job(spark: SparkSession, data_dir: str, table_name: str = "ENROLLMENT") -> DataFrame:
    """Every key of a table that differs from its source after all change sets, traced to its cause in the change files."""
    rep = Replication(spark, data_dir)
    source, target, layout = rep.source(table_name), rep.warehouse_copy(table_name), rep.layout(table_name)
    updates, deletes = rep.change_sets(table_name, target.schema, rep.change_set_names)
    synced, _ = merge.fold_change_sets(target, updates, deletes, layout.keys, layout.non_keys, settle)
    differing = settle(reconcile.row_level_diff(source, synced, layout.keys).select(*layout.keys, "status"))
    return explain_differences(differing, source, updates, deletes, layout.keys)


def find_missing_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students that synced enrollments refer to and the synced STUDENT copy lacks.

    ``enrollment_rows`` counts the enrollments, ``in_source`` tells whether the
    source has the student, and ``waiting_in`` names the first change set that
    holds the student and was not applied, because the sync of STUDENT stopped.
    """
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'missing-students')}/warehouse")
    runs = {name: sync_table(spark, data_dir, warehouse, name) for name in ("ENROLLMENT", "STUDENT")}
    rep = Replication(spark, data_dir)
    enrollments, students = (warehouse.read(name) if warehouse.exists(name) else rep.warehouse_copy(name) for name in runs)

    referred = enrollments.where("student_id IS NOT NULL").groupBy("student_id").agg(F.count(F.lit(1)).alias("enrollment_rows"))
    missing = referred.join(students, "student_id", "left_anti")
    known = rep.source("STUDENT").select("student_id").distinct().withColumn("_known", F.lit(True))
    unapplied = [r["landing_dir"] for r in runs["STUDENT"].report if r["status"] != "applied"]
    position = rep.layout("STUDENT").columns.index("student_id") + 1
    held = table_records(rep.records(), "STUDENT", "update").where(F.col("landing_dir").isin(unapplied))
    waiting = held.groupBy(field_at(F.col("fields"), position).alias("student_id")).agg(F.min("landing_dir").alias("waiting_in"))
    found = missing.join(known, "student_id", "left").join(waiting, "student_id", "left")
    return found.select("student_id", "enrollment_rows", F.col("_known").isNotNull().alias("in_source"), "waiting_in")
