"""Jobs that apply ENROLLMENT-style change sets to a warehouse copy, and look inside them.

The default table is ENROLLMENT; its key and change-file layout come from the
source dictionary (owner SRDW) and its types from the warehouse copy.  ``D`` is
one change set (landing directory); by default the first by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import history, merge
from tablesync.plans.context import Replication
from tablesync.session import checkpoint_root, settle
from tablesync.sources.change_files import decode_change_records, parse_change_records

TABLE = "ENROLLMENT"


def _one_set(spark: SparkSession, data_dir: str, landing_dir: str | None, table: str = TABLE):
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(table)
    layout = rep.layout(table)
    cs = rep.change_set(table, target.schema, landing_dir or rep.first_change_set())
    return target, cs, layout


def apply_changes_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None, null_safe: bool = False) -> DataFrame:
    """The warehouse copy after one change set: upsert its update file, then delete its delete keys."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    return merge.apply_changes(target, cs.updates, cs.deletes, layout.keys, layout.non_keys, null_safe)


def apply_changes_null_safe_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Like :func:`apply_changes_job`, but changes to or from NULL are applied too."""
    return apply_changes_job(spark, data_dir, landing_dir, null_safe=True)


def upsert_updates_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """The upsert alone: the warehouse copy merged with one update file, no deletes."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    return merge.upsert(target, cs.updates, layout.keys, layout.non_keys)


def update_changed_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """The update clause alone: matched rows whose values changed are overwritten; nothing inserted."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    return merge.update_changed(target, cs.updates, layout.keys, layout.non_keys)


def insert_missing_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """The insert clause alone: update rows with no matching key are appended."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    return merge.insert_missing(target, cs.updates, layout.keys)


def changed_rows_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Warehouse rows one change set would update, with the names of the differing columns."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    return merge.changed_rows(target, cs.updates, layout.keys, layout.non_keys)


def change_report_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Counts of inserted, updated, unchanged and deleted rows for one change set."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    return merge.change_report(target, cs.updates, cs.deletes, layout.keys, layout.non_keys)


def delete_by_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse copy without every row whose key is in any delete file of any change set."""
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    layout = rep.layout(TABLE)
    return merge.delete_by_keys(target, rep.deletes(TABLE, target.schema), layout.keys)


def match_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delete record with whether its key exists in the warehouse copy."""
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    layout = rep.layout(TABLE)
    deletes = rep.deletes(TABLE, target.schema)
    return merge.match_deletes(deletes, target, layout.keys).select("landing_dir", "record_no", *layout.keys, "found")


def resolve_duplicate_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows of every change set reduced to one winner per non-NULL key within each set."""
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    layout = rep.layout(TABLE)
    updates = rep.updates(TABLE, target.schema).drop("record_no")
    return merge.resolve_duplicates(updates, layout.keys, layout.non_keys, by=["landing_dir"])


def bind_change_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update records of every change set as typed, named columns (fails on a value that does not cast)."""
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    return rep.updates(TABLE, target.schema)


def decode_change_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record decoded from ISO-2022-CN to Unicode text."""
    return decode_change_records(Replication(spark, data_dir).records())


def parse_change_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every change file split into its text fields."""
    return parse_change_records(Replication(spark, data_dir).records())


def apply_change_sets_in_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse copy after every change set, applied in landing-directory name order."""
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    layout = rep.layout(TABLE)
    sets = rep.change_sets(TABLE, target.schema, rep.change_set_names)
    result, _ = merge.fold_change_sets(target, *sets, layout.keys, layout.non_keys, settle)
    return result


def build_row_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every row across all change sets, with the sets that brought and ended it."""
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    layout = rep.layout(TABLE)
    sets = rep.change_sets(TABLE, target.schema, rep.change_set_names)
    versions = history.row_history(target, *sets, layout.keys, layout.non_keys, settle)
    return versions.select(*[c for c in target.columns if c in layout.columns], "valid_from", "valid_to")


def replay_idempotence_check_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Rows whose number of copies changes when one change set is applied a second time."""
    target, cs, layout = _one_set(spark, data_dir, landing_dir)
    args = (cs.updates, cs.deletes, layout.keys, layout.non_keys)
    checkpoint_root(spark)
    once = merge.apply_changes(target, *args).checkpoint(eager=True)
    twice = merge.apply_changes(once, *args)
    columns = target.columns
    tagged = once.select(*columns, F.lit(1).alias("_o"), F.lit(0).alias("_t")).unionByName(
        twice.select(*columns, F.lit(0).alias("_o"), F.lit(1).alias("_t"))
    )
    # Grouping treats NULL as equal to NULL, as the comparison of whole rows needs.
    counted = tagged.groupBy(*columns).agg(
        F.sum("_o").cast("bigint").alias("n_once"), F.sum("_t").cast("bigint").alias("n_twice")
    )
    return counted.where(F.col("n_once") != F.col("n_twice"))
