"""Landing-area syncs: resuming after an interruption equals one uninterrupted run."""

from pyspark.sql import functions as F

from tablesync.plans import sync
from tablesync.plans.sync_report import sync_and_reconcile_job
from tests.compare import assert_same_rows

KEY = "key"


def test_resume_equals_one_run(spark, small_dir):
    one_run = sync.sync_landing_dir_job(spark, small_dir).collect()
    resumed = sync.resume_sync_after_failure_job(spark, small_dir).collect()
    assert_same_rows(resumed, one_run)
    statuses = {r.status for r in one_run}
    assert statuses <= {"applied", "failed", "skipped"}


def test_rerun_consumes_nothing(spark, small_dir):
    first = sync.sync_landing_dir_once_job(spark, small_dir).collect()
    assert_same_rows(first, sync.sync_landing_dir_job(spark, small_dir).collect())


def test_what_differs_after_a_sync(spark, small_dir):
    rows = {r.table_name: r for r in sync_and_reconcile_job(spark, small_dir).collect()}
    source = {tuple(r[KEY]): r for r in spark.read.parquet(f"{small_dir}/enrollment_src.parquet").select(F.struct("student_id", "term_code", "class_nbr", "src_sys_id").alias(KEY), F.struct("*")).collect()}
    groups = {}
    for r in sync.sync_table_job(spark, small_dir).select(F.struct("student_id", "term_code", "class_nbr", "src_sys_id").alias(KEY), F.struct("*")).collect():
        groups.setdefault(tuple(r[KEY]), []).append(r)
    without_key = sum(len(g) for k, g in groups.items() if None in k)
    keyed = {k: g for k, g in groups.items() if None not in k}
    single = {k: g[0] for k, g in keyed.items() if len(g) == 1}
    row = rows["ENROLLMENT"]
    assert (row.source_rows, row.target_rows) == (len(source), sum(map(len, groups.values())))
    assert (row.missing, row.extra) == (len(source.keys() - keyed), len(single.keys() - source))
    assert (row.repeated, row.null_key_rows) == (len(keyed) - len(single), without_key)
    assert row.changed == sum(k in source and source[k] != r for k, r in single.items())
    assert rows["STUDENT"].difference == rows["STUDENT"].source_rows - rows["STUDENT"].target_rows
