"""The record of sync runs, kept with the tables."""

import os

import pytest
from pyspark.sql import functions as F

from tablesync.plans import sync
from tablesync.sources import fs


@pytest.fixture
def arrivals(spark, small_dir):
    """Change sets by the time at which the last of their files landed."""
    by_time = {}
    landed = spark.read.parquet(f"{small_dir}/landed_file.parquet").groupBy("landing_dir").agg(F.max("landed_at").alias("at"))
    for r in landed.orderBy("at").collect():
        by_time.setdefault(r.at, set()).add(r.landing_dir)
    return list(by_time.values())


def test_each_arrival_is_one_run(spark, small_dir, arrivals):
    history = sync.sync_report_history_job(spark, small_dir).collect()
    expected = {r.asDict()["landing_dir"]: None for r in history}
    for number, sets in enumerate(arrivals, start=1):
        expected |= dict.fromkeys(sets & expected.keys(), number)
    assert {r.landing_dir: r.run_no for r in history} == expected
    times = {r.run_no: r.run_at for r in history}
    assert all(r.run_at == times[r.run_no] for r in history) and [times[n] for n in sorted(times)] == sorted(times.values())
    assert {(r.landing_dir, r.table_name) for r in history} == {(r.landing_dir, r.table_name) for r in sync.sync_landing_dir_job(spark, small_dir).collect()}
    assert len(history) == len({(r.landing_dir, r.table_name) for r in history})


def test_failed_and_skipped_sets_are_kept(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    history = sync.sync_report_history_job(spark, data_dir)
    by_table = {}
    for r in history.orderBy("run_no", "landing_dir").collect():
        by_table.setdefault(r.table_name, []).append(r)
    assert {r.status for rows in by_table.values() for r in rows} >= {"applied", "failed"}
    for rows in by_table.values():
        statuses = [r.status for r in rows]
        failed = statuses.index("failed") if "failed" in statuses else len(statuses)
        assert statuses == ["applied"] * failed + ["failed"] * (failed < len(statuses)) + ["skipped"] * (len(statuses) - failed - 1)
        assert all((r.inserted is None) == (r.status != "applied") for r in rows)
