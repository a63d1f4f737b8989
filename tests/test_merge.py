"""Merge rules: hand-built edge cases, and the jobs against a brute-force model."""

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators import merge
from tablesync.operators.reconcile import same_rows
from tablesync.plans import changes, streams, sync
from tablesync.session import settle
from tests import brute_force
from tests.compare import assert_same_rows

SCHEMA = "k int, a string, b int"
TARGET = [(1, "x", 10), (2, "x", 10), (3, None, 10), (4, "x", 10), (5, "x", 10), (6, "x", 10), (7, "x", 10), (8, "x", 10), (None, "x", 10)]
UPDATES = [
    (1, "x", 10), (2, "y", 10), (3, "y", 10), (4, None, 10), (5, None, 11), (6, "y", 10),
    (7, "y", 10), (7, "z", 10), (9, "p", 1), (9, "q", 2), (10, "n", 1), (None, "y", 10),
]
DELETES = [(6,), (6,), (10,), (99,), (None,)]


@pytest.fixture
def frames(spark):
    return (
        spark.createDataFrame(TARGET, SCHEMA),
        spark.createDataFrame(UPDATES, SCHEMA),
        spark.createDataFrame(DELETES, "k int"),
    )


def test_edge_cases_default(frames):
    target, updates, deletes = frames
    result = merge.apply_changes(target, updates, deletes, ["k"], ["a", "b"]).collect()
    expected = [
        (1, "x", 10), (2, "y", 10), (3, None, 10), (4, "x", 10), (5, None, 11), (7, "z", 10), (8, "x", 10),
        (9, "p", 1), (9, "q", 2), (None, "x", 10), (None, "y", 10),
    ]
    assert_same_rows(result, expected)


def test_edge_cases_null_safe(frames):
    target, updates, deletes = frames
    result = merge.apply_changes(target, updates, deletes, ["k"], ["a", "b"], null_safe=True).collect()
    expected = [
        (1, "x", 10), (2, "y", 10), (3, "y", 10), (4, None, 10), (5, None, 11), (7, "z", 10), (8, "x", 10),
        (9, "p", 1), (9, "q", 2), (None, "x", 10), (None, "y", 10),
    ]
    assert_same_rows(result, expected)


def test_change_report_law(frames):
    target, updates, deletes = frames
    report = {r.action: r.row_count for r in merge.change_report(target, updates, deletes, ["k"], ["a", "b"]).collect()}
    assert report == {"inserted": 4, "updated": 4, "unchanged": 3, "deleted": 2}
    after = merge.apply_changes(target, updates, deletes, ["k"], ["a", "b"]).count()
    assert after == target.count() + report["inserted"] - report["deleted"]


def test_changed_rows_lists_differing_columns(frames):
    target, updates, _ = frames
    rows = {r.k: r.differs for r in merge.changed_rows(target, updates, ["k"], ["a", "b"]).collect()}
    assert rows == {2: ["a"], 5: ["b"], 6: ["a"], 7: ["a"]}


def test_deletes_are_matched_by_whole_keys(frames):
    target, _, deletes = frames
    assert_same_rows(merge.match_deletes(deletes, target, ["k"]).collect(), [(6, True), (6, True), (10, False), (99, False), (None, False)])


def test_tables_are_the_same_only_with_equal_rows_as_often(spark):
    def equal(a, b):
        return same_rows(*(spark.createDataFrame(rows, "a string, b string") for rows in (a, b))).first().same_rows

    assert equal([("x", None), ("y", "z"), ("y", "z")], [("y", "z"), ("x", None), ("y", "z")]) and equal([], [])
    assert not equal([("x", None)], [(None, "x")])
    assert not equal([("x", "y"), ("x", "y"), ("a", "b")], [("x", "y"), ("a", "b"), ("a", "b")])


def test_all_key_table(spark):
    target = spark.createDataFrame([(1, 1), (1, 2)], "a int, b int")
    updates = spark.createDataFrame([(1, 1), (2, 2)], "a int, b int")
    deletes = spark.createDataFrame([(1, 2)], "a int, b int")
    result = merge.apply_changes(target, updates, deletes, ["a", "b"], []).collect()
    assert_same_rows(result, [(1, 1), (2, 2)])


def _model_inputs(spark, data_dir):
    records = [r.asDict() for r in spark.read.parquet(f"{data_dir}/change_record.parquet").collect()]
    target_df = spark.read.parquet(f"{data_dir}/enrollment_tgt.parquet")
    target = [r.asDict() for r in target_df.collect()]
    return target_df.columns, target, brute_force.change_sets(records)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_apply_changes_matches_model(spark, folder, null_safe):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    columns, target, sets = _model_inputs(spark, data_dir)
    first = sorted(sets)[0]
    expected = brute_force.apply(target, *sets[first], null_safe=null_safe)
    job = changes.apply_changes_null_safe_job if null_safe else changes.apply_changes_job
    result = job(spark, data_dir).select(*columns).collect()
    assert_same_rows(result, [tuple(r[c] for c in columns) for r in expected])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_sync_and_stream_match_model(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    columns, state, sets = _model_inputs(spark, data_dir)
    for name in sorted(sets):
        state = brute_force.apply(state, *sets[name])
    expected = [tuple(r[c] for c in columns) for r in state]
    for job in (changes.apply_change_sets_in_order_job, sync.sync_table_job, streams.stream_change_sets_job, streams.stream_restart_replay_job):
        assert_same_rows(job(spark, data_dir).select(*columns).collect(), expected)


def test_parsing_matches_model(spark, small_dir):
    from tablesync.sources.change_files import parse_change_records

    records = spark.read.parquet(f"{small_dir}/change_record.parquet")
    parsed = {(r.landing_dir, r.file_name, r.record_no): r.fields for r in parse_change_records(records).collect()}
    for r in records.where(F.col("file_name").endswith(".csv")).collect():
        assert parsed[(r.landing_dir, r.file_name, r.record_no)] == brute_force.split(brute_force.decode(bytes(r.raw)))


@pytest.mark.parametrize("null_safe", [False, True])
def test_fold_equals_one_set_after_the_other(spark, frames, null_safe):
    target, updates, deletes = frames
    # The second set brings back a deleted key, repeats rows and deletes what it inserts.
    again = spark.createDataFrame([(6, "y", 1), (6, "y", 1), (9, "r", 1), (11, "n", 1), (2, None, 5), (None, "y", 10)], SCHEMA)
    gone = spark.createDataFrame([(11,), (1,)], "k int")
    sets = {"s1": (updates, deletes), "s2": (again, gone), "s3": (updates, gone)}
    state, expected = target, {}
    for name, (rows, keys) in sets.items():
        report = merge.change_report(state, rows, keys, ["k"], ["a", "b"], null_safe).collect()
        expected |= {(name, r.action): r.row_count for r in report if r.row_count}
        state = settle(merge.apply_changes(state, rows, keys, ["k"], ["a", "b"], null_safe))
    named = [reduce(DataFrame.union, [s[i].withColumn("landing_dir", F.lit(n)) for n, s in sets.items()]) for i in (0, 1)]
    result, counts = merge.fold_change_sets(target, *named, ["k"], ["a", "b"], settle, null_safe=null_safe)
    assert_same_rows(result.collect(), state.collect())
    assert {(r.set, r.action): r.row_count for r in counts.collect()} == expected


def test_versions_hold_the_table_after_every_set(spark, frames):
    target, updates, deletes = frames
    again = spark.createDataFrame([(6, "y", 1), (6, "y", 1), (9, "r", 1), (11, "n", 1), (2, None, 5), (None, "y", 10)], SCHEMA)
    sets = {"s1": (updates, deletes), "s2": (again, spark.createDataFrame([(11,), (1,)], "k int")), "s3": (updates, deletes)}
    named = [reduce(DataFrame.union, [s[i].withColumn("landing_dir", F.lit(n)) for n, s in sets.items()]) for i in (0, 1)]
    untouched, versions, _ = merge.fold_versions(target, *named, ["k"], ["a", "b"], settle)
    versions, state = settle(versions), target
    for name, (rows, keys) in sets.items():
        state = settle(merge.apply_changes(state, rows, keys, ["k"], ["a", "b"]))
        held = versions.where((F.col(merge.VALID_FROM) <= name) & F.coalesce(F.col(merge.VALID_TO) > name, F.lit(True)))
        assert_same_rows(untouched.union(held.select("k", "a", "b")).collect(), state.collect())
