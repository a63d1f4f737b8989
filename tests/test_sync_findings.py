"""What is found out about synced tables, against plain Python over the same rows."""

import os

import pytest

from tablesync.operators.reconcile import row_level_diff
from tablesync.plans import changes, sync_findings
from tablesync.plans.context import Replication
from tablesync.sources.change_files import parse_change_records
from tests import brute_force
from tests.compare import assert_same_rows

KEYS = brute_force.KEYS


def test_each_cause(spark):
    schema, keys = "k int, v string", ["k"]
    source = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d"), (None, "n")], schema)
    differing = spark.createDataFrame([(1, "changed"), (2, "missing"), (3, "changed"), (5, "extra"), (6, "extra"), (7, "extra")], "k int, status string")
    updates = spark.createDataFrame(
        [(2, "x", "s1"), (2, "y", "s2"), (3, None, "s1"), (3, None, "s2"), (3, "", "s3"), (5, "e", "s1"), (6, "f", "s3"), (4, "d", "s1"), (None, "n", "s1")],
        f"{schema}, landing_dir string",
    )
    deletes = spark.createDataFrame([(2, "s1"), (6, "s2"), (None, "s9")], "k int, landing_dir string")
    expected = [
        (1, "changed", "not sent", None), (2, "missing", "not carried", "s2"), (3, "changed", "not kept", "s2"),
        (5, "extra", "not carried", "s1"), (6, "extra", "not kept", "s2"), (7, "extra", "not sent", None),
    ]
    assert_same_rows(sync_findings.explain_differences(differing, source, updates, deletes, keys).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_differences_are_traced(spark, folder):
    rep = Replication(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    source = {}
    for r in rep.source("ENROLLMENT").collect():
        source.setdefault(tuple(r[c] for c in KEYS), []).append(r.asDict())
    sets = brute_force.change_sets([r.asDict() for r in rep.records().collect()])
    named, carried = {}, {}
    for name in sorted(sets):
        updates, deletes = sets[name]
        for row, is_update in [(u, True) for u in updates] + [(d, False) for d in deletes]:
            key = tuple(row[c] for c in KEYS)
            if None not in key:
                named[key] = name
                if row in source.get(key, []) if is_update else key not in source:
                    carried[key] = name
    expected = []
    for r in row_level_diff(rep.source("ENROLLMENT"), changes.apply_change_sets_in_order_job(spark, rep.data_dir), KEYS).collect():
        key = tuple(r[c] for c in KEYS)
        cause = "not kept" if key in carried else "not carried" if key in named else "not sent"
        expected.append((*key, r.status, cause, carried.get(key, named.get(key))))
    assert len({row[-2] for row in expected}) > 1
    assert_same_rows(sync_findings.explain_sync_differences_job(spark, rep.data_dir).collect(), expected)
