"""Row versions across change sets, against a brute-force history."""

import os

import pytest

from tablesync.operators.history import row_history
from tablesync.plans import changes
from tablesync.session import settle
from tests import brute_force
from tests.compare import assert_same_rows

COLUMNS = brute_force.LAYOUT


def key_of(row):
    key = tuple(row[c] for c in brute_force.KEYS)
    return None if None in key else key


def greatest_rows(table):
    """The state of each key: its greatest row, NULL lowest."""
    states = {}
    for row in table:
        if key_of(row) is not None:
            rank = [(row[c] is not None, row[c]) for c in brute_force.NON_KEYS]
            ordered = [r if r[0] else (False, 0) for r in rank]
            if key_of(row) not in states or ordered > states[key_of(row)][0]:
                states[key_of(row)] = (ordered, tuple(row[c] for c in COLUMNS))
    return {k: values for k, (_, values) in states.items()}


def brute_force_history(table, sets):
    versions, open_runs = [], {k: (v, None) for k, v in greatest_rows(table).items()}
    for name in sorted(sets):
        table = brute_force.apply(table, *sets[name])
        now = greatest_rows(table)
        for key in set(open_runs) | set(now):
            before = open_runs.get(key, (None, None))
            if now.get(key) != before[0]:
                if before[0] is not None:
                    versions.append((*before[0], before[1], name))
                open_runs.pop(key, None)
                if key in now:
                    open_runs[key] = (now[key], name)
    return versions + [(*values, since, None) for values, since in open_runs.values()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_the_brute_force_one(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = [r.asDict() for r in spark.read.parquet(f"{data_dir}/change_record.parquet").collect()]
    table = [r.asDict() for r in spark.read.parquet(f"{data_dir}/enrollment_tgt.parquet").collect()]
    history = settle(changes.build_row_history_job(spark, data_dir))
    found = history.select(*COLUMNS, "valid_from", "valid_to").collect()
    assert_same_rows(found, brute_force_history(table, brute_force.change_sets(records)))

    current = [tuple(r) for r in history.where("valid_to IS NULL").select(*brute_force.KEYS).collect()]
    table_now = {tuple(r) for r in changes.apply_change_sets_in_order_job(spark, data_dir).select(*brute_force.KEYS).collect()}
    assert len(current) == len(set(current)) and set(current) == {key for key in table_now if None not in key}


def test_runs_of_equal_states(spark):
    target = spark.createDataFrame([(1, "a", None), (1, None, 9), (2, "b", 1), (2, "b", 1), (3, "c", 1), (None, "z", 1)], "k int, a string, b int")
    updates = spark.createDataFrame(
        [
            ("s1", 1, "a", None),  # Changes neither row of key 1: no value differs where both are known.
            ("s2", 1, "x", None),
            ("s1", 4, "n", 1), ("s1", 4, "n", 2),
            ("s3", 3, "c", 1),  # Key 3 comes back as it was: a new version.
            ("s2", 5, "o", 1),  # Inserted and deleted by one set: no version.
            ("s3", None, "y", 1),
        ],
        "landing_dir string, k int, a string, b int",
    )
    deletes = spark.createDataFrame([("s2", 3), ("s2", 5), ("s3", 9), ("s3", None)], "landing_dir string, k int")
    rows = row_history(target, updates, deletes, ["k"], ["a", "b"], settle).collect()
    expected = [
        (1, "a", None, None, "s2"), (1, "x", None, "s2", None), (2, "b", 1, None, None),
        (3, "c", 1, None, "s2"), (3, "c", 1, "s3", None), (4, "n", 2, "s1", None),
    ]
    assert_same_rows(rows, expected)
