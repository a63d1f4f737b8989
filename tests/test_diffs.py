"""Column-level differences against a plain comparison of all rows."""

import os

import pytest

from tablesync.plans import reconciliation
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_level_diff(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sides = []
    for name in ("enrollment_src", "enrollment_tgt"):
        by_key = {}
        for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect():
            by_key.setdefault(tuple(r[k] for k in brute_force.KEYS), []).append(r)
        sides.append({k: rows[0] for k, rows in by_key.items() if len(rows) == 1 and None not in k})
    source, target = sides
    pairs = [(source[k], target[k]) for k in source.keys() & target.keys()]
    expected = [
        (c, sum(s[c] != t[c] for s, t in pairs), sum(t[c] is None and s[c] is not None for s, t in pairs), sum(s[c] is None and t[c] is not None for s, t in pairs))
        for c in brute_force.NON_KEYS
    ]
    assert sum(e[1] for e in expected) > 0
    assert_same_rows(reconciliation.column_level_diff_job(spark, data_dir).collect(), expected)
