"""Candidate-key search against an exhaustive search on a small built table."""

from itertools import combinations

from tablesync.operators import profiling
from tablesync.operators.profiling import candidate_keys

ROWS = [
    # Includes a NULL column, a repeated value pair and -0.0 versus 0.0.
    (1, "a", "x", None, 0.0),
    (2, "a", "y", "p", -0.0),
    (3, "b", "x", "q", 1.5),
    (4, "b", "y", "r", 2.5),
    (4, "c", "x", "s", 3.5),
]
SCHEMA = "id int, g string, h string, n string, d double"


def exhaustive(rows, columns, max_size=4):
    index = {c: i for i, c in enumerate(columns)}
    found = []
    for size in range(1, max_size + 1):
        for combo in combinations(columns, size):
            if any(set(k) <= set(combo) for k in found):
                continue
            values = [tuple(r[index[c]] for c in combo) for r in rows]
            if any(v is None for t in values for v in t):
                continue
            normalized = [tuple(0.0 if v == 0 else v for v in t) for t in values]
            if len(set(normalized)) == len(rows):
                found.append(combo)
    return sorted(list(k) for k in found)


def test_candidate_keys_match_exhaustive_search(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(candidate_keys(df)) == exhaustive(ROWS, df.columns)


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "HASHES_PER_TASK", 500)
    # The only rows that agree on "a" lie far apart, beyond those that are tried first.
    df = spark.range(3000).selectExpr("id", "IF(id = 2999, 0, id) AS a", "id % 60 AS b", "id DIV 60 AS c")
    group = f"tasks-{id(df)}"
    spark.sparkContext.setJobGroup(group, "candidate keys")
    assert candidate_keys(df) == [["id"], ["a", "b"], ["a", "c"], ["b", "c"]]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s is not None) >= 3000 * 3 // 500
