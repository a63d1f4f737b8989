"""Profiling source data for keys.

:func:`candidate_keys` searches a table for minimal column sets that identify
rows: no column in the set is ever NULL and no two rows agree on all of them.
The search is level-wise (sets of one column, then two, ...), so supersets of
keys already found are never tried, and every candidate of a level is tested
in one pass: each row is exploded into one 128-bit hash per candidate (two
seeded 64-bit hashes of the candidate's values) and equal pairs are counted.  A candidate is a key when no hash pair repeats; two
different value tuples share a 128-bit hash with negligible probability.
The cost of a level is rows times candidates, which the pruning keeps small.

A pair that repeats among a few rows already rules a candidate out, so each is
tried on some rows first, and all rows are only hashed for those that are left.
The hashes are dealt out to as many tasks as their number asks for, so the memory
of a task does not grow with the table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes that one task groups.
HASHES_PER_TASK = 1_000_000


def _repeating(df: DataFrame, rows: int, candidates: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The candidates on which some of the ``rows`` rows of ``df`` agree."""
    tasks = -(-rows * len(candidates) // HASHES_PER_TASK)
    hashes = F.array(
        *[
            F.struct(F.lit(i).alias("id"), F.xxhash64(F.lit(1), *combo).alias("h1"), F.xxhash64(F.lit(2), *combo).alias("h2"))
            for i, combo in enumerate(candidates)
        ]
    )
    columns = sorted({c for combo in candidates for c in combo})
    # Rows are dealt out before they are multiplied, so that no task holds many hashes on either side of the shuffle.
    hashed = df.select(*columns).repartition(tasks, *columns).select(F.explode(hashes).alias("c")).select("c.*")
    counted = hashed.repartition(tasks, "id", "h1", "h2").groupBy("id", "h1", "h2").count()
    return {candidates[r.id] for r in counted.where(F.col("count") > 1).select("id").distinct().collect()}


def candidate_keys(df: DataFrame, max_size: int = 4) -> list[list[str]]:
    """Minimal unique, never-NULL column sets of ``df`` (up to ``max_size`` columns), in table order."""
    columns = df.columns
    # Doubles compare by value: -0.0 and 0.0 must hash alike.
    df = df.select(
        *[
            (F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if t in ("double", "float") else F.col(c)).alias(c)
            for c, t in df.dtypes
        ]
    )
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)],
    ).collect()[0]
    filled = [c for i, c in enumerate(columns) if stats[f"_n{i}"] == 0]
    if stats["_rows"] <= 1:
        return [[c] for c in filled]
    found: list[tuple[str, ...]] = []
    for size in range(1, max_size + 1):
        candidates = [
            combo for combo in combinations(filled, size) if not any(set(k) <= set(combo) for k in found)
        ]
        if not candidates:
            continue
        some = max(1000, HASHES_PER_TASK // len(candidates))
        for part, rows in ((df.limit(some), min(some, stats["_rows"])), (df, stats["_rows"])):
            if candidates:
                repeating = _repeating(part, rows, candidates)
                candidates = [combo for combo in candidates if combo not in repeating]
        found += candidates
    return [list(k) for k in found]
