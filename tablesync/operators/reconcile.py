"""Reconciliation of source and warehouse copies: counts, inventories, row and column diffs.

Counts are exact distributed aggregates.  Comparisons of whole rows group the
union of both sides by every column (NULL equal to NULL), so identical rows
collapse map-side before the shuffle and a hot row never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.merge import key_not_null

# Housekeeping columns of the source: soft-delete mark and system of origin.
DELETED_MARK = "D"
LIVE_SYSTEM = "CS"
BASE_TABLE = "BASE TABLE"


def live_filter(system: str = LIVE_SYSTEM, deleted: str = DELETED_MARK) -> Column:
    """``data_origin <> 'D' AND src_sys_id = 'CS'``; a NULL in either column fails."""
    return F.coalesce((F.col("data_origin") != deleted) & (F.col("src_sys_id") == system), F.lit(False))


def live_rows(df: DataFrame, system: str = LIVE_SYSTEM, deleted: str = DELETED_MARK) -> DataFrame:
    return df.where(live_filter(system, deleted))


def source_row_counts(tables: dict[str, DataFrame], live: Column | None = None) -> DataFrame:
    """``table_name, row_count, live_row_count``: one pass per table, combined by union."""
    live = live if live is not None else live_filter()
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count(F.when(live, 1)).alias("live_row_count")
        ).select(F.lit(name).alias("table_name"), "row_count", "live_row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def base_tables(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("table_type") == BASE_TABLE)


def target_table_inventory(inventory: DataFrame, present: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``table_schema, table_name, row_count`` of every base table.

    Tables whose data is present (``present[(schema, name)]``) are counted
    exactly; the others keep the catalog's statistic.
    """
    tables = base_tables(inventory).select("table_schema", "table_name", "row_count")
    if not present:
        return tables
    counts = reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("_exact")).select(
                F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"), "_exact"
            )
            for (schema, name), df in present.items()
        ],
    )
    return tables.join(F.broadcast(counts), ["table_schema", "table_name"], "left").select(
        "table_schema",
        "table_name",
        F.when(F.col("_exact").isNotNull(), F.col("_exact")).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
    )


def count_difference(source_counts: DataFrame, target_counts: DataFrame, how: str = "inner") -> DataFrame:
    """``table_name, source_rows, target_rows, difference`` (source minus target)."""
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    src = source_counts.select("table_name", F.col("row_count").alias("source_rows"))
    tgt = target_counts.select("table_name", F.col("row_count").alias("target_rows"))
    return src.join(tgt, "table_name", how).select(
        "table_name", "source_rows", "target_rows", (F.col("source_rows") - F.col("target_rows")).alias("difference")
    )


def empty_tables(inventory: DataFrame) -> DataFrame:
    """Base tables whose catalog row count is zero (NULL is not zero)."""
    return base_tables(inventory).where(F.col("row_count") == 0).select("table_catalog", "table_schema", "table_name")


def tracked_tables(inventory: DataFrame, names: list[str]) -> DataFrame:
    """Base tables whose name is one of ``names`` exactly, in any schema."""
    return base_tables(inventory).where(F.col("table_name").isin(names)).select("table_schema", "table_name", "row_count")


def tables_by_size(inventory: DataFrame) -> DataFrame:
    """Base tables ranked by row count, largest first, NULL last, ties by name then schema.

    The catalog has one row per table, so ranking it in one window is cheap.
    """
    order = Window.orderBy(F.col("row_count").desc_nulls_last(), "table_name", "table_schema")
    return base_tables(inventory).select(
        "table_schema", "table_name", "row_count", F.row_number().over(order).cast("int").alias("size_rank")
    )


def reconcile_counts(sources: dict[str, DataFrame], targets: dict[str, DataFrame], live: Column | None = None) -> DataFrame:
    """``table_name, source_rows, target_rows, difference`` per tracked table.

    ``live`` filters the source rows (the housekeeping filter); targets count
    every row.  A failing count raises instead of dropping the table.
    """
    parts = []
    for name, src in sources.items():
        if name not in targets:
            raise KeyError(f"{name}: no warehouse table to reconcile with")
        s = src.where(live) if live is not None else src
        parts.append(
            _side_by_side(
                s.agg(F.count(F.lit(1)).alias("source_rows")),
                targets[name].agg(F.count(F.lit(1)).alias("target_rows")),
            ).select(F.lit(name).alias("table_name"), "source_rows", "target_rows")
        )
    return reduce(DataFrame.unionByName, parts).withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates into one row (a union and a final aggregate, no join)."""
    lcols, rcols = left.columns, right.columns
    both = left.select(*lcols, *[F.lit(None).alias(c) for c in rcols]).unionByName(
        right.select(*[F.lit(None).alias(c) for c in lcols], *rcols)
    )
    return both.agg(*[F.max(c).alias(c) for c in lcols + rcols])


def row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of whole rows.  Hashing passes over NULLs, so their places are hashed as well."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def same_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows, target_rows, same_rows`` (equal multisets of rows, NULL equal to NULL).

    Rows are compared by the sums of two 64-bit hashes over each side, so only
    sums are shuffled.  Different tables have equal sums with negligible
    probability.
    """
    columns = source.columns
    both = source.select(*columns, F.lit(1).alias("_side")).unionByName(target.select(*columns, F.lit(-1).alias("_side")))
    differences = [F.coalesce(F.sum(F.col("_side") * row_hash(columns, seed).cast("decimal(20,0)")), F.lit(0)) for seed in (1, 2)]
    totals = both.agg(
        F.count(F.when(F.col("_side") == 1, 1)).alias("source_rows"),
        F.count(F.when(F.col("_side") == -1, 1)).alias("target_rows"),
        *[d.alias(f"_difference_{i}") for i, d in enumerate(differences)],
    )
    equal = (F.col("source_rows") == F.col("target_rows")) & (F.col("_difference_0") == 0) & (F.col("_difference_1") == 0)
    return totals.select("source_rows", "target_rows", equal.alias("same_rows"))


def approx_distinct_keys(df: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_keys``, a HyperLogLog++ estimate of keys with no NULL part."""
    return df.where(key_not_null(keys)).agg(
        F.approx_count_distinct(F.struct(*keys), rsd).cast("double").alias("distinct_keys")
    )


def _per_key(df: DataFrame, keys: list[str], non_keys: list[str], prefix: str) -> DataFrame:
    """Rows per key, and the (smallest) row's non-key values, prefixed."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"), F.min(F.struct(*non_keys)).alias(f"{prefix}row")
    )


def _compared(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Per key of either side: number of rows (``s_n, t_n``) and their least and greatest hash (``s_low, s_high, t_low, t_high``).

    Rows are compared by two 64-bit hashes, so only those and the keys are
    shuffled, not whole rows.  Target columns are cast to the source's types, so
    that equal values have equal hashes.
    """
    alike = target.where(key_not_null(keys)).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in source.schema.fields])
    both = F.struct(row_hash(source.columns, 1), row_hash(source.columns, 2))

    def per_key(side: DataFrame, prefix: str) -> DataFrame:
        values = [F.count(F.lit(1)).alias(f"{prefix}_n"), F.min("_hash").alias(f"{prefix}_low"), F.max("_hash").alias(f"{prefix}_high")]
        return side.select(*keys, both.alias("_hash")).groupBy(*keys).agg(*values)

    return per_key(source, "s").join(per_key(alike, "t"), keys, "full")


def outdated_keys(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with no NULL part that ``target`` must change to hold the rows of ``source``: ``keys.., in_source``.

    These are the keys of source rows that the target lacks or holds, in any of
    its rows, with another value (NULL equal to NULL), and the keys that only the
    target has.
    """
    same = reduce(lambda a, b: a & b, [F.col("s_low").eqNullSafe(F.col(c)) for c in ("s_high", "t_low", "t_high")])
    return _compared(source.where(key_not_null(keys)), target, keys).where(~same).select(*keys, F.col("s_n").isNotNull().alias("in_source"))


def row_level_diff(source: DataFrame, target: DataFrame, keys: list[str], key_filter: Column | None = None) -> DataFrame:
    """Keys not matched one to one by identical rows: ``keys.., status``.

    status, checked in order: 'repeated' (two or more warehouse rows),
    'missing' (no warehouse row), 'extra' (no source row), 'changed'.
    Warehouse rows with a NULL key part are left out.
    """
    sides = (source, target) if key_filter is None else (source.where(key_filter), target.where(key_filter))
    status = (
        F.when(F.col("t_n") >= 2, F.lit("repeated"))
        .when(F.col("t_n").isNull(), F.lit("missing"))
        .when(F.col("s_n").isNull(), F.lit("extra"))
        .when((F.col("s_n") != 1) | (F.col("s_low") != F.col("t_low")), F.lit("changed"))
    )
    compared = _compared(*sides, keys).select(*keys, status.alias("status"), F.col("s_n").isNotNull().alias("_in_source"))
    return compared.where(F.col("status").isNotNull())


def column_level_diff(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Per non-key column: ``column_name, n_differ, n_null_to_value, n_value_to_null``.

    Pairs are keys with exactly one source row and one warehouse row.
    """
    non_keys = [c for c in source.columns if c not in keys]
    s = _per_key(source.where(key_not_null(keys)), keys, non_keys, "s_").where(F.col("s_n") == 1)
    t = _per_key(target.where(key_not_null(keys)), keys, non_keys, "t_").where(F.col("t_n") == 1)
    pairs = s.join(t, keys)
    aggs = []
    for c in non_keys:
        sv, tv = F.col(f"s_row.{c}"), F.col(f"t_row.{c}")
        aggs += [
            F.count(F.when(~sv.eqNullSafe(tv), 1)).alias(f"{c}__d"),
            F.count(F.when(tv.isNull() & sv.isNotNull(), 1)).alias(f"{c}__n2v"),
            F.count(F.when(tv.isNotNull() & sv.isNull(), 1)).alias(f"{c}__v2n"),
        ]
    totals = pairs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__d").cast("bigint").alias("n_differ"),
                F.col(f"{c}__n2v").cast("bigint").alias("n_null_to_value"),
                F.col(f"{c}__v2n").cast("bigint").alias("n_value_to_null"),
            )
            for c in non_keys
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def key_sample(keys: list[str], fraction: float, seed: int = 17) -> Column:
    """Deterministic key sample: the same keys are picked on every side and every run."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return bucket < F.lit(fraction)


def sampled_mismatch_rate(source: DataFrame, target: DataFrame, keys: list[str], fraction: float) -> DataFrame:
    """One row: ``mismatch_rate`` over a key sample, and ``sample_keys``, the source keys examined."""
    sample = key_sample(keys, fraction)
    diff = row_level_diff(source, target, keys, key_filter=sample)
    bad = diff.where(F.col("_in_source") & F.col("status").isin("missing", "repeated", "changed")).agg(
        F.count(F.lit(1)).alias("_bad")
    )
    examined = source.where(sample).select(*keys).agg(F.count(F.lit(1)).alias("sample_keys"))
    return _side_by_side(bad, examined).select(
        (F.col("_bad") / F.greatest(F.col("sample_keys"), F.lit(1))).cast("double").alias("mismatch_rate"),
        F.col("sample_keys").cast("bigint"),
    )


def housekeeping_breakdown(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, src_sys_id, data_origin, row_count`` per table and housekeeping value pair."""
    parts = [
        df.groupBy("src_sys_id", "data_origin").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "src_sys_id", "data_origin", "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
