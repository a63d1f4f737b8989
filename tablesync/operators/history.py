"""What a table held when: the versions of every row across change sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.merge import inserted_rows, key_events, key_not_null, row_values, updated_values


def _versions(values: Column, events: Column, non_keys: list[str], null_safe: bool, before: Column) -> Column:
    """A row's versions ``(set, values, alive)``: those in ``before``, then one per event up to the one that deletes it."""

    def step(row: Column, event: Column) -> Column:
        after, alive = updated_values(row["values"], event, non_keys, null_safe), ~event["deletes"]
        version = F.struct(event["set"].alias("set"), after.alias("values"), alive.alias("alive"))
        later = F.struct(after.alias("values"), alive.alias("alive"), F.concat(row["versions"], F.array(version)).alias("versions"))
        return F.when(row["alive"], later).otherwise(row)

    start = F.struct(values.alias("values"), F.lit(True).alias("alive"), before.alias("versions"))
    return F.aggregate(events, start, step, lambda row: row["versions"])


def row_history(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    keys: list[str],
    non_keys: list[str],
    materialize: Callable[[DataFrame], DataFrame],
    set_name: str = "landing_dir",
    null_safe: bool = False,
) -> DataFrame:
    """The versions of every key of ``target`` while change sets are applied in the order of their names.

    A key's state is its greatest row (non-key columns in layout order, NULL
    lowest).  Returns ``keys.., non_keys.., valid_from, valid_to``: one row per
    key and unbroken run of equal states, NULL equal to NULL, with the set that
    brought it (NULL if it held at the start) and the set that ended it (NULL if
    it still holds).  Keys with a NULL part have no history.

    Arguments are those of :func:`tablesync.operators.merge.fold_change_sets`.
    Rows whose key no set names are only reduced to one per key; the others are
    followed through their key's events, of which there is at most one per set.
    """
    values = row_values(non_keys)
    keyed = target.where(key_not_null(keys))
    events = materialize(key_events(updates, deletes, keys, values, set_name))
    start = F.array(F.struct(F.lit(None).cast("string").alias("set"), values.alias("values"), F.lit(True).alias("alive")))
    named = keyed.join(events, keys)
    present = named.select(*keys, _versions(values, F.col("_events"), non_keys, null_safe, start).alias("_versions"))
    added = inserted_rows(updates, events, named.select(*keys).distinct(), keys, set_name)
    followed = added.select(*keys, _versions(values, F.col("_events"), non_keys, null_safe, F.filter(start, lambda _: F.lit(False))).alias("_versions"))
    versions = present.unionByName(followed).select(*keys, F.explode("_versions").alias("_v"))
    states = versions.groupBy(*keys, "_v.set").agg(F.max(F.when(F.col("_v.alive"), F.col("_v.values"))).alias("_state"))

    by_key = Window.partitionBy(*keys).orderBy(F.col("set").asc_nulls_first())
    # A state that is missing, because the key has no row, ends the run before it and is left out itself.
    changes = states.withColumn("_new", ~F.col("_state").eqNullSafe(F.lag("_state").over(by_key))).where("_new")
    runs = changes.withColumn("valid_to", F.lead("set").over(by_key)).where("_state IS NOT NULL")
    untouched = keyed.join(events.select(*keys), keys, "left_anti").groupBy(*keys).agg(F.max(values).alias("_state"))
    nothing = F.lit(None).cast("string")
    return (
        runs.select(*keys, "_state", F.col("set").alias("valid_from"), "valid_to")
        .unionByName(untouched.select(*keys, "_state", nothing.alias("valid_from"), nothing.alias("valid_to")))
        .select(*keys, *[F.col(f"_state.{c}").alias(c) for c in non_keys], "valid_from", "valid_to")
    )
