"""Applying change sets to a warehouse copy: upsert the update rows, then delete keys.

Semantics (all operators share them):

* An update row matches target rows with an equal key, no key part NULL.  A
  key with a NULL part never matches, so such update rows are inserted by
  every run, and such target rows are never updated or deleted.
* A matched row changes only if some non-key column differs with *both*
  values non-NULL (``a <> b`` in SQL).  It then takes all the winning update
  row's non-key values, NULLs included.  ``null_safe=True`` also applies
  changes to or from NULL.
* Of several update rows sharing a matched key, the greatest wins: non-key
  columns compared in layout order, NULL lowest, strings by code point.
* Unmatched update rows are all inserted, repeats included.  Both clauses see
  the original target: an inserted row is never also updated.
* Deletes run after the upsert: every row whose key equals a delete key goes.

Plan shape: the winners are one hash aggregate (partial, map-side) over the
update rows; the target is joined to them with a left join.  Inserted rows are
found by an anti join against the target keys that the update rows name.  The
target is never shuffled when the change set is small: adaptive execution turns
these joins into broadcast joins by the runtime size of the change side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
DELETED = "_deleted"


def key_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _differs(left: Column, right: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def resolve_duplicates(updates: DataFrame, keys: list[str], non_keys: list[str], by: list[str] | None = None) -> DataFrame:
    """One winning row per non-NULL key (within ``by`` groups); NULL-key rows are all kept.

    The winner is the greatest row by the non-key columns in layout order,
    NULL lowest.  Runs as one partial-then-final aggregate, so a hot key is
    reduced map-side before the shuffle.
    """
    by = by or []
    columns = updates.columns
    nn = key_not_null(keys)
    if non_keys:
        winners = (
            updates.where(nn)
            .groupBy(*by, *keys)
            .agg(F.max(F.struct(*non_keys)).alias("_w"))
            .select(*by, *keys, *[F.col("_w")[c].alias(c) for c in non_keys])
        )
    else:
        winners = updates.where(nn).select(*by, *keys).distinct()
    return winners.select(*columns).unionByName(updates.where(~nn).select(*columns))


def _winners(updates: DataFrame, keys: list[str], non_keys: list[str]) -> DataFrame:
    """Winning non-key values per non-NULL key, renamed ``_w_<col>``, plus a match marker."""
    nn = key_not_null(keys)
    if non_keys:
        agg = updates.where(nn).groupBy(*keys).agg(F.max(F.struct(*non_keys)).alias("_w"))
        cols = [F.col("_w")[c].alias(f"_w_{c}") for c in non_keys]
    else:
        agg = updates.where(nn).select(*keys).distinct()
        cols = []
    return agg.select(*keys, *cols, F.lit(True).alias("_matched"))


def _changed(non_keys: list[str], null_safe: bool) -> Column:
    if not non_keys:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [_differs(F.col(c), F.col(f"_w_{c}"), null_safe) for c in non_keys])


def annotate_upsert(target: DataFrame, updates: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """The upsert's result with ``_action``: 'inserted', 'updated', 'unchanged' or NULL (untouched)."""
    columns = target.columns
    winners = _winners(updates, keys, non_keys)
    joined = target.join(winners, keys, "left")
    matched = F.col("_matched").isNotNull()
    change = matched & _changed(non_keys, null_safe)
    kept = joined.select(
        *[
            F.when(change, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) if c in non_keys else F.col(c)
            for c in columns
        ],
        F.when(change, F.lit("updated")).when(matched, F.lit("unchanged")).alias(ACTION),
    )
    return kept.unionByName(_unmatched(target, updates, keys).select(*columns, F.lit("inserted").alias(ACTION)))


def _unmatched(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Update rows whose key matches no target row (NULL-key rows included)."""
    nn = key_not_null(keys)
    named = updates.where(nn).select(*keys).distinct()
    seen = target.where(nn).select(*keys).join(named, keys, "left_semi").distinct()
    return updates.where(nn).join(seen, keys, "left_anti").select(*updates.columns).unionByName(updates.where(~nn))


def changed_rows(target: DataFrame, updates: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """Target rows the upsert would update, with ``differs``: the non-key columns that differ."""
    joined = target.join(_winners(updates, keys, non_keys), keys, "inner")
    names = F.array(
        *[F.when(_differs(F.col(c), F.col(f"_w_{c}"), null_safe), F.lit(c)) for c in non_keys]
    ) if non_keys else F.array().cast("array<string>")
    return (
        joined.select(*keys, F.filter(names, lambda x: x.isNotNull()).alias("differs"))
        .where(F.size("differs") > 0)
    )


def update_changed(target: DataFrame, updates: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """``WHEN MATCHED AND changed THEN UPDATE`` only: same rows as the target, some with new values."""
    columns = target.columns
    joined = target.join(_winners(updates, keys, non_keys), keys, "left")
    change = F.col("_matched").isNotNull() & _changed(non_keys, null_safe)
    return joined.select(
        *[F.when(change, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) if c in non_keys else F.col(c) for c in columns]
    )


def insert_missing(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``WHEN NOT MATCHED THEN INSERT`` only: the target plus every unmatched update row."""
    return target.unionByName(_unmatched(target, updates, keys).select(*target.columns))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """The whole ``MERGE``: update changed matched rows and insert unmatched ones."""
    return annotate_upsert(target, updates, keys, non_keys, null_safe).drop(ACTION)


def delete_by_keys(target: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every row whose key equals a delete key; NULL parts match nothing."""
    delete_keys = deletes.select(*keys).where(key_not_null(keys)).distinct()
    return target.join(delete_keys, keys, "left_anti").select(*target.columns)


def rows_named_by(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The target rows whose key some change row has (NULL parts: never).

    Comes before any grouping of target rows: few keys are named, so the target is filtered where it lies.
    """
    return target.join(changes.select(*keys).where(key_not_null(keys)).distinct(), keys, "left_semi")


def match_deletes(deletes: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Every delete row with ``found``: whether some target row has its key (NULL parts: never)."""
    target_keys = rows_named_by(target.select(*keys), deletes, keys).distinct().withColumn("_found", F.lit(True))
    return deletes.join(target_keys, keys, "left").withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def apply_changes(target: DataFrame, updates: DataFrame, deletes: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """Upsert, then delete, as one plan."""
    return delete_by_keys(upsert(target, updates, keys, non_keys, null_safe), deletes, keys)


def annotate_changes(target: DataFrame, updates: DataFrame, deletes: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """Upsert result with ``_action`` and ``_deleted`` (true for rows the delete step removes)."""
    delete_keys = deletes.select(*keys).where(key_not_null(keys)).distinct().withColumn(DELETED, F.lit(True))
    return annotate_upsert(target, updates, keys, non_keys, null_safe).join(delete_keys, keys, "left")


REPORT_ACTIONS = ["inserted", "updated", "unchanged", "deleted"]


def count_actions(annotated: DataFrame) -> DataFrame:
    """One row of counts from :func:`annotate_changes` output: inserted, updated, unchanged, deleted."""
    return annotated.agg(
        *[F.count(F.when(F.col(ACTION) == a, 1)).alias(a) for a in ["inserted", "updated", "unchanged"]],
        F.count(F.when(F.col(DELETED), 1)).alias("deleted"),
    )


def change_report(target: DataFrame, updates: DataFrame, deletes: DataFrame, keys: list[str], non_keys: list[str], null_safe: bool = False) -> DataFrame:
    """``action, row_count``: four rows, one per action."""
    counts = count_actions(annotate_changes(target, updates, deletes, keys, non_keys, null_safe))
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("action"), F.col(a).cast("bigint").alias("row_count")) for a in REPORT_ACTIONS])
        ).alias("r")
    ).select("r.action", "r.row_count")


@dataclass
class ChangeSet:
    """One change set of one table: its name (the landing directory) and typed rows."""

    name: str
    updates: DataFrame
    deletes: DataFrame


_LOG = "array<struct<set:string,action:string>>"


def _logged(name: Column, action: str) -> Column:
    return F.struct(name.alias("set"), F.lit(action).alias("action"))


def row_values(non_keys: list[str]) -> Column:
    """A row's non-key values as one; the first field keeps it valid for tables that have only key columns."""
    return F.struct(F.lit(True).alias("_row"), *non_keys)


def updated_values(values: Column, event: Column, non_keys: list[str], null_safe: bool) -> Column:
    """A row's values after the update, if any, of an event of its key."""
    return F.when(_takes(values, event, non_keys, null_safe), event["winner"]).otherwise(values)


def _takes(values: Column, event: Column, non_keys: list[str], null_safe: bool) -> Column:
    """Whether an event's winning update row changes a row with these values."""
    differs = [_differs(values[c], event["winner"][c], null_safe) for c in non_keys]
    return event["winner"].isNotNull() & reduce(lambda a, b: a | b, differs, F.lit(False))


def _follow(values: Column, log: Column, versions: Column, events: Column, non_keys: list[str], null_safe: bool) -> Column:
    """What becomes of one row under its key's events: its last ``values``, whether it is ``alive``, its ``log`` and ``versions``."""
    track = versions is not None

    def step(row: Column, event: Column) -> Column:
        matched = event["winner"].isNotNull()
        change = _takes(row["values"], event, non_keys, null_safe)
        actions = F.array(
            F.when(change, _logged(event["set"], "updated")).when(matched, _logged(event["set"], "unchanged")),
            F.when(event["deletes"], _logged(event["set"], "deleted")),
        )
        after = F.struct(
            F.when(change, event["winner"]).otherwise(row["values"]).alias("values"),
            (~event["deletes"]).alias("alive"),
            F.concat(row["log"], F.filter(actions, lambda a: a.isNotNull())).alias("log"),
            *([_with_version(row, change, event).alias("versions")] if track else []),
        )
        return F.when(row["alive"], after).otherwise(row)

    start = F.struct(
        values.alias("values"),
        F.lit(True).alias("alive"),
        log.cast(_LOG).alias("log"),
        *([F.array(_version(versions, values)).alias("versions")] if track else []),
    )
    return F.aggregate(events, start, step)


def _version(since: Column, values: Column) -> Column:
    return F.struct(since.cast("string").alias("since"), values.alias("values"))


def _with_version(row: Column, change: Column, event: Column) -> Column:
    return F.when(change, F.concat(row["versions"], F.array(_version(event["set"], event["winner"])))).otherwise(row["versions"])


def key_events(updates: DataFrame, deletes: DataFrame, keys: list[str], values: Column, set_name: str) -> DataFrame:
    """Per key named by any set: ``_events``, what each set does to it, in order of the sets' names.

    Rows are reduced to one winner per key and set before they are grouped, so
    a key has at most as many events as there are sets.
    """
    nn = key_not_null(keys)
    named = F.col(set_name).alias("_set")
    changes = updates.where(nn).select(*keys, named, values.alias("_winner"), F.lit(False).alias("_deletes"))
    removals = deletes.where(nn).select(*keys, named, F.lit(True).alias("_deletes"))
    per_set = (
        changes.unionByName(removals, allowMissingColumns=True)
        .groupBy(*keys, "_set")
        .agg(F.max("_winner").alias("_winner"), F.max("_deletes").alias("_deletes"))
    )
    event = F.struct(F.col("_set").alias("set"), F.col("_winner").alias("winner"), F.col("_deletes").alias("deletes"))
    return per_set.groupBy(*keys).agg(F.sort_array(F.collect_list(event)).alias("_events"))


def inserted_rows(updates: DataFrame, events: DataFrame, known: DataFrame, keys: list[str], set_name: str) -> DataFrame:
    """The update rows that their set inserts, with ``_events``: what happens to them from then on.

    ``known`` has the keys that the table holds at the start.  Whether a key has
    rows before some later set follows from the last set before it that names
    the key: it has unless that set deletes it.
    """
    name = F.col(set_name)
    previous = F.try_element_at(F.filter("_events", lambda e: e["set"] < name), F.lit(-1))
    missing = F.coalesce(previous["deletes"], F.col("_known").isNull())
    # An inserted row is not updated by its own set, but may be deleted by it.
    onwards = F.transform(
        F.filter("_events", lambda e: e["set"] >= name),
        lambda e: F.struct(e["set"].alias("set"), F.when(e["set"] > name, e["winner"]).alias("winner"), e["deletes"].alias("deletes")),
    )
    joined = updates.where(key_not_null(keys)).join(events, keys).join(known.withColumn("_known", F.lit(True)), keys, "left")
    return joined.where(missing).withColumn("_events", onwards)


def _follow_sets(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    keys: list[str],
    non_keys: list[str],
    materialize: Callable[[DataFrame], DataFrame],
    set_name: str,
    null_safe: bool,
    track: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows that any set names or inserts, with their ``_end`` (see :func:`_follow`); the other rows; and the counts.

    With ``track``, ``_end`` also has each row's versions.
    """
    columns = target.columns
    others = [c for c in columns if c not in keys and c not in non_keys]
    nn = key_not_null(keys)
    values = row_values(non_keys)
    events = materialize(key_events(updates, deletes, keys, values, set_name))

    def followed(rows: DataFrame, log: Column, since: Column, own_events: Column) -> DataFrame:
        return rows.select(*keys, *others, _follow(values, log, since if track else None, own_events, non_keys, null_safe).alias("_end"))

    present = materialize(followed(target.join(events, keys), F.array(), F.lit(""), F.col("_events")))
    known = present.select(*keys).distinct()
    inserted = F.array(_logged(F.col(set_name), "inserted"))
    added = followed(inserted_rows(updates, events, known, keys, set_name), inserted, F.col(set_name), F.col("_events"))
    # Rows with a NULL key part are inserted by every set and never matched again.
    no_events = F.array().cast(events.schema["_events"].dataType)
    unkeyed = followed(updates.where(~nn), inserted, F.col(set_name), no_events)
    changed = present.unionByName(materialize(added.unionByName(unkeyed)))

    untouched = target.join(events.select(*keys), keys, "left_anti").select(*columns)
    counts = changed.select(F.explode("_end.log").alias("entry")).groupBy("entry.set", "entry.action").agg(F.count(F.lit(1)).alias("row_count"))
    return changed, untouched, counts


def _values_of(row: str, columns: list[str], non_keys: list[str]) -> list[Column]:
    return [F.col(f"{row}.values.{c}") if c in non_keys else F.col(c) for c in columns]


def fold_change_sets(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    keys: list[str],
    non_keys: list[str],
    materialize: Callable[[DataFrame], DataFrame],
    set_name: str = "landing_dir",
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply all change sets in the order of their names; each set sees the previous result.

    ``updates`` and ``deletes`` hold the rows of all sets, with the set's name in
    ``set_name``.  Returns the table, and ``set, action, row_count`` with the
    counts of :func:`change_report` for each set (no row where a count is 0).

    The number of Spark jobs does not depend on the number of sets.  What the
    sets do to a key is gathered once, and each row then follows its key's
    events by itself.  Rows whose key no set names pass through untouched.
    ``materialize`` (for example a reliable checkpoint) keeps the results that
    are used again; they are as large as the change volume.
    """
    columns = target.columns
    changed, untouched, counts = _follow_sets(target, updates, deletes, keys, non_keys, materialize, set_name, null_safe)
    return untouched.unionByName(changed.where("_end.alive").select(*_values_of("_end", columns, non_keys))), counts


# When a row version holds: from the set that brought it ("" if it was there at the start) until before the set that ended it (NULL: none did).
VALID_FROM, VALID_TO = "_valid_from", "_valid_to"


def fold_versions(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    keys: list[str],
    non_keys: list[str],
    materialize: Callable[[DataFrame], DataFrame],
    set_name: str = "landing_dir",
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`fold_change_sets`, but keeps what the table holds after every single set.

    Returns the rows that no set touches; all versions of the other rows, with
    ``VALID_FROM`` and ``VALID_TO``; and the counts.  The table after a set has
    the untouched rows and the versions that hold then.  A version is kept once,
    however many sets it outlives, so the work grows with the changes, not with
    the changes times the number of sets.
    """
    columns = target.columns
    changed, untouched, counts = _follow_sets(target, updates, deletes, keys, non_keys, materialize, set_name, null_safe, track=True)
    versions, ended = F.col("_end.versions"), F.when(~F.col("_end.alive"), F.element_at("_end.log", -1)["set"])
    held = F.transform(
        versions,
        lambda v, i: F.struct(v["since"].alias("since"), v["values"].alias("values"), F.coalesce(F.get(versions, i + 1)["since"], ended).alias("until")),
    )
    rows = changed.select(*[c for c in columns if c not in non_keys], F.explode(held).alias("_v")).select(
        *_values_of("_v", columns, non_keys), F.col("_v.since").alias(VALID_FROM), F.col("_v.until").alias(VALID_TO)
    )
    # A row that a set brings and deletes at once is in no table.
    return untouched, rows.where(F.col(VALID_TO).isNull() | (F.col(VALID_FROM) < F.col(VALID_TO))), counts
