"""Syncing warehouse tables from the landing area.

For each table named by change files, its change sets are applied in
landing-directory name order to its warehouse copy, with key and layout from
the source dictionary.  A set whose records do not all cast fails; that table's
later sets are skipped.  A table that cannot be synced at all (no warehouse
copy, no dictionary entry, no key) fails on its first set.  A failure never
stops the other tables.

Each table is written once per run, and its log entry records the change
sets handled together with their outcome, so that data and progress commit in
one step.  A rerun reads that record and handles only new sets: an interrupted
run resumes without applying a set twice.  The record also says which run handled
a set and when, and is never changed, so it is the table's sync history.

Tables do not depend on each other, so several are synced at a time.

Runs that are due one after the other can be made together.  What all of them do to
a table is then worked out and written in one pass, and each run commits its own
state of the table.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators import merge
from tablesync.plans.context import Replication, SyncError
from tablesync.plans.audits import discover_change_sets
from tablesync.session import checkpoint_root, new_work_dir, settle
from tablesync.sources import fs
from tablesync.sources.change_files import cast_failures, table_records
from tablesync.sources.warehouse import Step, Warehouse, stamp_comment

LOG = logging.getLogger(__name__)

REPORT_SCHEMA = "landing_dir string, table_name string, status string, inserted bigint, updated bigint, unchanged bigint, deleted bigint"


HISTORY_SCHEMA = f"run_no int, run_at timestamp_ntz, {REPORT_SCHEMA}"

# Tables synced at the same time; more would only wait for the same executors.
TABLES_AT_ONCE = 4
# The log of sync runs, and where tables that cannot be synced keep their record.
RUNS, UNSYNCED = "_runs", "_unsynced"
# What repairs made of change sets after a sync handled them: applied without their bad records, or withdrawn.
REPAIRED = "repaired"


@dataclass
class TableRun:
    """Outcome of one table in one run."""

    table_name: str
    report: list[dict] = field(default_factory=list)
    rows_before: int | None = None
    rows_after: int | None = None
    error: str | None = None
    # The change set at which the table stopped because a record does not cast.
    bad_set: str | None = None


def first_bad_record(rep: Replication, table_name: str, schema: StructType, sets: list[str]) -> tuple[str, int, str] | None:
    """The first of the change sets, in the order given, holding a record that does not cast: ``(set, record_no, column)``."""
    layout = rep.layout(table_name)
    parts = []
    for kind, keys_only in (("update", False), ("delete", True)):
        parsed = table_records(rep.records(), table_name, kind).where(F.col("landing_dir").isin(sets))
        parts.append(
            cast_failures(parsed, layout, schema, keys_only=keys_only)
            .where(F.col("bad_column").isNotNull())
            .select("landing_dir", F.struct(F.lit(keys_only).alias("deletes"), "record_no", "bad_column").alias("bad"))
        )
    # One small row per set.
    bad = {r.landing_dir: r.bad for r in parts[0].unionByName(parts[1]).groupBy("landing_dir").agg(F.min("bad").alias("bad")).collect()}
    return next(((s, int(bad[s].record_no), bad[s].bad_column) for s in sets if s in bad), None)


def register_copy(warehouse: Warehouse, rep: Replication, table_name: str) -> None:
    """Register the snapshot of a warehouse copy as the table's first version, without copying it."""
    if warehouse.exists(table_name):
        return
    copy = rep.warehouse_copy(table_name)
    location = f"{rep.data_dir.rstrip('/')}/{table_name.lower()}_tgt.parquet"
    warehouse.adopt(table_name, location if rep._has_snapshot(f"{table_name.lower()}_tgt") else None, copy.schema)


def sync_one_table(
    rep: Replication,
    warehouse: Warehouse,
    table_name: str,
    sets: list[str],
    stamp: bool = True,
    count_rows: bool = False,
    mark: dict | None = None,
    runs: list[tuple[dict, list[str]]] | None = None,
) -> TableRun:
    """Apply the not-yet-handled change sets of one table and write it once.

    ``mark``, which says what run this is, is recorded with each of them.  With
    ``runs``, the sets are dealt out to several runs, given by mark and sets, which
    follow each other.
    """
    run = TableRun(table_name)
    # A table that cannot be synced has no log of its own; its sets are recorded beside the tables.
    aside = f"{UNSYNCED}/{table_name}"
    handled = {**warehouse.meta(aside).get("handled", {}), **warehouse.meta(table_name).get("handled", {})}
    runs = runs or [(mark, sets)]
    # Sets in the order in which they are applied, each with a text that sorts so.
    place = {s: f"{number:010d}/{s}" for number, (_, own) in enumerate(runs) for s in own if s in sets and s not in handled}
    pending = sorted(place, key=place.get)
    if not pending:
        return run
    try:
        rep.layout(table_name)
        if not rep.has_warehouse_copy(table_name):
            raise SyncError(f"{table_name}: no warehouse copy")
        register_copy(warehouse, rep, table_name)
    except SyncError as exc:
        run.error = str(exc)
        # Only the first set of a table fails, the later ones are skipped for it.
        run.report = [_row(s, table_name, "failed" if i == 0 and not handled else "skipped") for i, s in enumerate(pending)]
        warehouse.adopt(aside, None, StructType([]), meta=_handled(handled, run.report, runs))
        if count_rows and rep.has_warehouse_copy(table_name):
            run.rows_before = run.rows_after = rep.warehouse_copy(table_name).count()
        return run
    outcomes = {**handled, **warehouse.meta(table_name).get(REPAIRED, {})}
    if any(v["status"] in ("failed", "skipped") for v in outcomes.values()):
        run.report = [_row(s, table_name, "skipped") for s in pending]
        _commit(warehouse, table_name, None, _handled(handled, run.report, runs), stamp)
        return run
    layout = rep.layout(table_name)
    target = warehouse.read(table_name)
    schema = target.schema
    bad = first_bad_record(rep, table_name, schema, pending)
    applicable = pending if bad is None else pending[: pending.index(bad[0])]
    if count_rows:
        run.rows_before = target.count()
    result, written, report = None, None, []
    if applicable:
        change_sets = rep.change_sets(table_name, schema, applicable)
        if len(runs) == 1:
            result, changes = merge.fold_change_sets(target, *change_sets, layout.keys, layout.non_keys, settle)
        else:
            places = F.broadcast(rep.spark.createDataFrame(list(place.items()), "landing_dir string, _place string"))
            placed = [rows.join(places, "landing_dir").drop("landing_dir") for rows in change_sets]
            untouched, versions, changes = merge.fold_versions(target, *placed, layout.keys, layout.non_keys, settle, "_place")
            written = warehouse.write_steps(table_name, untouched, versions)
        counts = {s: dict.fromkeys(merge.REPORT_ACTIONS, 0) for s in applicable}
        for r in changes.collect():
            counts[r.set.rpartition("/")[2]][r.action] = r.row_count
        report = [_row(s, table_name, "applied", **counts[s]) for s in applicable]
    if bad is not None:
        run.bad_set = bad[0]
        run.error = f"{table_name}: change set {bad[0]} record {bad[1]}: column {bad[2]} does not cast"
        report_error = {"error": run.error}
        rest = pending[len(applicable) :]
        report += [
            {**_row(s, table_name, "failed"), **report_error} if i == 0 else _row(s, table_name, "skipped")
            for i, s in enumerate(rest)
        ]
    run.report = report
    if written is None:
        _commit(warehouse, table_name, result, _handled(handled, report, runs), stamp)
    else:
        _commit_each(warehouse, table_name, written, place, handled, report, runs, stamp)
    if count_rows:
        run.rows_after = warehouse.read(table_name).count()
    return run


def _row(landing_dir: str, table_name: str, status: str, **counts: int) -> dict:
    return {
        "landing_dir": landing_dir,
        "table_name": table_name,
        "status": status,
        **{k: counts.get(k) for k in merge.REPORT_ACTIONS},
    }


def _handled(before: dict, report: list[dict], runs: list[tuple[dict | None, list[str]]]) -> dict:
    """Metadata that adds the outcome of change sets, with the mark of the run that handled each, to what is recorded."""
    marks = {s: mark or {} for mark, own in runs for s in own}
    return {"handled": {**before, **{r["landing_dir"]: {**r, **marks[r["landing_dir"]]} for r in report}}}


def _commit_each(
    warehouse: Warehouse, table_name: str, written: dict, place: dict[str, str], handled: dict, report: list[dict], runs: list[tuple[dict, list[str]]], stamp: bool
) -> None:
    """Bring a table forward run by run: each commits the table as of its last applied set, and the sets that it handled."""
    outcomes = {r["landing_dir"]: r for r in report}
    steps, at = [], ""
    for run in runs:
        own = sorted(outcomes.keys() & set(run[1]))
        if not own:
            continue
        added = _handled({} if steps else handled, [outcomes[s] for s in own], [run])
        applied = [s for s in own if outcomes[s]["status"] == "applied"]
        at = place[applied[-1]] if applied else at
        steps.append(Step(at, added, stamp_comment() if stamp else None))
    warehouse.commit_steps(table_name, written, steps)


def _commit(warehouse: Warehouse, table_name: str, result: DataFrame | None, meta: dict, stamp: bool) -> None:
    """Write the table (if anything was applied) and record the handled sets in the same log entry."""
    meta = {**warehouse.meta(table_name), **meta}
    if result is not None:
        warehouse.write(table_name, result, comment=stamp_comment() if stamp else None, meta=meta)
    else:
        warehouse.annotate(table_name, comment=stamp_comment() if stamp else None, meta=meta)


def _tables_and_sets(rep: Replication) -> dict[str, list[str]]:
    """Change sets per table named by change files (one small row per table and set)."""
    found: dict[str, list[str]] = {}
    for r in discover_change_sets(rep.landed_files()).orderBy("table_name", "landing_dir").collect():
        found.setdefault(r.table_name, []).append(r.landing_dir)
    return found


def _start_runs(warehouse: Warehouse, number: int) -> list[dict]:
    """Number and time of new sync runs, taken from the log of runs."""
    entries: list[dict] = []
    for _ in range(number):
        entries.append(warehouse.adopt(RUNS, None, StructType([]), previous=entries[-1] if entries else None))
    return [{"run_no": entry["version"], "run_at": entry["committed_at"]} for entry in entries]


def sync_landing_dir(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    stamp: bool = True,
    count_rows: bool = False,
    after_table=None,
    landed: list[str] | None = None,
    arrivals: list[list[str]] | None = None,
) -> list[TableRun]:
    """Sync every table with change files; one :class:`TableRun` per table.

    Several tables are synced at a time, and an error in one does not stop the
    others; it is raised when all are done.  With ``after_table``, which is called
    with each finished table and may stop the run, they go one after the other.
    ``landed`` names the change sets that can be read yet (default: all).  With
    ``arrivals``, there is one run for each of these lists of change sets, in their order.
    """
    checkpoint_root(spark)
    rep = Replication(spark, data_dir)
    if arrivals is not None:
        landed = [s for own in arrivals for s in own]
    found = {name: [s for s in sets if landed is None or s in landed] for name, sets in sorted(_tables_and_sets(rep).items())}
    found = {name: sets for name, sets in found.items() if sets}
    # Read once, before the tables' threads need them.
    rep.layouts, rep._empty_catalog_tables
    marks = _start_runs(warehouse, 1 if arrivals is None else len(arrivals))
    runs_due = None if arrivals is None else list(zip(marks, arrivals))

    def sync(table_name: str) -> TableRun:
        run = sync_one_table(rep, warehouse, table_name, found[table_name], stamp=stamp, count_rows=count_rows, mark=marks[0], runs=runs_due)
        if after_table is not None:
            after_table(table_name)
        return run

    if after_table is not None:
        return [sync(name) for name in found]
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(sync), name) for name in found]
    return [run.result() for run in runs]


def sync_history(warehouse: Warehouse) -> DataFrame:
    """What every sync run did, from the records kept with the tables: ``run_no, run_at`` and the report's columns."""
    logs = [*warehouse.names(), *[f"{UNSYNCED}/{name}" for name in fs.list_names(warehouse.spark, f"{warehouse.root}/{UNSYNCED}")]]
    rows = [r for log in logs for r in warehouse.meta(log).get("handled", {}).values() if "run_no" in r]
    timed = [(r["run_no"], datetime.fromisoformat(r["run_at"]).replace(tzinfo=None), *[r.get(c) for c in REPORT_COLUMNS]) for r in rows]
    return warehouse.spark.createDataFrame(timed, HISTORY_SCHEMA)


REPORT_COLUMNS = ["landing_dir", "table_name", "status", *merge.REPORT_ACTIONS]


def _report_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(c) for c in REPORT_COLUMNS) for r in rows], REPORT_SCHEMA)


def _report_frame(spark: SparkSession, runs: list[TableRun]) -> DataFrame:
    return _report_rows(spark, [r for run in runs for r in run.report])


def sync_landing_dir_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every table that has change files; one report row per change set and table."""
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync')}/warehouse")
    return _report_frame(spark, sync_landing_dir(spark, data_dir, warehouse))


def sync_landing_dir_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every table, consuming each change set once; a second run over the same area applies nothing.

    Returns the first run's report.  The consumed sets are recorded durably
    with each table, and the second run (run here as well) must report nothing.
    """
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync-once')}/warehouse")
    first = sync_landing_dir(spark, data_dir, warehouse, stamp=False)
    second = sync_landing_dir(spark, data_dir, warehouse, stamp=False)
    if any(run.report for run in second):
        raise RuntimeError("a rerun over the same landing area handled change sets again")
    return _report_frame(spark, first)


def sync_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all sync runs when one starts each time that change sets are complete.

    A set is complete when the last of its files has landed, so a late set is
    applied by a later run, after sets with greater names.
    """
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync-history')}/warehouse")
    files = Replication(spark, data_dir).landed_files()
    complete = files.groupBy("landing_dir").agg(F.max("landed_at").alias("at")).groupBy("at").agg(F.collect_list("landing_dir").alias("sets"))
    arrivals = [arrival.sets for arrival in complete.orderBy("at").collect()]
    if arrivals:
        sync_landing_dir(spark, data_dir, warehouse, arrivals=arrivals)
    return sync_history(warehouse)


class _Interrupted(Exception):
    pass


def resume_sync_after_failure_job(spark: SparkSession, data_dir: str, stop_after_tables: int = 1) -> DataFrame:
    """Interrupt a landing-area sync after some tables, restart it, and return both runs' report rows."""
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'resume')}/warehouse")
    done: list[str] = []

    def stop(table_name: str) -> None:
        done.append(table_name)
        if len(done) >= stop_after_tables:
            raise _Interrupted(table_name)

    try:
        sync_landing_dir(spark, data_dir, warehouse, after_table=stop)
    except _Interrupted:
        pass
    first = [dict(r) for name in done for log in (name, f"{UNSYNCED}/{name}") for r in warehouse.meta(log).get("handled", {}).values()]
    second = sync_landing_dir(spark, data_dir, warehouse)
    return _report_rows(spark, first + [r for run in second for r in run.report])


def sync_warehouse_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every table with a warehouse copy; rows before and after, sets applied and failure per table."""
    rep = Replication(spark, data_dir)
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync-dw')}/warehouse")
    started = time.monotonic()
    runs = sync_landing_dir(spark, data_dir, warehouse, count_rows=True)
    elapsed = time.monotonic() - started
    rows = []
    for run in runs:
        if not rep.has_warehouse_copy(run.table_name):
            continue
        rows.append(
            (
                run.table_name,
                run.rows_before,
                run.rows_after,
                sum(1 for r in run.report if r["status"] == "applied"),
                any(r["status"] == "failed" for r in run.report),
            )
        )
    warehouse.annotate(RUNS, meta={"elapsed_seconds": round(elapsed, 3)})
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, sets_applied bigint, failed boolean")


def sync_table(spark: SparkSession, data_dir: str, warehouse: Warehouse, table_name: str, owner: str = "SRDW", stamp: bool = True, landing_area: str | None = None) -> TableRun:
    """Sync one named table from every landed change set; raises :class:`SyncError` if it has no key.

    With ``landing_area``, the change sets are read from the files in that folder.
    """
    checkpoint_root(spark)
    rep = Replication(spark, data_dir, owner=owner, landing_area=landing_area)
    rep.layout(table_name)
    sets = _tables_and_sets(rep).get(table_name, [])
    run = sync_one_table(rep, warehouse, table_name, sets, stamp=stamp, mark=_start_runs(warehouse, 1)[0])
    if run.error:
        LOG.warning("sync of %s stopped: %s", table_name, run.error)
    return run


def sync_table_job(spark: SparkSession, data_dir: str, table_name: str = "ENROLLMENT") -> DataFrame:
    """One table synced from every change set in order, stamped; the rows after the last applied set."""
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync-table')}/warehouse")
    sync_table(spark, data_dir, warehouse, table_name)
    return warehouse.read(table_name)


def sync_table_without_housekeeping_job(spark: SparkSession, data_dir: str, table_name: str = "ENROLLMENT", owner: str = "SRDW") -> DataFrame:
    """Like :func:`sync_table_job` with keys and columns from one owner and no comment stamp."""
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync-nohk')}/warehouse")
    sync_table(spark, data_dir, warehouse, table_name, owner=owner, stamp=False)
    return warehouse.read(table_name)


def sync_change_files(spark: SparkSession, data_dir: str, landing_area: str, table_name: str = "ENROLLMENT") -> DataFrame:
    """One table synced from the change files in ``landing_area``, stamped; the rows after the last applied set."""
    warehouse = Warehouse(spark, f"{new_work_dir(spark, 'sync-files')}/warehouse")
    sync_table(spark, data_dir, warehouse, table_name, landing_area=landing_area)
    return warehouse.read(table_name)
