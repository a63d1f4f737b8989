"""Apply change sets to a warehouse table as they land, each exactly once.

The landing area is read as a file stream of change records
(``landing_dir, file_name, record_no, raw``).  A micro-batch is only the signal
that something arrived: every complete change set that the table does not hold
yet is then read whole and applied, in name order.  So a set may be spread over
several source files and batches, and one that lands late is applied when it
arrives.  The sets of a batch are worked out together: the rows that none of them
touches, and every version of the others, are written once per batch.  The table is
then brought forward set by set, each with a log entry that shows it as of that set.
The log also says which sets are applied, so a batch replayed after a restart
applies nothing twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import merge
from tablesync.operators.dictionary import TableLayout
from tablesync.session import settle
from tablesync.sources import fs
from tablesync.sources.change_files import bind_fields, parse_change_records
from tablesync.sources.warehouse import Step, Warehouse

CHANGE_RECORD_SCHEMA = "landing_dir string, file_name string, record_no bigint, raw binary"
APPLIED_SETS = "applied_sets"


def complete_sets(records: DataFrame, listing: DataFrame | None) -> list[str]:
    """Names of the change sets whose listed, non-empty change files all have records (one small row per file)."""
    arrived = {tuple(r) for r in records.select("landing_dir", "file_name").distinct().collect()}
    missing: set[str] = set()
    if listing is not None:
        named = listing.where((F.col("size_bytes") > 0) & F.col("file_name").rlike("_(Update|Delete)[.]csv$"))
        missing = {r.landing_dir for r in named.select("landing_dir", "file_name").collect() if tuple(r) not in arrived}
    return sorted({landing_dir for landing_dir, _ in arrived} - missing)


def apply_pending(
    records: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    layout: TableLayout,
    listing: DataFrame | None = None,
    on_set_applied: Callable[[str], None] | None = None,
) -> list[str]:
    """Apply the complete change sets that the table does not hold yet; returns their names."""
    held = set(warehouse.meta(table_name).get(APPLIED_SETS, []))
    pending = [name for name in complete_sets(records, listing) if name not in held]
    if not pending:
        return []
    target = warehouse.read(table_name)
    schema, keys = target.schema, layout.keys
    parsed = parse_change_records(records).where(F.col("landing_dir").isin(pending))
    updates = settle(bind_fields(parsed.where(F.col("file_name") == f"{table_name}_Update.csv"), layout, schema, extra=["landing_dir"]))
    deletes = settle(bind_fields(parsed.where(F.col("file_name") == f"{table_name}_Delete.csv"), layout, schema, keys_only=True, extra=["landing_dir"]))
    untouched, versions, _ = merge.fold_versions(target, updates, deletes, keys, layout.non_keys, settle)
    written = warehouse.write_steps(table_name, untouched, versions)
    steps = [Step(name, {APPLIED_SETS: [name]}) for name in pending]
    warehouse.commit_steps(table_name, written, steps, None if on_set_applied is None else lambda step: on_set_applied(step.at))
    return pending


def stream_change_sets(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    table_name: str,
    layout: TableLayout,
    checkpoint: str,
    listing: str | None = None,
    on_set_applied: Callable[[str], None] | None = None,
) -> None:
    """Run the stream over everything landed so far (``availableNow``) and stop.

    ``source`` is a Parquet file or a folder of them, ``listing`` the table of
    landed files, if there is one.
    """
    reader = spark.readStream.schema(CHANGE_RECORD_SCHEMA)
    if fs.is_folder(spark, source):
        stream = reader.parquet(source)
    else:  # a file stream watches a folder
        folder, _, name = source.rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = None if listing is None else spark.read.parquet(listing)
        apply_pending(spark.read.schema(CHANGE_RECORD_SCHEMA).parquet(source), warehouse, table_name, layout, landed, on_set_applied)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
