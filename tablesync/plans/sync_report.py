"""A sync followed by a comparison of the synced tables with their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import reconcile
from tablesync.operators.merge import key_not_null
from tablesync.plans.context import Replication
from tablesync.plans.reconciliation import KEYS, TRACKED, WAREHOUSE_SCHEMA
from tablesync.plans.sync import sync_landing_dir
from tablesync.session import new_work_dir
from tablesync.sources.warehouse import Warehouse

STATUSES = ["missing", "extra", "repeated", "changed"]


def sync_and_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the landing area, then report per replicated table what still differs from its source.

    ``stopped_at`` is the change set that failed, if one did.  The keys that
    differ are written to ``differing_keys/<table>`` and the warehouse tables
    that are still empty to ``empty_tables``, beside the warehouse.
    """
    rep = Replication(spark, data_dir)
    out = new_work_dir(spark, "sync-reconcile")
    warehouse = Warehouse(spark, f"{out}/warehouse")
    runs = {run.table_name: run for run in sync_landing_dir(spark, data_dir, warehouse)}

    parts = []
    for name in TRACKED:
        source, keys = rep.source(name), KEYS[name]
        copy = warehouse.read(name) if warehouse.exists(name) else rep.warehouse_copy(name)
        path = f"{out}/differing_keys/{name}"
        reconcile.row_level_diff(source, copy, keys).select(F.lit(name).alias("table_name"), *keys, "status").write.parquet(path)
        by_status = spark.read.parquet(path).agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]).first()
        rows = copy.agg(F.count(F.lit(1)).alias("n"), F.count_if(~key_not_null(keys)).alias("null_keys")).first()
        n_source = source.count()
        stopped = next((r["landing_dir"] for r in (runs[name].report if name in runs else []) if r["status"] == "failed"), None)
        parts.append((name, stopped, n_source, rows.n, n_source - rows.n, *by_status, rows.null_keys))

    filled = [name for name in runs if warehouse.exists(name) and not warehouse.read(name).isEmpty()]
    synced = (F.col("table_schema") == WAREHOUSE_SCHEMA) & F.col("table_name").isin(filled)
    reconcile.empty_tables(rep.table("table_inventory")).where(~synced).select("table_schema", "table_name").write.parquet(f"{out}/empty_tables")
    counts = ", ".join(f"{c} bigint" for c in ["source_rows", "target_rows", "difference", *STATUSES, "null_key_rows"])
    return spark.createDataFrame(parts, f"table_name string, stopped_at string, {counts}")
