"""Jobs comparing source copies with warehouse copies and reading the warehouse catalog.

The replicated (tracked) tables are ENROLLMENT and STUDENT; their source and
warehouse copies are the ``<table>_src`` and ``<table>_tgt`` snapshots, and the
catalog is ``table_inventory`` (one row per warehouse table or view).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import reconcile
from tablesync.operators.merge import key_not_null
from tablesync.session import new_work_dir
from tablesync.plans.context import Replication

TRACKED = ["ENROLLMENT", "STUDENT"]
# Tables named in the catalog filter by default: the replicated ones and the term calendar.
DEFAULT_TRACKED_NAMES = ["ENROLLMENT", "STUDENT", "TERM_CAL"]
ENROLLMENT_KEY = ["student_id", "term_code", "class_nbr", "src_sys_id"]
STUDENT_KEY = ["student_id"]
KEYS = {"ENROLLMENT": ENROLLMENT_KEY, "STUDENT": STUDENT_KEY}
WAREHOUSE_SCHEMA = "PUBLIC"


def _sources(rep: Replication) -> dict[str, DataFrame]:
    return {name: rep.table(f"{name.lower()}_src") for name in TRACKED}


def _targets(rep: Replication) -> dict[str, DataFrame]:
    return {name: rep.table(f"{name.lower()}_tgt") for name in TRACKED}


def live_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ENROLLMENT rows that count as live: not soft-deleted and from system CS."""
    return reconcile.live_rows(Replication(spark, data_dir).table("enrollment_src"))


def source_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and live row counts of each source table."""
    return reconcile.source_row_counts(_sources(Replication(spark, data_dir)))


def target_table_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every warehouse base table; tables whose data is present are counted exactly."""
    rep = Replication(spark, data_dir)
    present = {(WAREHOUSE_SCHEMA, name): df for name, df in _targets(rep).items()}
    return reconcile.target_table_inventory(rep.table("table_inventory"), present)


def count_difference_job(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Source minus warehouse row counts by table name (warehouse schema PUBLIC)."""
    rep = Replication(spark, data_dir)
    source = reconcile.source_row_counts(_sources(rep)).select("table_name", "row_count")
    target = target_table_inventory_job(spark, data_dir).where(F.col("table_schema") == WAREHOUSE_SCHEMA)
    return reconcile.count_difference(source, target, how)


def empty_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse base table whose catalog row count is zero."""
    return reconcile.empty_tables(Replication(spark, data_dir).table("table_inventory"))


def tracked_tables_job(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """The catalog restricted to the replicated tables."""
    return reconcile.tracked_tables(Replication(spark, data_dir).table("table_inventory"), names or DEFAULT_TRACKED_NAMES)


def tables_by_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse base tables ranked by catalog row count."""
    return reconcile.tables_by_size(Replication(spark, data_dir).table("table_inventory"))


def reconcile_report(spark: SparkSession, data_dir: str, live: bool) -> tuple[DataFrame, DataFrame]:
    """The two-part report: count differences of the tracked tables, and the empty-table list."""
    rep = Replication(spark, data_dir)
    differences = reconcile_counts(rep, live)
    empty = reconcile.empty_tables(rep.table("table_inventory")).select("table_schema", "table_name")
    return differences, empty


def reconcile_counts(rep: Replication, live: bool) -> DataFrame:
    return reconcile.reconcile_counts(_sources(rep), _targets(rep), reconcile.live_filter() if live else None)


def _delivered(spark: SparkSession, data_dir: str, live: bool) -> DataFrame:
    """Writes both parts of the report below one new folder, and returns the count differences."""
    differences, empty = reconcile_report(spark, data_dir, live)
    out = new_work_dir(spark, "reconcile")
    differences.write.parquet(f"{out}/differences")
    empty.write.parquet(f"{out}/empty_tables")
    return spark.read.parquet(f"{out}/differences")


def reconcile_live_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live source rows versus all warehouse rows, per tracked table."""
    return _delivered(spark, data_dir, live=True)


def reconcile_all_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All source rows versus all warehouse rows, per tracked table."""
    return _delivered(spark, data_dir, live=False)


def housekeeping_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per system of origin and soft-delete mark, for both copies of both tables."""
    rep = Replication(spark, data_dir)
    names = ["enrollment_src", "student_src", "enrollment_tgt", "student_tgt"]
    return reconcile.housekeeping_breakdown({n: rep.table(n) for n in names})


def reconcile_checksums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether source and warehouse hold exactly the same multiset of rows, per table."""
    rep = Replication(spark, data_dir)
    parts = [
        reconcile.same_rows(rep.table(f"{n.lower()}_src"), rep.table(f"{n.lower()}_tgt")).select(
            F.lit(n).alias("table_name"), "source_rows", "target_rows", "same_rows"
        )
        for n in TRACKED
    ]
    return parts[0].unionByName(parts[1])


def approx_reconcile_distinct_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per table and side, and the source-minus-target estimate."""
    rep = Replication(spark, data_dir)
    parts = []
    for name in TRACKED:
        estimates = {
            side: reconcile.approx_distinct_keys(rep.table(f"{name.lower()}_{suffix}"), KEYS[name])
            for side, suffix in (("source", "src"), ("target", "tgt"))
        }
        both = reconcile._side_by_side(
            estimates["source"].select(F.col("distinct_keys").alias("_s")),
            estimates["target"].select(F.col("distinct_keys").alias("_t")),
        )
        parts.append(
            both.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        F.struct(F.lit("source").alias("side"), F.col("_s").alias("distinct_keys")),
                        F.struct(F.lit("target").alias("side"), F.col("_t").alias("distinct_keys")),
                    )
                ).alias("r"),
                (F.col("_s") - F.col("_t")).alias("diff_estimate"),
            ).select("table_name", "r.side", "r.distinct_keys", "diff_estimate")
        )
    return parts[0].unionByName(parts[1])


def row_level_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENROLLMENT keys whose source and warehouse rows do not match one to one."""
    rep = Replication(spark, data_dir)
    return reconcile.row_level_diff(rep.table("enrollment_src"), rep.table("enrollment_tgt"), ENROLLMENT_KEY).drop("_in_source")


def column_level_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ENROLLMENT column, how many keyed row pairs differ, and how many by NULL changes."""
    rep = Replication(spark, data_dir)
    return reconcile.column_level_diff(rep.table("enrollment_src"), rep.table("enrollment_tgt"), ENROLLMENT_KEY)


# The share of keys that the sampled comparison examines.
SAMPLED_SHARE = 0.5


def sampled_mismatch_rate_job(spark: SparkSession, data_dir: str, share: float = SAMPLED_SHARE) -> DataFrame:
    """Share of source ENROLLMENT keys whose warehouse copy is missing, repeated or different, from a sample of keys."""
    rep = Replication(spark, data_dir)
    return reconcile.sampled_mismatch_rate(rep.table("enrollment_src"), rep.table("enrollment_tgt"), ENROLLMENT_KEY, share)


def largest_key_groups_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k class sections holding the most source enrollment rows, with their share of all rows."""
    source = Replication(spark, data_dir).table("enrollment_src")
    total = source.count()
    top = (
        source.groupBy("class_nbr")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("class_nbr").asc())
        .limit(k)
    )
    from pyspark.sql import Window

    order = Window.orderBy(F.col("row_count").desc(), F.col("class_nbr").asc())
    return top.select(
        "class_nbr",
        "row_count",
        F.row_number().over(order).cast("int").alias("rank"),
        (F.col("row_count") / F.lit(max(total, 1))).cast("double").alias("share"),
    )


def duplicate_target_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse ENROLLMENT keys held by more than one row, with how many distinct rows they hold."""
    target = Replication(spark, data_dir).table("enrollment_tgt")
    per_row = target.where(key_not_null(ENROLLMENT_KEY)).groupBy(*target.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*ENROLLMENT_KEY)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


def null_key_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse ENROLLMENT rows with a NULL key part, which merges never match or delete."""
    target = Replication(spark, data_dir).table("enrollment_tgt")
    return target.where(~key_not_null(ENROLLMENT_KEY))


# A table is stale when its last sync is older than this many days.
STALE_AFTER_DAYS = 7
DEFAULT_AS_OF = datetime(2027, 1, 1)
STAMP_PATTERN = r"^Updated at (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.\z"


def freshness_report_job(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last sync time of each warehouse base table from its comment stamp, and whether it is stale."""
    inventory = reconcile.base_tables(Replication(spark, data_dir).table("table_inventory"))
    stamp = F.regexp_extract(F.coalesce(F.col("comment"), F.lit("")), STAMP_PATTERN, 1)
    last_sync = F.when(stamp != "", stamp.try_cast("timestamp_ntz"))
    limit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") - F.expr(f"INTERVAL {STALE_AFTER_DAYS} DAYS")
    return inventory.select("table_schema", "table_name", last_sync.alias("last_sync")).withColumn(
        "stale", F.col("last_sync").isNull() | (F.col("last_sync") < limit)
    )


def discover_candidate_keys_job(spark: SparkSession, data_dir: str, max_size: int = 4) -> DataFrame:
    """Minimal column sets (one to four columns) that identify rows of each source table."""
    from tablesync.operators.profiling import candidate_keys

    rep = Replication(spark, data_dir)
    rows = []
    for table in ("enrollment_src", "student_src"):
        for key in candidate_keys(rep.table(table), max_size):
            rows.append((table, key, len(key)))
    return spark.createDataFrame(rows, "table_name string, columns array<string>, size int")
