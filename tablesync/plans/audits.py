"""Audits of the landing area and of the landed change records.

They read the same records the syncs apply, parsed and typed the same way,
and report what a sync would stumble over or silently absorb: repeated keys,
late versions, deletes of unknown keys, bad values, unusual volumes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.casts import cast_fails
from tablesync.functions.fields import field_at
from tablesync.operators.dictionary import TableLayout, dictionary_schemas
from tablesync.operators.merge import key_not_null, rows_named_by
from tablesync.plans.context import Replication
from tablesync.session import settle
from tablesync.sources.change_files import file_kind, file_table, parse_change_records

TABLE = "ENROLLMENT"


def discover_change_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change-set directory and table: the update and delete file (NULL when absent or empty)."""
    return discover_change_sets(Replication(spark, data_dir).table("landed_file"))


def discover_change_sets(landed: DataFrame) -> DataFrame:
    kind = file_kind(F.col("file_name"))
    usable = F.col("size_bytes") > 0
    return (
        landed.where(kind.isNotNull())
        .groupBy("landing_dir", file_table(F.col("file_name")).alias("table_name"))
        .agg(
            F.max(F.when((kind == "update") & usable, F.col("file_name"))).alias("update_file"),
            F.max(F.when((kind == "delete") & usable, F.col("file_name"))).alias("delete_file"),
        )
    )


def landing_dir_audit_job(spark: SparkSession, data_dir: str, owner: str = "SRDW") -> DataFrame:
    """Every landed file with its role, table, emptiness, known-ness and whether it arrived late."""
    rep = Replication(spark, data_dir)
    landed = rep.table("landed_file")
    dictionary = rep.table("dict_columns").where(F.col("owner") == owner).select("table_name").distinct().withColumn("_dict", F.lit(True))
    warehouse = (
        rep.table("table_inventory").where(F.col("table_type") == "BASE TABLE").select("table_name").distinct().withColumn("_wh", F.lit(True))
    )
    # Earliest arrival among directories with greater names: one row per change set.
    per_dir = landed.groupBy("landing_dir").agg(F.min("landed_at").alias("_first"))
    later = Window.orderBy(F.col("landing_dir").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_dir = per_dir.select("landing_dir", F.min("_first").over(later).alias("_later_first"))
    files = landed.select(
        "landing_dir",
        "file_name",
        F.coalesce(file_kind(F.col("file_name")), F.lit("ignored")).alias("role"),
        file_table(F.col("file_name")).alias("table_name"),
        (F.col("size_bytes") == 0).alias("empty"),
        "landed_at",
    )
    return (
        files.join(dictionary, "table_name", "left")
        .join(warehouse, "table_name", "left")
        .join(per_dir, "landing_dir", "left")
        .select(
            "landing_dir",
            "file_name",
            "role",
            "table_name",
            "empty",
            F.coalesce(F.col("_dict"), F.lit(False)).alias("in_dictionary"),
            F.coalesce(F.col("_wh"), F.lit(False)).alias("in_warehouse"),
            F.coalesce(F.col("_later_first") < F.col("landed_at"), F.lit(False)).alias("late"),
        )
    )


def _enrollment(spark: SparkSession, data_dir: str):
    rep = Replication(spark, data_dir)
    target = rep.warehouse_copy(TABLE)
    return rep, target, rep.layout(TABLE)


def duplicate_update_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sent more than once within one change set's update file."""
    rep, target, layout = _enrollment(spark, data_dir)
    updates = rep.updates(TABLE, target.schema).drop("record_no").where(key_not_null(layout.keys))
    per_row = updates.groupBy(*updates.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("landing_dir", *layout.keys)
        .agg(F.sum("_n").cast("bigint").alias("n_records"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .where(F.col("n_records") >= 2)
    )


def unknown_delete_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete records whose key matches no warehouse row and no update of the same or an earlier set."""
    rep, target, layout = _enrollment(spark, data_dir)
    keys = layout.keys
    deletes = settle(rep.deletes(TABLE, target.schema))
    first_update = (
        rep.updates(TABLE, target.schema).where(key_not_null(keys)).groupBy(*keys).agg(F.min("landing_dir").alias("_first_upd"))
    )
    in_target = rows_named_by(target.select(*keys), deletes, keys).distinct().withColumn("_in_tgt", F.lit(True))
    matched = F.col("_in_tgt").isNotNull() | (F.col("_first_upd") <= F.col("landing_dir"))
    return (
        deletes.join(first_update, keys, "left")
        .join(in_target, keys, "left")
        .where(~F.coalesce(matched, F.lit(False)))
        .select("landing_dir", "record_no", *keys)
    )


def late_change_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update records older than a version of the same row already seen (warehouse or an earlier set)."""
    rep, target, layout = _enrollment(spark, data_dir)
    keys = layout.keys
    updates = settle(rep.updates(TABLE, target.schema).where(key_not_null(keys) & F.col("last_upd").isNotNull()))
    per_set = updates.groupBy(*keys, "landing_dir").agg(F.max("last_upd").alias("_set_max"))
    earlier = Window.partitionBy(*keys).orderBy("landing_dir").rowsBetween(Window.unboundedPreceding, -1)
    per_set = per_set.select(*keys, "landing_dir", F.max("_set_max").over(earlier).alias("_prior_sets"))
    in_target = rows_named_by(target, updates, keys).groupBy(*keys).agg(F.max("last_upd").alias("_prior_tgt"))
    prior = F.greatest(F.col("_prior_sets"), F.col("_prior_tgt"))
    return (
        updates.join(per_set, [*keys, "landing_dir"])
        .join(in_target, keys, "left")
        .select("landing_dir", "record_no", *keys, "last_upd", prior.alias("prior_last_upd"))
        .where(F.col("last_upd") < F.col("prior_last_upd"))
    )


def net_change_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All change sets collapsed into one net action per key: the last set naming it decides."""
    rep, target, layout = _enrollment(spark, data_dir)
    keys, non_keys = layout.keys, layout.non_keys
    nn = key_not_null(keys)
    winner = F.struct(*non_keys)
    updates = rep.updates(TABLE, target.schema).where(nn).groupBy(*keys, "landing_dir").agg(F.max(winner).alias("_w"))
    deletes = rep.deletes(TABLE, target.schema).where(nn).select(*keys, "landing_dir").distinct()
    events = updates.select(*keys, "landing_dir", F.lit(False).alias("_del"), "_w").unionByName(
        deletes.select(*keys, "landing_dir", F.lit(True).alias("_del"), F.lit(None).cast(updates.schema["_w"].dataType).alias("_w"))
    )
    # Latest set first; within a set the delete (true) beats the update (false).
    last = events.groupBy(*keys).agg(F.max(F.struct("landing_dir", "_del", "_w")).alias("_last"))
    columns = [f.name for f in target.schema.fields]
    return last.select(
        *[
            F.col(c) if c in keys else F.when(~F.col("_last._del"), F.col(f"_last._w.{c}")).alias(c)
            for c in columns
        ],
        F.when(F.col("_last._del"), F.lit("delete")).otherwise(F.lit("upsert")).alias("action"),
        F.col("_last.landing_dir").alias("landing_dir"),
    )


def _layout_tables(rep: Replication) -> dict[str, tuple[TableLayout, StructType]]:
    """Tables with landed change files, dictionary columns and a key, with the types of their columns.

    Columns of types without a Spark counterpart are left out of the schema, so
    their fields are not checked.
    """
    names = rep.table("landed_file").select(file_table(F.col("file_name")).alias("t")).distinct().collect()
    landed = [r.t for r in names if r.t in rep.layouts and rep.layouts[r.t].keys]
    schemas = dictionary_schemas(rep.table("dict_columns"), rep.owner, landed)
    return {name: (rep.layouts[name], schemas[name]) for name in sorted(landed)}


def _placed_checks(parsed: DataFrame, layout: TableLayout, schema: StructType, keys_only: bool):
    """Per layout column: (name, field expression, cast-failure expression)."""
    types = {f.name: f.dataType for f in schema.fields}
    names = layout.keys if keys_only else layout.columns
    checks = []
    for i, name in enumerate(names):
        field = field_at(F.col("fields"), i + 1)
        fails = cast_fails(field, types[name]) if name in types else F.lit(False)
        checks.append((name, field, fails))
    return checks


def quarantine_change_records(rep: Replication) -> tuple[DataFrame, DataFrame]:
    """Split change records into (good, bad).  Bad rows carry ``reason`` and ``column_name``.

    'short': fewer fields than key columns; 'cast': a field that does not cast
    to its column's dictionary type (``column_name`` is the first such column).
    """
    parsed = parse_change_records(rep.records())
    nothing = F.lit(None).cast("string")
    known, short, first_bad = F.lit(False), F.lit(False), nothing
    for name, (layout, schema) in _layout_tables(rep).items():
        for kind in ("update", "delete"):
            here = (file_table(F.col("file_name")) == name) & (file_kind(F.col("file_name")) == kind)
            bad_column = nothing
            for column, _, fails in reversed(_placed_checks(parsed, layout, schema, keys_only=(kind == "delete"))):
                bad_column = F.when(fails, F.lit(column)).otherwise(bad_column)
            known = known | here
            short = F.when(here, F.size("fields") < len(layout.keys)).otherwise(short)
            first_bad = F.when(here, bad_column).otherwise(first_bad)
    flagged = (
        parsed.where(known)
        .select("landing_dir", "file_name", "record_no", "fields", short.alias("short"), first_bad.alias("bad_column"))
        .select(
            "landing_dir",
            "file_name",
            "record_no",
            "fields",
            F.when(F.col("short"), F.lit("short")).when(F.col("bad_column").isNotNull(), F.lit("cast")).alias("reason"),
            F.when(~F.col("short"), F.col("bad_column")).alias("column_name"),
        )
    )
    return flagged.where("reason IS NULL").drop("reason", "column_name"), flagged.where("reason IS NOT NULL").drop("fields")


def quarantine_bad_change_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that cannot be bound to their table, with the reason.

    The quarantined records are written below the work area (one folder per
    run) and the remaining records are written next to them for the next step.
    """
    from tablesync.session import new_work_dir

    rep = Replication(spark, data_dir)
    good, bad = quarantine_change_records(rep)
    out = new_work_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantined")
    good.write.mode("errorifexists").parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantined")


def type_cast_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and layout column, how many landed update values fail to cast to the column's type."""
    rep = Replication(spark, data_dir)
    parsed = parse_change_records(rep.records()).withColumn("_table", file_table(F.col("file_name")))
    present = {r._table for r in parsed.where(file_kind(F.col("file_name")) == "update").select("_table").distinct().collect()}
    parts = []
    for name, (layout, schema) in sorted(_layout_tables(rep).items()):
        if name not in present:
            continue
        recs = parsed.where((F.col("_table") == name) & (file_kind(F.col("file_name")) == "update"))
        checks = _placed_checks(recs, layout, schema, keys_only=False)
        totals = recs.agg(
            *[F.count(field).alias(f"_v{i}") for i, (_, field, _) in enumerate(checks)],
            *[F.count(F.when(fails, 1)).alias(f"_f{i}") for i, (_, _, fails) in enumerate(checks)],
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(f"_v{i}").cast("bigint").alias("n_values"),
                    F.col(f"_f{i}").cast("bigint").alias("n_failed"),
                )
                for i, (col, _, _) in enumerate(checks)
            ]
        )
        parts.append(totals.select(F.explode(rows).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


LAG_TABLES = ["ENROLLMENT", "STUDENT"]
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def change_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) of seconds from source update to landing, per table."""
    rep = Replication(spark, data_dir)
    landed = rep.table("landed_file").select("landing_dir", "file_name", "landed_at")
    parts = []
    for name in LAG_TABLES:
        target = rep.warehouse_copy(name)
        updates = rep.updates(name, target.schema, strict=False).select(
            "landing_dir", "record_no", "last_upd", F.lit(f"{name}_Update.csv").alias("file_name")
        )
        lag = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("last_upd").cast("timestamp"))
        parts.append(
            updates.where(F.col("last_upd").isNotNull())
            .join(landed, ["landing_dir", "file_name"])
            .select(F.lit(name).alias("table_name"), (lag / 1_000_000.0).alias("lag"))
        )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name")
        .agg(q.alias("_q"))
        .select("table_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# A change set is abnormal when its robust z-score (median and median absolute
# deviation of the table's volumes) exceeds this bound.
ANOMALY_Z = 3.5


def detect_count_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record volume per table, kind and change set, scored against the table's usual volume.

    Normal volume is learnt per table and file kind as the median record count
    over change sets, with the median absolute deviation as spread.  A set is
    flagged when its robust z-score ``0.6745 * (n - median) / mad`` exceeds
    3.5 in size, or, when the spread is zero, when the count is off the median by half.
    """
    rep = Replication(spark, data_dir)
    landed = rep.table("landed_file").where(file_kind(F.col("file_name")).isNotNull())
    counts = rep.records().groupBy("landing_dir", "file_name").agg(F.count(F.lit(1)).alias("n_records"))
    volume = landed.join(counts, ["landing_dir", "file_name"], "left").select(
        "landing_dir",
        file_table(F.col("file_name")).alias("table_name"),
        file_kind(F.col("file_name")).alias("kind"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.col("size_bytes"),
    )
    group = ["table_name", "kind"]
    median = volume.groupBy(*group).agg(F.percentile_approx("n_records", 0.5, QUANTILE_ACCURACY).alias("median"))
    with_median = volume.join(median, group)
    mad = with_median.groupBy(*group).agg(
        F.percentile_approx(F.abs(F.col("n_records") - F.col("median")), 0.5, QUANTILE_ACCURACY).alias("mad")
    )
    scored = with_median.join(mad, group).withColumn(
        "robust_z",
        F.when(F.col("mad") > 0, 0.6745 * (F.col("n_records") - F.col("median")) / F.col("mad")),
    )
    return scored.select(
        "table_name",
        "kind",
        "landing_dir",
        "n_records",
        "size_bytes",
        F.col("median").cast("double").alias("median_records"),
        F.col("mad").cast("double").alias("mad_records"),
        F.col("robust_z").cast("double"),
        F.when(F.col("mad") > 0, F.abs(F.col("robust_z")) > ANOMALY_Z)
        .otherwise(F.abs(F.col("n_records") - F.col("median")) > 0.5 * F.col("median"))
        .alias("anomalous"),
    )
