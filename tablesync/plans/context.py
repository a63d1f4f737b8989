"""Shared inputs of the jobs: snapshots, dictionary layouts and change sets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.dictionary import TableLayout, collect_layouts, dictionary_schema
from tablesync.operators.merge import ChangeSet
from tablesync.session import apply_settings, checkpoint_root, settle
from tablesync.sources.change_files import bind_fields, list_change_files, read_change_files, table_records
from tablesync.sources.tables import read_table

# The owner whose dictionary the landed change files follow.
DEFAULT_OWNER = "SRDW"


# Collected layouts per (application, data folder, owner, dictionary file times).
_LAYOUT_CACHE: dict[tuple, dict[str, TableLayout]] = {}


class SyncError(RuntimeError):
    """A table cannot be synced (no key, no dictionary entry, no warehouse copy, bad record)."""


class Replication:
    """The snapshots of one replication: source copies, warehouse copies, landing area, dictionary.

    Source and warehouse copies of table ``T`` are the snapshots ``t_src`` and
    ``t_tgt`` (lower case).  A warehouse table listed in the catalog as an empty
    base table but without a snapshot is an empty copy typed from the dictionary.

    Change records come from the ``change_record`` and ``landed_file`` snapshots,
    or from the change files in the folder ``landing_area``, if it is given.
    """

    def __init__(self, spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER, landing_area: str | None = None):
        # Plans that decode change records need the settings on any session.
        apply_settings(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.owner = owner
        self.landing_area = landing_area

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _has_snapshot(self, name: str) -> bool:
        from tablesync.sources import fs

        return fs.exists(self.spark, f"{self.data_dir.rstrip('/')}/{name}.parquet")

    def source(self, table_name: str) -> DataFrame:
        return self.table(f"{table_name.lower()}_src")

    @cached_property
    def layouts(self) -> dict[str, TableLayout]:
        """Layouts of the owner's tables, reused while the dictionary snapshots are unchanged."""
        from tablesync.sources import fs

        names = ("dict_columns", "dict_indexes", "dict_index_columns")
        stamp = tuple(fs.modified(self.spark, f"{self.data_dir.rstrip('/')}/{n}.parquet") for n in names)
        key = (self.spark.sparkContext.applicationId, self.data_dir, self.owner, stamp)
        if key not in _LAYOUT_CACHE:
            _LAYOUT_CACHE[key] = collect_layouts(*(self.table(n) for n in names), self.owner)
        return _LAYOUT_CACHE[key]

    def layout(self, table_name: str) -> TableLayout:
        """The change-file layout of a table; raises :class:`SyncError` when it cannot be synced."""
        layout = self.layouts.get(table_name)
        if layout is None:
            raise SyncError(f"{table_name}: no dictionary columns under owner {self.owner}")
        if not layout.keys:
            raise SyncError(f"{table_name}: no unique index defines a key")
        if layout.missing_columns:
            raise SyncError(f"{table_name}: key column {layout.missing_columns[0]} is not a table column (function-based index)")
        return layout

    @cached_property
    def _empty_catalog_tables(self) -> set[str]:
        rows = (
            self.table("table_inventory")
            .where((F.col("table_type") == "BASE TABLE") & (F.col("row_count") == 0))
            .select("table_name")
            .distinct()
            .collect()
        )
        return {r.table_name for r in rows}

    def warehouse_copy(self, table_name: str) -> DataFrame:
        """The warehouse copy of a table as of the snapshot; raises :class:`SyncError` if there is none."""
        name = f"{table_name.lower()}_tgt"
        if self._has_snapshot(name):
            return self.table(name)
        if table_name in self._empty_catalog_tables:
            schema = dictionary_schema(self.table("dict_columns"), self.owner, table_name)
            return self.spark.createDataFrame([], schema)
        raise SyncError(f"{table_name}: no warehouse copy")

    def has_warehouse_copy(self, table_name: str) -> bool:
        return self._has_snapshot(f"{table_name.lower()}_tgt") or table_name in self._empty_catalog_tables

    @cached_property
    def change_set_names(self) -> list[str]:
        """Landing directories in name order (one small row per change set)."""
        rows = self.table("landed_file").select("landing_dir").distinct().orderBy("landing_dir").collect()
        return [r.landing_dir for r in rows]

    def first_change_set(self) -> str:
        if not self.change_set_names:
            raise SyncError("the landing area holds no change sets")
        return self.change_set_names[0]

    @cached_property
    def _file_records(self) -> DataFrame:
        return settle(read_change_files(self.spark, self.landing_area))

    def records(self) -> DataFrame:
        return self.table("change_record") if self.landing_area is None else self._file_records

    def landed_files(self) -> DataFrame:
        return self.table("landed_file") if self.landing_area is None else list_change_files(self.spark, self.landing_area)

    def updates(self, table_name: str, schema: StructType, landing_dir: str | None = None, strict: bool = True) -> DataFrame:
        """Typed update rows of a table, one change set or (``landing_dir=None``) all, with ``landing_dir`` and ``record_no``."""
        parsed = table_records(self.records(), table_name, "update")
        if landing_dir is not None:
            parsed = parsed.where(F.col("landing_dir") == landing_dir)
        return bind_fields(parsed, self.layout(table_name), schema, strict=strict, extra=["landing_dir", "record_no"])

    def deletes(self, table_name: str, schema: StructType, landing_dir: str | None = None, strict: bool = True) -> DataFrame:
        """Typed delete keys of a table with ``landing_dir`` and ``record_no``."""
        parsed = table_records(self.records(), table_name, "delete")
        if landing_dir is not None:
            parsed = parsed.where(F.col("landing_dir") == landing_dir)
        return bind_fields(parsed, self.layout(table_name), schema, keys_only=True, strict=strict, extra=["landing_dir", "record_no"])

    def change_set(self, table_name: str, schema: StructType, landing_dir: str) -> ChangeSet:
        columns = [f.name for f in schema.fields]
        keys = self.layout(table_name).keys
        return ChangeSet(
            landing_dir,
            self.updates(table_name, schema, landing_dir).select(*columns),
            self.deletes(table_name, schema, landing_dir).select(*keys),
        )

    def change_sets(self, table_name: str, schema: StructType, landing_dirs: list[str]) -> tuple[DataFrame, DataFrame]:
        """Typed update rows and delete keys of several change sets, each with its ``landing_dir``.

        They are parsed once and checkpointed, as they are as large as the
        change volume, not the table.
        """
        wanted = F.col("landing_dir").isin(landing_dirs)
        updates, deletes = self.updates(table_name, schema), self.deletes(table_name, schema)
        return tuple(rows.where(wanted).drop("record_no").checkpoint(eager=True) for rows in (updates, deletes))
