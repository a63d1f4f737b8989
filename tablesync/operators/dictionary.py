"""Keys, column layouts, types and DDL derived from the source dictionary.

The dictionary comes as three DataFrames shaped like the source database's
catalog views: ``dict_columns`` (owner, table_name, column_name, data_type,
column_id, data_length, data_precision, data_scale, nullable), ``dict_indexes``
(owner, index_name, table_owner, table_name, uniqueness, index_type) and
``dict_index_columns`` (index_owner, index_name, table_owner, table_name,
column_name, column_position).  Dictionary names are upper case.

A table's merge key is the union of the columns of *all* its unique indexes,
ordered by index name and then column position, first occurrence kept; two
unique indexes therefore give one wider key.  Change files carry the key
columns first and the other columns after them in ``column_id`` order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructField, StructType, _parse_datatype_string

from tablesync.functions.types import passthrough_type, spark_type


def unique_key_columns(dict_indexes: DataFrame, dict_index_columns: DataFrame) -> DataFrame:
    """One row per owner, table and key column: ``owner, table_name, column_name, position, index_name``.

    ``index_name`` is the unique index the column first came from.
    """
    idx = dict_indexes.where(F.col("uniqueness") == "UNIQUE").select(
        F.col("owner").alias("_idx_owner"), F.col("index_name").alias("_idx_name")
    )
    cols = dict_index_columns.join(
        idx,
        (F.col("index_owner") == F.col("_idx_owner")) & (F.col("index_name") == F.col("_idx_name")),
    )
    first = cols.groupBy(F.col("table_owner").alias("owner"), "table_name", "column_name").agg(
        F.min(F.struct("index_name", "column_position")).alias("_first")
    )
    order = Window.partitionBy("owner", "table_name").orderBy("_first")
    return first.select(
        "owner",
        "table_name",
        "column_name",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("_first.index_name").alias("index_name"),
    )


def non_key_columns(dict_columns: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Columns outside the key, numbered 1, 2, ... by ``column_id``: ``owner, table_name, column_name, position``."""
    rest = dict_columns.join(
        key_columns.select("owner", "table_name", "column_name"),
        ["owner", "table_name", "column_name"],
        "left_anti",
    )
    order = Window.partitionBy("owner", "table_name").orderBy("column_id", "column_name")
    return rest.select(
        "owner", "table_name", "column_name", F.row_number().over(order).cast("int").alias("position")
    )


def change_layout(dict_columns: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Change-file field layout per owner and table: ``owner, table_name, position, column_name, is_key``.

    Positions 1..k are the key columns in key order, then the other columns by
    ``column_id``.  Only tables present in ``dict_columns`` are laid out; a key
    column missing from it (a function-based index column) keeps its place.
    """
    tables = dict_columns.select("owner", "table_name").distinct()
    keys = key_columns.join(tables, ["owner", "table_name"], "left_semi")
    key_count = keys.groupBy("owner", "table_name").agg(F.count(F.lit(1)).alias("_k"))
    rest = non_key_columns(dict_columns, key_columns).join(key_count, ["owner", "table_name"], "left")
    return keys.select(
        "owner", "table_name", "position", "column_name", F.lit(True).alias("is_key")
    ).unionByName(
        rest.select(
            "owner",
            "table_name",
            (F.col("position") + F.coalesce(F.col("_k"), F.lit(0))).cast("int").alias("position"),
            "column_name",
            F.lit(False).alias("is_key"),
        )
    )


def tables_without_key(dict_columns: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Tables with no unique-index key: ``owner, table_name, n_columns``."""
    return (
        dict_columns.join(key_columns.select("owner", "table_name").distinct(), ["owner", "table_name"], "left_anti")
        .groupBy("owner", "table_name")
        .agg(F.count(F.lit(1)).alias("n_columns"))
    )


def function_index_key_columns(dict_columns: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Key columns that are not real table columns (such as ``SYS_NC00042$``)."""
    return key_columns.join(
        dict_columns.select("owner", "table_name", "column_name"),
        ["owner", "table_name", "column_name"],
        "left_anti",
    ).select("owner", "table_name", "index_name", "column_name")


def owner_key_conflicts(key_columns: DataFrame, owner: str, tables: DataFrame) -> DataFrame:
    """Columns an owner-blind key lookup would add to ``owner``'s keys.

    ``tables`` names the owner's tables (``table_name``), with or without a key.
    The owner-blind lookup takes unique-index columns of every owner's table
    with the same name.  ``other_owner`` is the smallest owner contributing.
    """
    own = key_columns.where(F.col("owner") == owner)
    blind = key_columns.join(tables.select("table_name").distinct(), "table_name", "left_semi")
    extra = blind.join(own.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")
    return extra.groupBy("table_name", "column_name").agg(F.min("owner").alias("other_owner"))


def map_column_types(dict_columns: DataFrame) -> DataFrame:
    """``owner, table_name, column_name, data_type, target_type`` under the pass-through rule."""
    return dict_columns.select(
        "owner", "table_name", "column_name", "data_type", passthrough_type(F.col("data_type")).alias("target_type")
    )


def spark_table_schema(dict_columns: DataFrame) -> DataFrame:
    """``owner, table_name, column_name, column_id, spark_type`` (NULL when unsupported)."""
    return dict_columns.select(
        "owner",
        "table_name",
        "column_name",
        "column_id",
        spark_type(F.col("data_type"), F.col("data_precision"), F.col("data_scale")).alias("spark_type"),
    )


def table_ddl(dict_columns: DataFrame, owner: str) -> DataFrame:
    """One ``Create or replace TABLE T (A TYPE,B TYPE)`` statement per table of ``owner``."""
    typed = map_column_types(dict_columns.where(F.col("owner") == owner)).join(
        dict_columns.select("owner", "table_name", "column_name", "column_id"),
        ["owner", "table_name", "column_name"],
    )
    return typed.groupBy("table_name").agg(
        F.concat(
            F.lit("Create or replace TABLE "),
            F.col("table_name"),
            F.lit(" ("),
            F.array_join(
                F.transform(
                    F.array_sort(
                        F.collect_list(
                            F.struct("column_id", F.concat_ws(" ", "column_name", "target_type").alias("text"))
                        )
                    ),
                    lambda c: c["text"],
                ),
                ",",
            ),
            F.lit(")"),
        ).alias("ddl")
    )


@dataclass(frozen=True)
class TableLayout:
    """Driver-side description of one table's change-file layout (one entry per column)."""

    table_name: str
    owner: str
    keys: list[str]
    non_keys: list[str]
    missing_columns: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return self.keys + self.non_keys


def collect_layouts(dict_columns: DataFrame, dict_indexes: DataFrame, dict_index_columns: DataFrame, owner: str) -> dict[str, TableLayout]:
    """Layouts of all tables of ``owner``, keyed by upper-case table name.

    Collects one small row per dictionary column; table rows are never touched.
    Column names are lower-cased as in the warehouse copies.
    """
    keys = unique_key_columns(dict_indexes, dict_index_columns).where(F.col("owner") == owner)
    cols = dict_columns.where(F.col("owner") == owner)
    layout = change_layout(cols, keys).join(
        cols.select("owner", "table_name", "column_name", F.lit(True).alias("_present")),
        ["owner", "table_name", "column_name"],
        "left",
    )
    found: dict[str, dict[str, list]] = {}
    for row in layout.orderBy("table_name", "position").collect():
        entry = found.setdefault(row.table_name, {"keys": [], "non_keys": [], "missing": []})
        entry["keys" if row.is_key else "non_keys"].append(row.column_name.lower())
        if not row._present:
            entry["missing"].append(row.column_name)
    return {
        name: TableLayout(name, owner, e["keys"], e["non_keys"], e["missing"]) for name, e in found.items()
    }


def dictionary_schema(dict_columns: DataFrame, owner: str, table_name: str) -> StructType:
    """Spark schema of a source table from its dictionary entry, columns in ``column_id`` order."""
    rows = (
        spark_table_schema(dict_columns.where((F.col("owner") == owner) & (F.col("table_name") == table_name)))
        .orderBy("column_id")
        .collect()
    )
    if not rows:
        raise KeyError(f"no dictionary columns for {owner}.{table_name}")
    unsupported = [r.column_name for r in rows if r.spark_type is None]
    if unsupported:
        raise TypeError(f"{owner}.{table_name}: unsupported column types for {unsupported}")
    fields: list[StructField] = []
    for r in rows:
        fields.append(StructField(r.column_name.lower(), _schema_type(r.spark_type), True))
    return StructType(fields)


def dictionary_schemas(dict_columns: DataFrame, owner: str, table_names: list[str]) -> dict[str, StructType]:
    """Schemas of several tables from one read of the dictionary, without the columns that Spark has no type for."""
    wanted = dict_columns.where((F.col("owner") == owner) & F.col("table_name").isin(table_names))
    schemas = {name: StructType([]) for name in table_names}
    for r in spark_table_schema(wanted).where("spark_type IS NOT NULL").orderBy("table_name", "column_id").collect():
        schemas[r.table_name] = schemas[r.table_name].add(r.column_name.lower(), _schema_type(r.spark_type), True)
    return schemas


def _schema_type(name: str) -> DataType:
    """Parse a type name, widening NUMBER(p,s) where Spark's decimals need more digits.

    With s > p (values below one) it becomes decimal(s,s), with s < 0 (values
    rounded left of the point) decimal(p-s,0); what exceeds 38 digits is a double.
    """
    match = re.fullmatch(r"decimal\((\d+),(-?\d+)\)", name)
    if match:
        precision, scale = int(match.group(1)), int(match.group(2))
        digits = max(precision, scale) if scale >= 0 else precision - scale
        return DecimalType(digits, max(scale, 0)) if digits <= 38 else DoubleType()
    return _parse_datatype_string(name)
