"""Landed change files: decoding, splitting and binding records to table columns.

A landing area holds change-set directories.  Each may hold, per table,
``<TABLE>_Update.csv`` (full rows) and ``<TABLE>_Delete.csv`` (keys).  Their
records are tab-separated in the ISO-2022-CN charset and follow the table's
key-first layout (see :mod:`tablesync.operators.dictionary`).

The records arrive as a DataFrame ``landing_dir, file_name, record_no, raw``
(one row per record, bytes without the line end).  :func:`read_change_files`
builds that frame from files on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.casts import cast_fails, lenient_cast, strict_cast
from tablesync.functions.fields import change_file_field, change_file_fields, decode_records, encode_text, field_at
from tablesync.operators.dictionary import TableLayout
from tablesync.sources.record_lines import join_lines, read_lines, whole_file

UPDATE_SUFFIX = "_Update.csv"
DELETE_SUFFIX = "_Delete.csv"


def file_kind(file_name: Column) -> Column:
    """'update', 'delete' or NULL, by exact file-name suffix."""
    return F.when(file_name.endswith(UPDATE_SUFFIX), F.lit("update")).when(
        file_name.endswith(DELETE_SUFFIX), F.lit("delete")
    )


def file_table(file_name: Column) -> Column:
    """Table named by a change file (name minus its 11-character suffix); NULL for other files."""
    return F.when(
        file_kind(file_name).isNotNull(), F.substr(file_name, F.lit(1), F.length(file_name) - len(UPDATE_SUFFIX))
    )


def decode_change_records(records: DataFrame) -> DataFrame:
    """``landing_dir, file_name, record_no, text``: records decoded to Unicode."""
    return records.select("landing_dir", "file_name", "record_no", decode_records(F.col("raw")).alias("text"))


def parse_change_records(records: DataFrame) -> DataFrame:
    """Records of change files only, split into fields: ``landing_dir, file_name, record_no, fields``."""
    return parse_change_text(decode_change_records(records.where(file_kind(F.col("file_name")).isNotNull())))


def parse_change_text(texts: DataFrame) -> DataFrame:
    """Decoded records (``landing_dir, file_name, record_no, text``) split into fields.

    The split is produced by a generator so that filters on single fields
    (such as the non-NULL key checks joins infer) are not pushed below it,
    which would repeat the decode and split once per filtered field.
    """
    return texts.select(
        "landing_dir", "file_name", "record_no", F.explode(F.array(change_file_fields(F.col("text")))).alias("fields")
    )


def table_records(records: DataFrame, table_name: str, kind: str) -> DataFrame:
    """Parsed records of one table's update or delete files, all change sets."""
    suffix = UPDATE_SUFFIX if kind == "update" else DELETE_SUFFIX
    return parse_change_records(records.where(F.col("file_name") == table_name + suffix))


def bind_fields(parsed: DataFrame, layout: TableLayout, schema: StructType, keys_only: bool = False, strict: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Typed, named columns from positional fields.

    Field ``i`` is layout column ``i``; fields past the last column are ignored
    and missing ones are NULL.  The output has ``extra`` columns first, then the
    columns of ``schema`` (the warehouse copy's order), or only the key columns
    when ``keys_only``.  ``strict`` casts fail the query on a bad value;
    otherwise bad values become NULL.
    """
    position = {name: i + 1 for i, name in enumerate(layout.columns)}
    wanted = layout.keys if keys_only else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    cast = strict_cast if strict else lenient_cast
    cols = []
    for name in wanted:
        if name not in types:
            raise KeyError(f"{layout.table_name}: column {name} is not in the warehouse copy")
        if name in position:
            value = cast(field_at(F.col("fields"), position[name]), types[name])
        else:
            value = F.lit(None).cast(types[name])
        cols.append(value.alias(name))
    return parsed.select(*(extra or []), *cols)


def cast_failures(parsed: DataFrame, layout: TableLayout, schema: StructType, keys_only: bool = False) -> DataFrame:
    """Per record: ``bad_column``, the first layout column whose field fails to cast (lower case), else NULL."""
    types = {f.name: f.dataType for f in schema.fields}
    names = layout.keys if keys_only else layout.columns
    first_bad = F.lit(None).cast("string")
    for i in reversed(range(len(names))):
        name = names[i]
        if name not in types:
            continue
        first_bad = F.when(cast_fails(field_at(F.col("fields"), i + 1), types[name]), F.lit(name)).otherwise(first_bad)
    return parsed.withColumn("bad_column", first_bad)


def _without_shifts(line: Column) -> Column:
    """A line of the feed's charset with every run of shifted characters, whose bytes may look like quotes, as one ``x``."""
    return F.regexp_replace(F.regexp_replace(line, r"\x1b\$[)*+][A-Z]", ""), r"\x0e[^\x0f]*+\x0f?", "x")


def _names(file: Column) -> tuple[Column, Column]:
    """Landing directory and name of a change file, by its path; folders may be named ``column=value``."""
    parts = F.split(file, "/")
    return tuple(F.regexp_replace(F.element_at(parts, i), "^(landing_dir|file_name)=", "") for i in (-2, -1))


def list_change_files(spark: SparkSession, path: str) -> DataFrame:
    """``landing_dir, file_name, size_bytes`` of the change files in a landing area, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    landing_dir, file_name = _names(whole_file(F.col("path")))
    listed = files.groupBy(landing_dir.alias("landing_dir"), file_name.alias("file_name")).agg(F.sum("length").alias("size_bytes"))
    return listed.where(file_kind(F.col("file_name")).isNotNull())


def read_change_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records of change files on disk as ``landing_dir, file_name, record_no, raw``.

    ``path`` is a landing area: change-set directories holding change files, each
    a plain file or a folder of parts.  A record ends at a line end outside
    quotes; an empty line is a record too.  The charset uses seven bits, so lines
    can be split before they are decoded, and large files are read in parallel.
    """
    lines = read_lines(spark, path, f"*{{{UPDATE_SUFFIX},{DELETE_SUFFIX}}}")
    landing_dir, file_name = _names(F.col("file"))
    records = join_lines(lines, "\t", _without_shifts).select(
        landing_dir.alias("landing_dir"), file_name.alias("file_name"), "record_no", F.col("record").cast("binary").alias("raw")
    )
    return records.where(file_kind(F.col("file_name")).isNotNull())


def encode_record(columns: list[str], schema: StructType) -> Column:
    """A row as the bytes of a change-file record: ``columns`` in that order, in the feed's dialect and charset.

    A character that the charset lacks fails the query.
    """
    types = {f.name: f.dataType for f in schema.fields}
    return encode_text(F.concat_ws("\t", *[change_file_field(F.col(c), types[c]) for c in columns]))


def write_change_file(records: DataFrame, area: str, landing_dir: str, file_name: str) -> None:
    """Write records (``raw``) as a new change file of a landing area: a folder of parts, written in parallel."""
    records.select(F.col("raw").cast("string").alias("value")).write.mode("errorifexists").text(f"{area.rstrip('/')}/{landing_dir}/{file_name}")


def copy_change_files(records: DataFrame, area: str, compression: str = "none") -> None:
    """Write all ``records`` (landing_dir, file_name, record_no, raw) as change files of a landing area, in one job.

    Tasks take ranges of records, so a very large file is written by many of
    them; its parts, one after the other, hold its bytes, each record followed
    by a line end.
    """
    order = ["landing_dir", "file_name", "record_no"]
    dealt = records.repartitionByRange(*order).sortWithinPartitions(*order)
    lines = dealt.select("landing_dir", "file_name", F.col("raw").cast("string").alias("value"))
    lines.write.mode("errorifexists").partitionBy("landing_dir", "file_name").option("compression", compression).text(area)
