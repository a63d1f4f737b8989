"""Splitting delimited records into fields, as JVM-side column expressions.

Two dialects are handled:

* change files: fields split by tab, optionally enclosed in ``"`` with ``""``
  for a quote inside; a quoted field may hold tabs and newlines.  An unquoted
  empty field or ``\\N`` is NULL and ``""`` is the empty string.
* bulk-load extracts: fields split by comma with the same quoting; an empty
  field and ``""`` are both NULL.

Fields are extracted with one regular expression per record.  Prefixing the
separator makes every field start with one, so empty fields are never lost.
All repetitions are possessive, so long quoted texts do not recurse deeply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tablesync.functions.export import timestamp_text

CHANGE_FILE_CHARSET = "ISO-2022-CN"
# The JVM's name for writing it; Han characters are those of GB2312.
WRITING_CHARSET = "x-ISO-2022-CN-GB"


def _field_pattern(sep: str) -> str:
    quoted = f'"[^"]*+(?:""[^"]*+)*+"(?={sep}|\\z)'
    plain = f"[^{sep}]*+"
    return f"{sep}({quoted}|{plain})"


def split_quoted(text: Column, sep: str) -> Column:
    """Array of the raw fields of ``text`` (quotes still in place)."""
    pattern = _field_pattern(sep)
    return F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(pattern), 1)


def _is_quoted(field: Column) -> Column:
    return field.rlike('(?s)^".*"\\z') & (F.length(field) >= 2)


def _strip_quotes(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.replace(inner, F.lit('""'), F.lit('"'))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; others unchanged."""
    return F.when(
        _is_quoted(field),
        _strip_quotes(field),
    ).otherwise(field)


def change_file_fields(text: Column) -> Column:
    """Fields of a change-file record: NULL for unquoted empty or ``\\N``."""
    return F.transform(
        split_quoted(text, "\t"),
        lambda f: F.when(_is_quoted(f), _strip_quotes(f))
        .when((f == "") | (f == "\\N"), F.lit(None).cast("string"))
        .otherwise(f),
    )


def load_file_fields(text: Column) -> Column:
    """Fields of a bulk-load record: empty and ``""`` both read as NULL."""
    return F.transform(
        split_quoted(text, ","),
        lambda f: F.nullif(
            F.when(_is_quoted(f), _strip_quotes(f)).otherwise(f),
            F.lit(""),
        ),
    )


def decode_records(raw: Column, charset: str = CHANGE_FILE_CHARSET) -> Column:
    """Decode record bytes from the feed charset (needs ``spark.sql.legacy.javaCharsets``)."""
    return F.decode(raw, charset)


def encode_text(text: Column) -> Column:
    """Text as bytes of the feed charset; fails the query on characters that it lacks, its own shift codes included."""
    refused = F.raise_error(F.lit("a value holds shift codes of the feed charset")).cast("binary")
    return F.when(text.rlike("[\\x0e\\x0f\\x1b]"), refused).otherwise(F.encode(text, WRITING_CHARSET))


def change_file_field(value: Column, data_type: DataType) -> Column:
    """A value as a field of the change-file dialect: NULL as an empty field, quoted where it would read otherwise."""
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        text = timestamp_text(value.cast("timestamp_ntz"))
    else:
        text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = (text == "") | (text == "\\N") | text.rlike('[\\t\\n\\r"]')
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def field_at(fields: Column, position: int) -> Column:
    """1-based field, NULL past the end of the record."""
    return F.try_element_at(fields, F.lit(position))
