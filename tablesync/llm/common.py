"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root

# A table is broadcast only when its row count times its row width stays below this.
BROADCAST_BYTES = 32 * 1024 * 1024

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# White space that separates words, other than the blank itself.
OTHER_SPACE = "\t\n\x0b\x0c\r"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def measured(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """A settled table, marked for broadcast when its measured size is within :data:`BROADCAST_BYTES`.

    ``row_bytes`` is the size of a row, or a column that states it row by row.

    Joins with a larger table are left to the optimizer, which shuffles both
    sides and splits skewed keys; the result is the same.
    """
    size = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's contents: repeated rows share it, rows that share only their id do not."""
    return F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in columns])


def space_words(text: Column) -> Column:
    """The words of a text: longest runs without blanks, tabs, line ends, vertical tabs and form feeds."""
    return F.array_remove(F.split(F.translate(text, OTHER_SPACE, " " * len(OTHER_SPACE)), " "), "")


def ascii_lower(text: Column) -> Column:
    """A text with only the letters A to Z lower-cased."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """Rows as one column ``row`` beside ``keys``, so that joins and further columns cannot clash with theirs.

    ``select("row.*")`` gives them back.
    """
    return docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose ``key`` is not in ``dropped``, a settled table of distinct 64-bit keys."""
    return packed(docs, key=key).join(measured(dropped.toDF("key"), 16), "key", "left_anti").select("row.*")
