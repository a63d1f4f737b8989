"""Records of large text files whose quoted fields may hold line ends.

Spark splits a large file into blocks and reads their lines in parallel, so a
task does not know whether its first line starts a record or continues a quoted
field.  Each line is therefore described by what it does to either state, and
only one small row per block is needed to find the state that each block
starts in.  No file is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Files that Spark writes: the parts of one text, in order of their numbers.
PARTS = "part-*"


def whole_file(path: Column) -> Column:
    """The file that a path belongs to: a folder of parts counts as one file."""
    return F.regexp_replace(path, "/part-[^/]*$", "")


def read_lines(spark: SparkSession, path: str | list[str], names: str = "*") -> DataFrame:
    """``file, block, at, value``: the lines of all text files below ``path`` whose names match the pattern ``names``.

    A folder of parts, as Spark writes them, is read as one file whatever its name.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"{{{names},{PARTS}}}").option("lineSep", "\n")
    place = F.col("_metadata.file_path")
    number = F.regexp_extract(place, "/part-([0-9]+)[^/]*$", 1).try_cast("int")
    return reader.text(path).select(
        whole_file(place).alias("file"),
        F.struct(number.alias("part"), F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("start")).alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )


def ends_in_quotes(line: Column, sep: str) -> Column:
    """Whether a line that starts a field leaves a quoted field open; a quote opens a field only as its first character."""
    quoted = '"[^"]*+(?:""[^"]*+)*+'
    return line.rlike(f'^(?:(?:{quoted}"[^{sep}]*+|[^"{sep}][^{sep}]*+|){sep})*+{quoted}\\z')


def join_lines(lines: DataFrame, sep: str, readable: Callable[[Column], Column] = lambda line: line) -> DataFrame:
    """``file, record_no, record`` from ``file, block, at, value``.

    ``block`` is where a block starts in its file and ``at`` orders the lines
    of a block.  ``readable`` gives the form of a line in which quotes and
    separators can be told from bytes of other characters.  A quoted field that
    is never closed reaches to the end of its file.
    """
    by_block = Window.partitionBy("file", "block").orderBy("at")
    so_far, before = (by_block.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    text = readable(F.col("value"))
    # A line that starts inside quotes reads like one with a quote put before it.
    lines = lines.select("*", ends_in_quotes(text, sep).alias("_plain"), ends_in_quotes(F.concat(F.lit('"'), text), sep).alias("_quoted"))
    # Lines either keep the state, turn it around or set it.  With the turns
    # counted, the state is the parity of the turns since it was last set.
    turns = (F.col("_plain") & ~F.col("_quoted")).cast("long")
    sets = F.when(F.col("_plain") == F.col("_quoted"), F.col("_turns") + F.col("_plain").cast("long"))
    counted = lines.withColumn("_turns", F.sum(turns).over(so_far)).withColumn("_set", sets)
    counted = counted.select(
        "file", "block", "at", "value", "_turns", "_set",
        F.coalesce(F.lag("_turns").over(by_block), F.lit(0)).alias("_turns_before"),
        F.last("_set", ignorenulls=True).over(before).alias("_set_before"),
    )

    # The same over whole blocks: a row for each.
    by_file = Window.partitionBy("file").orderBy("block")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("file", "block").agg(F.max("_turns").alias("_turns"), F.max_by("_set", F.when(F.col("_set").isNotNull(), F.col("at"))).alias("_set"))
    blocks = blocks.withColumn("_past", F.coalesce(F.sum("_turns").over(earlier), F.lit(0))).withColumn("_set", F.col("_past") + F.col("_set"))
    state = F.col("_past") + F.coalesce(F.last("_set", ignorenulls=True).over(earlier), F.lit(0))
    blocks = blocks.select("file", "block", (state % 2).alias("_entry"))

    inside = (F.col("_turns_before") + F.coalesce("_set_before", "_entry")) % 2 == 1
    marked = counted.join(blocks, ["file", "block"]).select("file", "block", "at", "value", (~inside).cast("long").alias("_starts"))
    starts = marked.groupBy("file", "block").agg(F.sum("_starts").alias("_n"))
    starts = starts.select("file", "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_records_before"))
    numbered = marked.join(starts, ["file", "block"]).withColumn("record_no", F.col("_records_before") + F.sum("_starts").over(so_far))
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    return numbered.groupBy("file", "record_no").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
