"""Documents rearranged for fill-in-the-middle training, by one counted match per text.

A text is a row of lines, the last of which may lack its line end.  Two places
between lines, drawn from a hash of the document's id, cut it into prefix, middle
and suffix.  The counts of lines go into a regular expression made for the row,
whose possessive groups take exactly that many lines each, so that a single
match, without backtracking or recursion, finds all three parts of a text of any
length and puts them in their new order.

Forms: ``psm`` is prefix, suffix, middle, each behind its mark; ``spm`` is suffix,
prefix, middle; ``plain`` is the text as it is.  A text that is empty or holds one
of the marks stays plain, so every output can be turned back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

_LINE = r"[^\n]*+\n|[^\n]++"
_ANY_MARK = "|".join(MARKS)
# Where prefix and middle stand after a split at the marks.
_PARTS = {"psm": (2, 4, 3), "spm": (3, 4, 2)}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _lines(count: Column) -> Column:
    """A capturing group of exactly ``count`` lines."""
    return F.concat(F.lit(f"((?:{_LINE}){{"), count.cast("string"), F.lit("}+)"))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n, form, output``, ``n`` being the number of lines.

    ``percent`` of the documents are rearranged, and ``suffix_first`` percent of
    those as ``spm``.  Null texts count as empty, a null id like an empty one.
    Repeated rows give repeated results; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", text.alias("text"), F.regexp_count(text, F.lit(_LINE)).cast("long").alias("n"), F.array(*_draws(F.col("doc_id"), seed)).alias("draws")
    )
    draw = [F.col("draws")[i] for i in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(_ANY_MARK) | (draw[2] % 100 >= percent)
    places = [draw[i] % (F.col("n") + 1) for i in (0, 1)]
    planned = counted.select(
        "doc_id", "text", "n",
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(*places).alias("first"), F.greatest(*places).alias("last"),
    )
    pattern = F.concat(F.lit(r"(?s)\A"), _lines(F.col("first")), _lines(F.col("last") - F.col("first")), F.lit(r"(.*+)"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return planned.select("doc_id", "n", "form", output.alias("output"))


def split_output(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of an output, as an array; null if its form is plain."""
    parts = F.split(output, _ANY_MARK)
    orders = [F.when(form == name, F.array(*[F.try_element_at(parts, F.lit(i)) for i in places])) for name, places in _PARTS.items()]
    return F.coalesce(*orders)


def fill_in_middle_digest(docs: DataFrame) -> DataFrame:
    """Lengths of the parts and digests of output and restored text, all read back from the outputs."""
    read = fill_in_middle(docs).withColumn("parts", split_output(F.col("output"), F.col("form")))
    restored = F.coalesce(F.array_join("parts", ""), F.col("output"))
    return read.select(
        "doc_id", "n", "form",
        F.length(F.col("parts")[0]).cast("long").alias("prefix_chars"),
        F.length(F.col("parts")[1]).cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
