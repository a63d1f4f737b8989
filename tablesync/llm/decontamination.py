"""Benchmark decontamination by winnowed word fingerprints.

Every window of ``span - GRAM + 1`` neighbouring word k-grams contributes its
smallest hash, in documents and in benchmark items alike.  Two texts that share
``span`` words in a row share such a window and so pick the same hash: joining the
fingerprints finds every document with a shared span.  Each hit is then extended:
all windows of the document are looked up among the items' windows, once each and
by their words, so hash collisions never reach the result and repetitive texts
take no longer than others of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import ascii_lower, let, measured, row_key, settle, without

SPAN = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def content_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A to Z lower-cased; none for a null text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def gram_hashes(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; none if there are fewer."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<bigint>"))


def winnow(words: Column, span: int = SPAN, gram: int = GRAM) -> Column:
    """The smallest k-gram hash of each window of neighbouring k-grams, each once."""
    width = span - gram + 1
    return let(
        gram_hashes(words, gram),
        lambda grams: F.when(
            F.size(grams) >= width,
            F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(grams) - width + 1), lambda i: F.array_min(F.slice(grams, i, width)))),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _windows(rows: DataFrame, keep: str, words: str, size: Column) -> DataFrame:
    """Each run of ``size`` words of each row, as text with blanks between: ``keep, start, window``."""
    starts = rows.select(keep, words, size.alias("size")).where(F.size(words) >= F.col("size"))
    placed = starts.select(keep, words, "size", F.explode(F.sequence(F.lit(0), F.size(words) - F.col("size"))).alias("start"))
    return placed.select(keep, "start", F.array_join(F.slice(words, F.col("start") + 1, F.col("size")), " ").alias("window"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Documents that contain benchmark text: ``key``, ``spans`` and ``items``.

    ``key`` is :func:`row_key` of ``doc_id`` and ``text``; ``spans`` lists the
    word ranges (``start``, ``end``, from 0, end excluded) that equal ``span``
    consecutive words of an item, or all words of a shorter item; ``items``
    lists the ids of those items.  Null and wordless texts, on either side,
    share nothing; repeated documents give one row; repeated item ids count as
    one item.  Time grows with the length of a text, also of one that repeats a
    few words without end.
    """
    texts = docs.select(row_key("doc_id", "text").alias("key"), F.col("text"))
    items = settle(benchmark.select("item_id", content_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct())
    # An item shorter than a span is a single window, looked up among all runs of its own length.
    size = F.least(F.lit(span), F.size("item_words"))
    lengths = sorted(r[0] for r in items.select(size).distinct().collect())
    own = F.when(size < span, F.array(F.xxhash64("item_words"))).otherwise(winnow(F.col("item_words"), span, gram))
    prints = settle(items.select(F.explode(own).alias("print")).distinct())

    def fingerprints(words: Column) -> Column:
        return F.concat(winnow(words, span, gram), *[gram_hashes(words, n) for n in lengths if n < span])

    found = texts.select("key", F.explode(let(content_words(F.col("text")), fingerprints)).alias("print"))
    hits = settle(found.join(measured(prints, 16), "print", "left_semi").select("key").distinct())

    parts = _windows(items, "item_id", "item_words", size).groupBy("window").agg(F.collect_set("item_id").alias("holders"))
    windows = measured(settle(parts), 64 + F.length("window") + 8 * F.size("holders"))
    words = texts.join(measured(hits, 16), "key", "left_semi").dropDuplicates(["key"]).select("key", content_words(F.col("text")).alias("words"))
    sized = words.select("key", "words", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length"))
    extended = _windows(sized, "key", "words", F.col("length")).join(windows, "window")
    end = F.col("start") + F.size(F.split("window", " "))
    return extended.groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", end.alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("holders"))).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """How many words sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(seen: Column, x: Column) -> Column:
        fresh = F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], seen["reach"]))
        return F.struct((seen["n"] + fresh).alias("n"), F.greatest(seen["reach"], x["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"]).cast("long")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and a digest of the items found.

    Every row of ``docs`` gives one row; a null text has no words.
    """
    found = measured(settle(find_contamination(docs, benchmark).select(
        "key",
        covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string")))).alias("item_list"),
    )), 64)
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), F.size(content_words(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("item_list", F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that contain no benchmark window."""
    return without(docs, row_key("doc_id", "text"), settle(find_contamination(docs, benchmark).select("key")))
