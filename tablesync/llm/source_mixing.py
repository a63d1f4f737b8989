"""Mixing sources by temperature.

A source's weight is its share of all words raised to an exponent between 0
(all sources alike) and 1 (as found).  The exponent is searched for so that the
weights reach a target entropy, or that no source is repeated more often than a
limit allows.  The weights become word budgets, the smallest total for which
every document is read at least once, and each budget is filled with whole
passes over the source and a part of one more.  A pass runs through the
source's blocks of documents in an order of its own, and the documents of a block
are spread over its stretch of the mix, so that a large source's blocks, however
big, never lie in the mix as one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.llm.common import measured, packed, settle, space_words

BLOCKS = 256
MAX_REPEATS = 2.0
# Exponents tried at a time, and how often the interval around the best is divided again.
STEPS = 32
ROUNDS = 4


def source_of(column: str = "source") -> Column:
    """The source that a row counts towards; a null source is the same as an empty name."""
    return F.coalesce(F.col(column), F.lit(""))


def _measures(sizes: DataFrame, low: float, high: float) -> list[tuple[float, float, float]]:
    """(exponent, entropy of the weights, repeats of the most repeated source) for evenly spaced exponents."""
    exponents = F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda i: F.lit(low) + i * (high - low) / STEPS)
    biggest = F.broadcast(sizes.agg(F.max("words").alias("most")))  # a single row
    weighted = sizes.join(biggest).select(F.log(F.col("words") / F.col("most")).alias("size"), F.explode(exponents).alias("exponent"))
    weight = F.exp(F.col("size") * F.col("exponent"))
    sums = weighted.groupBy("exponent").agg(
        F.sum(weight).alias("total"),
        F.sum(weight * F.col("size") * F.col("exponent")).alias("logs"),
        (F.max(F.col("size") * (F.col("exponent") - 1)) - F.min(F.col("size") * (F.col("exponent") - 1))).alias("spread"),
    )
    rows = sums.select("exponent", F.log("total") - F.col("logs") / F.col("total"), F.exp("spread")).collect()
    return sorted(map(tuple, rows))


def find_exponent(sizes: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent for ``sizes`` (a row per source with its ``words``, all above 0).

    With ``target_entropy`` (in nats) the largest exponent whose weights reach
    it, or 0 if none does; otherwise the smallest that repeats no source more
    than ``max_repeats`` times.  Both measures fall as the exponent grows, so
    the interval that holds the answer is narrowed again and again.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        rows = _measures(sizes, low, high)
        if not rows:
            return 1.0
        if target_entropy is not None:
            reached = [e for e, entropy, _ in rows if entropy >= target_entropy]
            low = max(reached, default=low)
        else:
            broken = [e for e, _, repeats in rows if repeats > max_repeats]
            low = max(broken, default=low)
            if not broken:
                return low
        high = min(high, min((e for e, _, _ in rows if e > low), default=high))
    return low if target_entropy is not None else high


def mixing_plan(docs: DataFrame, max_repeats: float, target_entropy: float | None) -> DataFrame:
    """For every block of a source, the passes that read it and where in the mix: ``origin``, ``block``, ``reads``."""
    blocks = settle(
        docs.select(source_of().alias("origin"), _block().alias("block"), (F.size(space_words(F.coalesce("text", F.lit("")))) + 1).alias("words"))
        .groupBy("origin", "block")
        .agg(F.sum("words").cast("double").alias("words"))
    )
    sizes = settle(blocks.groupBy("origin").agg(F.sum("words").alias("words")))
    exponent = find_exponent(sizes, max_repeats, target_entropy)
    # Words to the power (exponent - 1) are the repeats up to a factor, which makes the least of them 1.
    relative = F.pow("words", F.lit(exponent - 1))
    least = F.broadcast(sizes.agg(F.min(relative).alias("least")))  # a single row
    budgets = sizes.join(least).select("origin", F.col("words").alias("source_words"), F.round(relative / F.col("least"), 9).alias("repeats"))
    passes = blocks.join(budgets, "origin").select("*", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)).alias("pass"))
    order = Window.partitionBy("origin", "pass").orderBy(F.xxhash64("origin", "pass", "block"), "block")
    before = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = passes.withColumn("before", F.coalesce(before, F.lit(0.0)) + F.col("pass") * F.col("source_words"))
    budget = F.col("source_words") * F.col("repeats")
    # The last pass stops at the block in which the budget ends.
    width = F.least("words", budget - F.col("before")) / budget
    stretch = F.struct(F.col("pass"), (F.col("before") / budget).alias("position"), width.alias("width"))
    read = placed.where(F.col("before") < budget).select("origin", "block", stretch.alias("read"))
    return read.groupBy("origin", "block").agg(F.sort_array(F.collect_list("read")).alias("reads"))


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> DataFrame:
    """The documents, all columns kept, once for every time that the mix reads them.

    Adds ``mix_pass`` (0 for the first reading), and ``mix_position``, from 0 to
    1: sorted by it, every stretch of the output holds the sources in their
    target weights.  Every row of ``docs`` is read at least once, also one with
    a null or empty text, which counts as a single word.  Columns of these
    names are replaced.
    """
    plan = measured(settle(mixing_plan(docs, max_repeats, target_entropy)), 128)
    document = F.xxhash64("doc_id", "text")
    joined = packed(docs, origin=source_of(), block=_block(), document=document).join(plan, ["origin", "block"])
    read = joined.select("row", "document", F.explode("reads").alias("read"))
    # Where in its block's stretch a document is read, anew in each pass; below 1.
    within = F.pmod(F.xxhash64("document", "read.pass"), F.lit(1 << 30)) / float(1 << 30)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_pass", "mix_position")]
    return read.select(*kept, F.col("read.pass").alias("mix_pass"), (F.col("read.position") + within * F.col("read.width")).alias("mix_position"))
