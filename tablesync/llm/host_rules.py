"""Host-level quality rules.

Documents are measured one by one; rule failures are then counted per host and
turned into rates, which are pulled towards the average host by a beta prior
fitted to all hosts.  A host whose rate for some rule stays high after that is
rejected with all its documents, while a host with few documents needs more
than a few failures to be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import OTHER_SPACE, let, measured, settle, space_words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
# A host is rejected when its shrunk failure rate for one rule exceeds this.
HOST_FAILURE_LIMIT = 0.6

# Rule name -> the condition under which a measured document fails it.
RULES: dict[str, Column | str] = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE_RULES = ("too_short", "repeated_words")


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur more than once in the text."""
    grams = F.when(
        F.size(words) > window,
        F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window))),
    )

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def places(ordered: Column) -> Column:
            repeated = F.filter(
                ordered,
                lambda x, i: (F.get(ordered, i - 1)["g"] == x["g"]) | F.coalesce(F.get(ordered, i + 1)["g"] == x["g"], F.lit(False)),
            )
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(
            let(ordered, places),
            start,
            lambda seen, p: F.struct((seen["n"] + F.least(F.lit(window), p - seen["last"])).alias("n"), p.alias("last")),
            lambda seen: seen["n"],
        )

    counted = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(F.lit(0)))
    return F.coalesce(counted, F.lit(0)).cast("long")


def measure_documents(docs: DataFrame) -> DataFrame:
    """One row per document with the counts that the rules use, and its host (``source``; null reads as empty).

    A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, OTHER_SPACE + " ", "")) > 0)
    counts = let(
        space_words(text),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_window_words(words).alias("n_repeat_words")),
    )
    line_counts = let(
        lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    )
    return docs.select(
        "doc_id",
        F.coalesce(F.col("source"), F.lit("")).alias("host"),
        counts.alias("counts"),
        line_counts.alias("line_counts"),
        F.length(F.translate(text, OTHER_SPACE + " ", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select("doc_id", "host", "counts.*", "line_counts.*", "word_chars", "n_symbols")


def failed_rules() -> list[Column]:
    return [F.expr(condition).alias(f"fails_{name}") for name, condition in RULES.items()]


def host_rates(measures: DataFrame) -> DataFrame:
    """Per host: its documents and, for every rule, its failure rate shrunk by a beta prior fitted over the hosts.

    The prior has the mean and the spread of the hosts' rates, less the spread
    that documents drawn at random would cause.  If nothing is left, hosts are
    alike and all take the common rate.
    """
    counted = settle(
        measures.select("host", *failed_rules())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), *[F.sum(F.col(f"fails_{r}").cast("long")).alias(r) for r in RULES])
    )
    stats = []
    for rule in RULES:
        rate = F.col(rule) / F.col("n_docs")
        stats += [
            (F.sum(rule) / F.sum("n_docs")).alias(f"{rule}_mean"),
            F.var_pop(rate).alias(f"{rule}_var"),
            F.avg(1 / F.col("n_docs")).alias(f"{rule}_noise"),
        ]
    prior = F.broadcast(counted.agg(*stats))  # a single row
    shrunk = []
    for rule in RULES:
        mean = F.col(f"{rule}_mean")
        spread = F.greatest(F.col(f"{rule}_var") - mean * (1 - mean) * F.col(f"{rule}_noise"), F.lit(1e-9))
        strength = F.greatest(mean * (1 - mean) / spread - 1, F.lit(0.0))
        shrunk.append(((F.col(rule) + strength * mean) / (F.col("n_docs") + strength)).alias(f"{rule}_rate"))
    return counted.join(prior).select("host", "n_docs", *shrunk)


def judge_documents(docs: DataFrame, host_failure_limit: float = HOST_FAILURE_LIMIT) -> DataFrame:
    """Per document: its counts, whether it fails a base rule itself, and whether it is kept.

    Every row of ``docs`` gives one row.  A document is kept if it passes the
    base rules and its host's shrunk failure rates are all within the limit.
    """
    measures = settle(measure_documents(docs))
    rejected = F.greatest(*[F.col(f"{r}_rate") for r in RULES]) > host_failure_limit
    hosts = measured(settle(host_rates(measures).where(rejected).select(F.col("host").alias("rejected_host"))), 64)
    return measures.join(hosts, F.col("host") == F.col("rejected_host"), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.expr(" OR ".join(f"({RULES[r]})" for r in BASE_RULES)).alias("base_failed"),
        (~F.expr(" OR ".join(f"({RULES[r]})" for r in BASE_RULES)) & F.col("rejected_host").isNull()).alias("kept"),
    )
