"""Ready-made corpus jobs over a folder of Parquet tables.

Each takes ``(spark, data_dir)``; the tables are ``documents`` (doc_id, text,
source ...), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import decontamination, fill_in_middle, host_rules, html_extraction, near_dedup, quality_ranking, source_mixing, substring_dedup, token_counts, toxicity, url_filters
from tablesync.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# What to crawl of the hosts in ``pages``: Spanish and French pages under .net and one site's English ones stay out.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by which labels are split into learned and held-out ones."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_dedup.duplicate_report(read_table(spark, data_dir, "documents"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of a document in the mix, without the texts."""
    mixed = source_mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_position")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_text(read_table(spark, data_dir, "pages"))


def quality_scores_job(spark: SparkSession, data_dir: str, folds: int = 5, held_out: int = 0, limit: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold("doc_id", folds) != held_out)
    scores = quality_ranking.score_quality(docs, quality_ranking.fit_quality(docs, labels))
    return scores.select("doc_id", (_fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxicity_scores_job(spark: SparkSession, data_dir: str, folds: int = 3, held_out: int = 1, limit: float = toxicity.REJECT) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold("doc_id", folds) != held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", (_fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer's folder defaults to the environment's ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER))


def host_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document and its host."""
    return host_rules.judge_documents(read_table(spark, data_dir, "documents"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones hold."""
    return substring_dedup.repeat_report(read_table(spark, data_dir, "documents"))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training."""
    return fill_in_middle.fill_in_middle_digest(read_table(spark, data_dir, "documents"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by its URL and its aliases."""
    return url_filters.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
