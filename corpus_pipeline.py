"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents that it keeps, with the columns of ``docs``; the last adds
where in the mix a document is read.  ``run`` applies them to the ``documents``
table of a folder and keeps what every stage returns as Parquet in the shared
checkpoint folder, so that no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.llm.decontamination import drop_contaminated
from tablesync.llm.near_dedup import drop_near_duplicates
from tablesync.llm.source_mixing import mix_sources
from tablesync.llm.substring_dedup import drop_repeats
from tablesync.llm.toxicity import drop_toxic, fit_toxicity
from tablesync.session import new_work_dir
from tablesync.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops toxic documents, by a model fitted on the folder's ``labels``."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages out of documents that an earlier document holds."""
    return drop_repeats(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents with passages of the folder's ``benchmark`` items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources, so that large ones weigh less."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
