"""Bounded samples of labelled texts, and the logistic regression that the classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on, at most.
SAMPLE = 8000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int = SAMPLE) -> DataFrame:
    """Up to ``size`` documents with a label, chosen by a hash of their id: ``text``, ``label`` (0 or 1).

    Rows with a null id, text or label are left out.
    """
    chosen = labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label")).where("labelled IS NOT NULL AND label IS NOT NULL")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(size))
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, intercept: bool = True) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept, if any, which is not penalized."""
    x = np.column_stack([x, np.ones(len(x))]) if intercept else x
    pull = np.full(x.shape[1], penalty)
    if intercept:
        pull[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ w)
        slope = x.T @ (y - p) - pull * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-9), slope)
        size = np.abs(step).max()
        w += step * min(1.0, 4.0 / size) if size else 0
        if size < 1e-8:
            break
    return w
