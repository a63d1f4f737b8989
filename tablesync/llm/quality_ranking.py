"""Quality scores learned by Bradley-Terry pairwise ranking.

Each preference pair holds a good and a poor document.  The model gives every
document a worth, linear in its features, and the probability that one is
preferred is the logistic function of the difference in worth; fitting it is a
logistic regression on feature differences.  The worth is then calibrated to a
probability, or cut at a quantile of all scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.labelled import SAMPLE, fit_logistic, labelled_sample, sigmoid

# Preference pairs that each document of the more frequent label takes part in.
PAIRS_EACH = 20

_SYMBOLS = re.compile(r"[#*$%&|<>~^=_\\{}@+]")
_MARKS = re.compile(r"[!?]")
_DIGITS = re.compile(r"\d")
FEATURES = (
    "words", "symbols", "marks", "digits", "capitals", "word_length", "long_words", "bare_symbols",
    "repeated_neighbours", "repeated_pairs", "repeated_lines", "words_per_line", "sentence_ends", "few_words",
)


def features(text: str) -> list[float]:
    """The :data:`FEATURES` of a text, most of them shares between 0 and 1."""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    capitals = sum(map(str.isupper, words)) / n
    pairs = list(zip(words, words[1:]))
    return [
        np.log1p(len(words)) / 10,
        min(1.0, len(_SYMBOLS.findall(text)) / n),
        min(1.0, len(_MARKS.findall(text)) / n),
        min(1.0, len(_DIGITS.findall(text)) / chars),
        capitals,
        min(2.0, chars / n / 10),
        sum(len(w) > 20 for w in words) / n,
        sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        sum(a == b for a, b in pairs) / n,
        1 - len(set(pairs)) / max(len(pairs), 1),
        1 - len(set(lines)) / max(len(lines), 1),
        min(1.0, len(words) / max(len(lines), 1) / 100),
        min(1.0, text.count(".") / n),
        float(len(words) < 10),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature weights of the ranking, and the slope and offset that turn worth into probability."""

    weights: tuple[float, ...]
    slope: float
    offset: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (rows @ np.array(self.weights)) + self.offset)


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [[float(x) for x in features(t)] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("label")], names=["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", size: int = SAMPLE) -> QualityModel:
    """Learn from up to ``size`` labelled documents, label 1 preferred to label 0.

    Without both kinds of labels, all documents get the score 0.5.
    """
    rows = labelled_sample(docs, labels, label, size).mapInArrow(_measured, "features array<double>, label int").collect()
    # The order in which Spark returns rows must not change the pairs.
    rows = sorted((r.label, *r.features) for r in rows)
    x, y = np.array([r[1:] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[0] for r in rows], int)
    good, poor = x[y == 1], x[y == 0]
    if not len(good) or not len(poor):
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.0)
    random = np.random.default_rng(11)
    n = PAIRS_EACH * max(len(good), len(poor))
    # Each side's documents come up equally often, in an order of their own.
    better = good[random.permutation(n) % len(good)] - poor[random.permutation(n) % len(poor)]
    # Half of the pairs are turned round, so that both outcomes occur.
    turned = np.where(np.arange(n) % 2 == 0, 1.0, -1.0)
    weights = fit_logistic(better * turned[:, None], (turned > 0).astype(float), penalty=1.0, intercept=False)
    slope, offset = fit_logistic((x @ weights)[:, None], y.astype(float), penalty=1e-3)
    return QualityModel(tuple(weights.tolist()), float(slope), float(offset))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t or "") for t in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def score_quantile(scores: DataFrame, share: float) -> float | None:
    """The score that ``share`` of all documents fall below, to keep a fixed part of a corpus; null without documents."""
    return scores.agg(F.percentile_approx("score", share, 10_000)).first()[0]
