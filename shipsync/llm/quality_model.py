"""A text quality classifier: logistic regression over hashed word n-grams.

Features are the hashed single words and word pairs of a text, punctuation runs
being words of their own, each weighted by its share of the text. Training
follows the regularised leader, which keeps a learning rate for every feature
and leaves rare features at exactly zero. A score is one sparse dot product, so
every whole text is scored in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsync.llm.hashing import mix, word_hashes
from shipsync.llm.source import SLICE_ROWS, id_and_text, slices

FEATURE_BITS = 18
#: Labelled texts to learn from at most; the training task holds their features in memory.
MOST_ROWS = 8_000
#: Weight of a text's features together, so that one text moves the score by a useful step.
SCALE = 20.0
#: The pair of any word with itself, one feature for all words.
AGAIN = np.uint64(0xA5A5A5A5A5A5A5A5)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in order, and where each text's begin, with the total at the end.

    Feature 0 is the constant one, which every text has once.
    """
    words, starts = word_hashes(texts, lower=False, marks=True)
    pairs = np.where(words[:-1] == words[1:], AGAIN, mix(words[:-1] * np.uint64(3) + words[1:]))
    numbers = np.zeros((len(words), 2), np.uint64)
    numbers[:, 0] = words
    numbers[:-1, 1] = pairs
    inner = starts[1:][(starts[1:] > starts[:-1])] - 1
    numbers[inner, 1] = words[inner]  # no pair across texts: the last word counts twice
    return (numbers.ravel() >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), starts * 2


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of a good text, 0 to 1. A text without words is scored by the constant alone."""
        numbers, starts = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers])])
        total = (sums[starts[1:]] - sums[starts[:-1]]) * SCALE / np.maximum(np.diff(starts), 1)
        return 1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30)))


def follow_the_leader(rows: list[tuple[np.ndarray, int]], passes: int = 4, rate: float = 0.5, l1: float = 0.01, l2: float = 0.1) -> QualityModel:
    """Learn from (feature numbers, label 0 or 1), one row after the other."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def leader(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    counted = []
    for numbers, label in rows:
        at, times = np.unique(numbers, return_counts=True)
        counted.append((np.append(at, size - 1), np.append(times * SCALE / max(1, len(numbers)), 1.0), label))
    for _ in range(passes):
        for at, x, label in counted:
            w = leader(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rate * w
            n[at] += squared
    weights = leader(np.arange(size))
    return QualityModel(weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = MOST_ROWS) -> QualityModel:
    """Fit a model on at most `most_rows` labelled documents, chosen by a hash of their id.

    Rows without a label of 0 or 1 don't count. Without any labelled document the model scores 0.5.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "label").limit(most_rows)
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("id", "text", "label").repartition(1).sortWithinPartitions(F.xxhash64("id"), "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = iter(batch.column("label").to_pylist())
            for _, values in slices(iter([batch])):
                numbers, starts = features(values)
                rows += [(numbers[a:b], next(labels)) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        model = follow_the_leader(rows)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.astype("<f4").tobytes()], pa.binary()), pa.array([model.bias], pa.float64())], ["weights", "bias"])

    row = texts.mapInArrow(fit, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(row.weights, "<f4"), row.bias) if row else QualityModel(np.zeros(1 << FEATURE_BITS, "<f4"), 0.0)


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """The model's score of a text column, as an expression; null and empty texts are scored too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [texts.slice(i, SLICE_ROWS // 4).to_pylist() for i in range(0, len(texts), SLICE_ROWS // 4)]
        return pa.array(np.concatenate([model.score(part) for part in parts]) if parts else [], pa.float64())

    return score(F.coalesce(text, F.lit("")))
