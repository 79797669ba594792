"""Quality classifier: naive Bayes support vectors over n-grams of word shapes.

Features say how a text is written, not what about: each word has a shape (case, length, last
character, whether it repeats the word before), and one- to three-grams of shapes are indicators. They
are scaled by the log-count ratio of the two classes, and a linear hinge-loss model is fitted
to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.labelled import calibrate, distinct_features, logistic, remainder, row_sums, training_features
from turnstile.llm.words import NOT_SPACE, add_text_columns, mix, split_words
from turnstile.sources.tables import read_table

#: Most labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 6000
SIZE = 1 << 18

_KIND = np.full(256, 9, np.int64)
for _i, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", ";:", "!?", "'\")]}")):
    _KIND[[ord(c) for c in _chars]] = _i
_KIND[128:] = 0


def shape_ngrams(texts: pa.Array, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of word shapes of each text, and where each text's begin."""
    words = split_words(texts, NOT_SPACE, lower=False)
    n, owner = len(words.codes), words.owner()
    if not n:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    kind = _KIND[words.data]
    of = lambda k: np.concatenate(([0], np.cumsum(kind == k)))
    lower, upper = (of(k)[words.ends] - of(k)[words.starts] for k in (0, 1))
    case = (lower > 0) + 2 * (upper > 0) + (upper > 1)
    length = np.minimum(np.log2(words.ends - words.starts).astype(np.int64), 5)
    same = np.zeros(n, np.int64)
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    gram = ((case * 6 + length) * 10 + kind[words.ends - 1]) * 2 + same + 1
    grams, owners = [gram], [owner]
    for k in range(1, longest):
        if n > k:
            gram = gram[:-1] * 521 + grams[0][k:]
            inside = owner[k:] == owner[:-k]
            grams.append(gram[inside])
            owners.append(owner[k:][inside])
    features = (mix(np.concatenate(grams).astype(np.uint64)) % np.uint64(SIZE)).astype(np.int64)
    return distinct_features(np.concatenate(owners), features, len(texts), SIZE)


@dataclass
class LinearModel:
    """Score = logistic(slope * (weights of a text's features / root of their squared scales + bias) + offset)."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        norm = np.sqrt(row_sums(self.squares[features], first))
        return row_sums(self.weights[features], first) / np.maximum(norm, 1e-9) + self.bias

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.margins(features, first) + self.offset)


def log_count_ratio(y: np.ndarray, features: np.ndarray, first: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of each feature's share among indicators of class 1 over that of the other class."""
    positive = np.repeat(y > 0, np.diff(first))
    p = smoothing + np.bincount(features[positive], minlength=SIZE)
    q = smoothing + np.bincount(features[~positive], minlength=SIZE)
    return np.log((p / p.sum()) / (q / q.sum()))


def dual_coordinate_descent(y: np.ndarray, features: np.ndarray, values: np.ndarray, first: np.ndarray,
                            cost: np.ndarray, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model, one dual variable at a time."""
    w, bias, dual = np.zeros(SIZE), 0.0, np.zeros(len(y))
    curvature = row_sums(values ** 2, first) + 1
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            at = slice(first[i], first[i + 1])
            gradient = y[i] * (w[features[at]] @ values[at] + bias) - 1
            new = min(max(dual[i] - gradient / curvature[i], 0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                w[features[at]] += step * values[at]
                bias += step
                dual[i] = new
    return w, bias


def _margin_model(y: np.ndarray, features: np.ndarray, first: np.ndarray, cost: float) -> LinearModel:
    """The hinge-loss model of all given rows, without calibration."""
    ratio = log_count_ratio(y, features, first)
    norm = np.maximum(np.sqrt(row_sums(ratio[features] ** 2, first)), 1e-9)
    balance = np.where(y > 0, len(y) / (2 * np.sum(y > 0)), len(y) / (2 * np.sum(y < 0)))
    w, bias = dual_coordinate_descent(y, features, ratio[features] / np.repeat(norm, np.diff(first)), first, cost * balance)
    return LinearModel(w * ratio, ratio ** 2, bias, 1.0, 0.0)


def _rows(rows: np.ndarray, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the chosen rows, and where each row's begin."""
    return features[np.repeat(rows, np.diff(first))], np.concatenate(([0], np.cumsum(np.diff(first)[rows])))


def fit(y: np.ndarray, features: np.ndarray, first: np.ndarray, cost: float = 1.0, folds: int = 4) -> LinearModel:
    """Fit on all rows; a constant where a class is missing.

    Scores are calibrated on margins that each fold of the rows gets from a model of the other folds.
    """
    if not ((y > 0).any() and (y < 0).any()):
        share = (np.sum(y > 0) + 1) / (len(y) + 2)
        return LinearModel(np.zeros(SIZE), np.zeros(SIZE), 0.0, 0.0, float(np.log(share / (1 - share))))
    model = _margin_model(y, features, first, cost)
    fold, margins = np.zeros(len(y), np.int64), model.margins(features, first)
    for label in (-1, 1):  # every fold has its share of both classes
        fold[y == label] = np.random.default_rng(1).permutation(np.sum(y == label)) % folds
    for k in range(folds):
        aside = fold == k
        if aside.any() and len(set(y[~aside])) == 2:
            margins[aside] = _margin_model(y[~aside], *_rows(~aside, features, first), cost).margins(*_rows(aside, features, first))
    model.slope, model.offset = calibrate(margins, y)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, train_on: DataFrame | None = None, out: str = "score",
                  most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add the probability that a whole text is of good quality.

    ``labels`` (doc_id, quality 0 or 1) are looked up in ``train_on`` (default: ``docs``); only they
    teach the model, which sees nothing but texts. Null and empty texts get the score of a text without
    features; without labels of both classes all scores are equal. A column named ``out`` is replaced.
    """
    y, features, first = training_features(docs if train_on is None else train_on, labels, "quality", most, shape_ngrams)
    model = docs.sparkSession.sparkContext.broadcast(fit(y, features, first))
    return add_text_columns(docs, "text", [T.StructField(out, T.DoubleType())],
                            lambda: lambda texts: [model.value.scores(*shape_ngrams(texts))])


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose quality score is at least ``least``; columns as before."""
    return score_quality(docs, labels, out="__quality").where(F.col("__quality") >= least).drop("__quality")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(remainder("doc_id", 5) != 0)
    return score_quality(docs, labels).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
