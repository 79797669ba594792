"""Labelled training documents, and linear models over sets of hashed features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.words import add_text_columns


def remainder(doc_id: str | Column, parts: int) -> Column:
    """crc32 of an id's text modulo ``parts``: a fixed split of documents; null for a null id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % parts


def distinct_features(owner: np.ndarray, features: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features in order, and where each text's begin."""
    keys = np.sort(owner.astype(np.int64) * size + features)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return (keys % size).astype(np.int32), np.searchsorted(keys, np.arange(n + 1) * size)


def training_features(docs: DataFrame, labels: DataFrame, label: str, most: int,
                      features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, features and where each document's begin, for at most ``most`` labelled documents.

    The documents are those whose ids have the smallest hashes. A document with several labels has
    the commoner one, and is left out if they balance. Repeated rows of ``docs`` count once. Where ids have several texts,
    at most twice ``most`` texts are taken, whatever their labels.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg((2 * F.avg(label) - 1).alias("y")).where("y <> 0")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").distinct().select("y", "text", F.xxhash64("doc_id", "text").alias("at"))

    def compute(texts):
        found, first = features(texts)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found, pa.int32()))]

    table = add_text_columns(rows, "text", [T.StructField("features", T.ArrayType(T.IntegerType()))], lambda: compute, keep=["y", "at"])
    got = table.orderBy("at").limit(2 * most).toArrow().combine_chunks()
    lists = got.column("features").combine_chunks() if isinstance(got.column("features"), pa.ChunkedArray) else got.column("features")
    return (np.sign(got.column("y").to_numpy()), lists.flatten().to_numpy().astype(np.int64),
            np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[first[1:]] - total[first[:-1]]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def calibrate(margins: np.ndarray, targets: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1, by Newton steps on smoothed targets."""
    positive = targets > 0
    goal = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    x, w = np.stack((margins, np.ones_like(margins)), 1), np.zeros(2)
    for _ in range(steps):
        p = logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w += np.clip(np.linalg.solve(hessian, x.T @ (goal - p) - 1e-4 * w), -5, 5)
    return float(w[0]), float(w[1])
