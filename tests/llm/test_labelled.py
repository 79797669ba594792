"""Training documents: repeated rows don't push a label out."""

import numpy as np

from turnstile.llm.labelled import training_features


def test_repeated_rows_leave_both_labels(spark):
    rows = [(i, f"text {i}") for i in range(20) for _ in range(200 if i == 0 else 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 15)) for i in range(20)], "doc_id long, label int")
    features = lambda texts: (np.arange(len(texts)), np.arange(len(texts) + 1))
    y, _, first = training_features(docs, labels, "label", 20, features)
    assert sorted(y) == [-1] * 15 + [1] * 5 and len(first) == 21
