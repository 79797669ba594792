"""Weak supervision: the label model on drawn votes, and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import toxicity as X


def test_label_model_recovers_classes():
    r = np.random.default_rng(0)
    y = r.random(4000) < 0.15
    votes = np.where(y[:, None], r.random((4000, 12)) < 0.5, r.random((4000, 12)) < 0.01).astype(np.float32)
    votes = np.column_stack((votes, votes[:, 0], votes[:, 0]))  # two voters that repeat another
    assert ((X.label_model(votes) > 0.5) == y).mean() > 0.99


def test_learns_signs(spark):
    r = random.Random(6)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "é", "tu", "re"]) for _ in range(r.randint(1, 4)))
    # invented insults: "grobu" with varying endings
    toxic = lambda: " ".join(r.choice(["grobu" + word(), "idiot", word(), word()]) for _ in range(30))
    docs = [(i, toxic() if i % 5 == 0 else " ".join(word() for _ in range(40)), 0) for i in range(1000)]
    df = spark.createDataFrame([*docs, (2000, None, 0), (2001, "", 0), (None, "idiot", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(700)] + [(3, None)], "doc_id long, toxic int")
    got = {x.doc_id: x.score for x in X.score_toxicity(df, labels).collect()}
    assert len(got) == 1003 and np.mean([(got[i] > 0.5) == (i % 5 == 0) for i in range(700, 1000)]) > 0.99
    assert got[2000] == got[2001] < 0.5
    assert {x.score < 0.5 for x in X.score_toxicity(df, labels.where("false")).collect()} == {True}
    assert X.score_toxicity(df.where("false"), labels).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = X.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert got.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.93
