"""Held-out accuracy of the quality classifier, on invented texts and on a table folder."""

import random

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import quality as Q


def test_learns_how_texts_are_written(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "é", "tu"]) for _ in range(r.randint(1, 4)))
    # invented texts: plain prose, against shouting and repetition
    good = lambda: " ".join(word() for _ in range(r.randint(5, 60))).capitalize() + "."
    bad = lambda: r.choice([" ".join(word().upper() + "!!" for _ in range(30)), (word() + " ") * 30])
    docs = [(i, good() if i % 3 else bad(), "en") for i in range(600)]
    df = spark.createDataFrame([*docs, (900, None, None), (901, "", "x"), (None, "z", "x"), (5, docs[5][1], "en")], "doc_id long, text string, SCORE string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(7, 0), (8, None), (None, 1), (3, 0)], "doc_id long, quality int")
    out = Q.score_quality(df, labels)
    assert out.columns == ["doc_id", "text", "score"]
    got = {x.doc_id: x.score for x in out.collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] > 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.98
    none = Q.score_quality(df, labels.where("quality = 5"))
    assert {x.score for x in none.collect()} == {0.5}
    assert Q.score_quality(df.where("false"), labels).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = Q.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
