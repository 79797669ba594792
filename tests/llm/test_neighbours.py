"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import neighbours as N


def exact(ids, vectors, q, k):
    score = (vectors * vectors[q]).sum(1)
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
    return [int(ids[i]) for i in order]


@pytest.mark.parametrize("block", [N.BLOCK, 40])
def test_recall_and_scores(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK", block)
    r = np.random.default_rng(2)
    v = r.normal(size=(2000, 24)).astype(np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[300:700] = v[300]  # many equal vectors tie
    ids = np.arange(2000)
    rows = [(int(i), x.tolist(), 1) for i, x in zip(ids, v, strict=True)]
    odd = [(5000, None, 1), (5001, [0.0] * 24, 1), (5002, [float("nan")] * 24, 1), (5003, [None] * 24, 1), (5004, [1.0], 1), (None, rows[0][1], 1), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int").repartition(4)
    got = {}
    for x in N.nearest(df, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(x)
        assert abs(x.score - v[x.vec_id] @ v[x.query_id]) < 1e-12
    assert sorted(got) == list(range(0, 2000, 50)) and all([x.rank for x in g] == list(range(1, 11)) for g in got.values())
    assert np.mean([len({x.vec_id for x in g} & set(exact(ids, v, q, 10))) / 10 for q, g in got.items()]) > 0.9
    assert [x.vec_id for x in got[350]] == list(range(300, 310))


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0, 0.0]), (1, [-1.0, 0.0, 0.0]), (2, [0.0, 2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(x) for x in N.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]
    assert N.nearest(df.where("false"), F.col("vec_id") == 0).count() == 0


def test_recall_on_a_table(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = df.collect()
    ids, v = np.array([x.vec_id for x in rows]), np.array([x.embedding for x in rows], float)
    got = {(x.query_id, x.vec_id) for x in N.nearest_embeddings(spark, f"{data_root}/sf0.01").collect()}
    want = {(int(ids[q]), i) for q in np.flatnonzero(ids % 20 == 0) for i in exact(ids, v, q, 20)}
    assert len(got) == len(want) and len(got & want) / len(want) > 0.9
