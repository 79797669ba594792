"""Language model: gradients, counts against a direct computation, and held-out scores."""

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import attention as A
from turnstile.llm import language_model as M


def test_windows_score_each_position_once():
    first = np.array([0, 0, 1, 70, 200])
    classes = np.arange(200)
    inputs, targets, where = A.windows(classes, first, 999)
    assert sorted(where[where >= 0]) == list(range(200)) and (targets[where >= 0] == where[where >= 0]).all()
    for row, own in zip(inputs, where, strict=True):
        text = np.searchsorted(first, own[0], "right") - 1
        want = [first[text] + i if i >= 0 else 999 if i == -1 else -1 for i in range(own[0] - first[text] - A.CONTEXT - 1, own[0] - first[text] - 1 + A.SCORED)]
        used = A.CONTEXT + (own >= 0).sum()
        assert row[:used].tolist() == want[:used]


def test_gradients():
    r = np.random.default_rng(0)
    classes, first = r.integers(0, 9, 100), np.array([0, 40, 100])
    model = A.Attention.new(9)
    inputs, targets, where = A.windows(classes, first, 0)
    counted = where >= 0
    loss = lambda: -model.log_probabilities(inputs, targets, counted).mean()
    for p, g in zip(model.parameters(), model.gradients(inputs, targets, counted), strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        p[at] += 1e-2
        up = loss()
        p[at] -= 2e-2
        down = loss()
        p[at] += 1e-2
        assert abs((up - down) / 2e-2 - g[at]) < 0.03 * abs(g[at]) + 1e-4


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("common", [M.COMMON_WORDS, 5])
def test_counts_and_scores(spark, monkeypatch, common):
    monkeypatch.setattr(M, "COMMON_WORDS", common)
    r = random.Random(2)
    say = lambda n: " ".join(r.choice(["the", "of", "Été,", "ka" + r.choice("abcdef") + r.choice("xyz"), "lo" * r.randint(1, 6)]) for _ in range(n))
    docs = [(i, say(r.randrange(1, 80)), 0.5) for i in range(200)] + [(200, None, 0.0), (201, "", None), (202, "new words\xa0 \xa0 here", 0.0), (7, "the", 0.0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score double")
    train = [t or "" for i, t, _ in docs if i is not None and i < 150 or i == 201]
    lower = lambda t: [w.replace("É", "É") for w in (t or "").translate({c: c + 32 for c in range(65, 91)}).split(" ") if w] + [None]
    count = Counter(w for t in train for w in lower(t))
    n, v = sum(count.values()), len(count)
    got = {(x.doc_id, x.n_tokens): x for x in M.score_texts(df, df.where("doc_id < 150 or doc_id = 201")).collect()}
    for i, t, _ in docs:
        w = lower(t)
        x = got[i, len(w)]
        assert (x.n_known, x.train_tokens) == (sum(count[a] > 0 for a in w), n)
        assert abs(x.base_score - sum(log10((count[a] + 1) / (n + v + 1)) for a in w)) < 1e-6
    assert all(-1e5 < x.score < 0 for x in got.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_attention_scores_common_words_whatever_is_held(spark, monkeypatch):
    r = random.Random(5)
    say = lambda: " ".join(r.choice(["red one", "blue two", "green three"]) for _ in range(30))
    df = spark.createDataFrame([(i, say()) for i in range(100)] + [(100, "red one blue two"), (101, "one red two blue")], "doc_id long, text string").repartition(3, "doc_id")
    scores = lambda: {x.doc_id: x.score for x in M.score_texts(df, df.where("doc_id < 100")).collect()}
    every = scores()
    assert every[100] > every[101] + 1  # the same common words, in an order that counts can't tell apart
    monkeypatch.setattr(M, "COMMON_WORDS", 2)
    few = scores()
    assert all(abs(few[i] - s) < 1e-6 for i, s in every.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_training_helps_on_held_out_documents(spark, data_root, monkeypatch):
    total = lambda: M.document_scores(spark, f"{data_root}/sf0.001").where("held_out").agg(F.sum("score")).first()[0]
    trained, fit = total(), A.train
    monkeypatch.setattr(A, "train", lambda *a, **k: fit(*a, **k, steps=0))
    assert total() < trained < 0


def test_sample_holds_each_text_once(spark):
    texts = spark.createDataFrame([(t,) for t in ["copy"] * 500 + [f"text {i}" for i in range(40)] + [""]], "text string").repartition(7)
    some, every = M.sample_texts(texts, 10), M.sample_texts(texts, 100)
    assert len(set(some)) == 10 and some == every[:10] and sorted(every) == sorted({"", "copy", *(f"text {i}" for i in range(40))})
    assert M.sample_texts(texts.limit(0), 10) == []
