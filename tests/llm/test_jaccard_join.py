"""Near-duplicates against a comparison of all pairs."""

import random

import pytest

from turnstile.llm import jaccard_join as J


def expected(docs):
    sets = []
    for _, t in docs:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    n = len(docs)
    near = [[j for j in range(n) if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(n)]
    label = list(range(n))
    for _ in range(n):
        new = [min([label[i], *(label[j] for j in near[i])], key=lambda k: docs[k][0]) for i in range(n)]
        if new == label:
            break
        label = new
    return sorted((docs[i][0], docs[label[i]][0], len(near[i])) for i in range(n))


@pytest.mark.parametrize("block", [J.BLOCK, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(J, "BLOCK", block)
    r = random.Random(8)
    word = lambda: r.choice("abcdefgh") + r.choice("abcdefgh") + r.choice("xyz")
    docs = []
    for _ in range(12):
        base = [word() for _ in range(r.randrange(3, 200))]
        for _ in range(r.choice([1, 2, 9])):
            w = list(base)
            for _ in range(r.randrange(0, 4)):
                w[r.randrange(len(w))] = word()
            docs.append(" ".join(w))
    docs += [docs[0], docs[0], None, "", None, " .. ", "one", "ONE", "one two", "z " * 30000, "z " * 20000]
    docs = [(i, t) for i, t in enumerate(docs)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, set_id string").repartition(4)
    got = sorted(tuple(x) for x in J.near_duplicates(df).collect())
    assert got == expected(docs)
    kept = J.keep_one_of_each(df.union(df.limit(1)))
    assert kept.columns == df.columns
    assert sorted(x.doc_id for x in kept.collect() if x.text and x.text.strip(" .")) == sorted({c for (_, c, _), (_, t) in zip(got, docs) if t and t.strip(" .")})


def test_posterior_bound():
    assert J.least_matches(25, 0.8) < J.least_matches(25, 0.9) <= 25
    assert J.least_matches(125, 0.8) / 125 > J.least_matches(25, 0.8) / 25


def test_empty_table(spark):
    assert J.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
