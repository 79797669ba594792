"""Passage search against a direct comparison of all windows."""

import random
import re

from turnstile.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text, items, window):
    w = words(text)
    hit, found = set(), set()
    for item, t in items:
        p = words(t)
        m = min(window, len(p))
        for i in range(len(p) - m + 1) if m else ():
            for j in range(len(w) - m + 1):
                if w[j:j + m] == p[i:i + m]:
                    hit.update(range(j, j + m))
                    found.add(str(item))
    return len(w), len(hit), found


def test_equals_direct_comparison(spark, monkeypatch):
    r = random.Random(4)
    vocabulary = ["a", "b", "Été", "x1", "the", "THE", "ß", "q"]
    say = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", "", ",", "\n", "--"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([1 + 3, 5, 6, 9, 12, 30, 2])] + [(50, ""), (51, None), (52, "...")]
    docs = [(i, say(r.randrange(0, 90)), "x") for i in range(60)] + [(100, None, "x"), (101, "", "x"), (None, items[4][1], None)]
    docs += [(102, "z " * 3000 + items[5][1] + " z" * 10, "long"), (102, "z " * 3000 + items[5][1] + " z" * 10, "long")]
    df = spark.createDataFrame(docs, "doc_id long, text string, passages string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (D.PART_BYTES, 40):
        monkeypatch.setattr(D, "PART_BYTES", part_bytes)
        out = D.find_passages(df, tests, window=5)
        got = [(x.doc_id, x.text, x.passages.n_words, x.hits, set(x.passages["items"]))
               for x in out.withColumn("hits", D.hit_words(out.passages.spans)).collect()]
        want = [(d, t, *direct(t, items, 5)) for d, t, _ in docs]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert D.find_passages(none, items).count() == 0
    assert D.drop_contaminated(some, items).collect() == some.collect()
