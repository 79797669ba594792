"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from turnstile.llm import spelling as S


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def test_sorted_search_finds_all_pairs():
    r = random.Random(1)
    for _ in range(300):
        size, start = r.randint(0, 6), "xy"[:r.randint(0, 2)]
        words = sorted({start + "".join(r.choice("abc") for _ in range(r.choice((size, size + 1)))) for _ in range(r.randint(1, 40))})
        want = [(i, j) for j in range(len(words)) for i in range(j) if _near(words[i], words[j])]
        assert sorted((i, j) for i, j, _ in S.near_pairs(words, len(start))) == sorted(want)


@pytest.mark.parametrize("longest_list", [S.LONGEST_LIST, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, longest_list):
    r = random.Random(2)
    counts = Counter({"".join(r.choice("abé") for _ in range(r.choice((4, 5, 5, 6, 7)))): r.choice((1, 2, 3, 3, 4, 6, 7, 12, 25, 60)) for _ in range(400)})
    counts["w" * 20_000] = counts["w" * 20_001] = 3
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0)] * 5
    got = {x.word: x for x in S.spelling_variants(spark.createDataFrame(rows, "word string, n int"), longest_list=longest_list).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms = {}
    assert set(got) == set(words)
    for w, n in words.items():
        near = [x for x in words if _near(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(near), forms[w], words.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root
    assert any(got[w].root != got[w].form for w in words if got[w].form)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLE naïve\n\u212a x2y İstanbul"), (2, None), (3, ""), (4, "GROß É÷É")], "id long, text string")
    got = [tuple(r) for r in S.letter_words(docs, keep=["id"]).collect()]
    # only A-Z are lowered: not É, nor the Kelvin sign, whose lower case would be a letter
    assert got == [(1, w) for w in ["don", "t", "École", "naïve", "x", "y", "stanbul"]] + [(4, w) for w in ["groß", "É÷É"]]
    assert S.spelling_variants(docs.select("text").limit(0), "text").count() == 0
