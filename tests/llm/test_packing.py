"""Packing: every token placed once, gapless, and close to the fewest sequences."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from turnstile.llm import packing as P

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_best_two_fit_fills_bins():
    r = random.Random(1)
    lengths = [r.choice([r.randint(1, 100), r.randint(30, 60)]) for _ in range(3000)]
    bins = P.best_two_fit(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= sum(lengths) / 100 * 1.01 + 1
    # greedy gives 6+3 and 5+5; the smallest item makes way for two that fill the gap
    assert [sorted(([6, 3, 2, 2])[i] for i in b) for b in P.best_two_fit([6, 3, 2, 2], 10)] == [[2, 2, 6], [3]]
    assert P.best_two_fit([], 10) == []


def test_documents_that_never_fit_together_do_not_pile_up():
    fills = [2100] * 2000
    assert len(P.released(fills, 4096, 1_000_000)) == 2000 - 1_000_000 // 2100
    assert P.released([4096, 100, 4090, 3000], 4096, 5000) == [0, 2] and P.released([], 10, 5) == []


@pytest.mark.parametrize("round_tokens", [P.ROUND_TOKENS, 500])
def test_pieces_hold_the_tokenizers_ids(spark, monkeypatch, round_tokens):
    from tokenizers import Tokenizer
    monkeypatch.setattr(P, "ROUND_TOKENS", round_tokens)
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "  ", "It's THE end of été İI 123 ̀x", "<|endoftext|> a<|STARTOFTEXT|>b<|startoftext|>c",
             "a\x0bb\x1cc\x85d\r\n'S 'll", "word " * 700, "日本語 テキスト 🙂🙂", "dup", "dup"] + [f"some words {i} " * (i % 9) for i in range(60)]
    df = spark.createDataFrame([(i, x, -1) for i, x in enumerate(texts)] + [(None, "no id", -1)], "doc_id long, text string, offset int").repartition(3)
    rows = P.pack_documents(df, size=128).collect()
    docs, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        docs[r.doc_id][r.piece] = (r.start, np.frombuffer(r.ids, "<u4").tolist())
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, x in [*enumerate(texts), (None, "no id")]:
        want = t.encode(x or "", add_special_tokens=False).ids + [1]
        assert [v for _, v in sorted(docs[i].items())] == [(k, want[k:k + 128]) for k in range(0, len(want), 128)], x
    for s in sequences.values():
        at = 0
        for offset, length in sorted(s):
            assert offset == at
            at += length
        assert at <= 128


def test_empty_table(spark):
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
