"""Fill-in-middle: cuts against a plain list of units, and texts restored from every form."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turnstile.llm import fill_in_middle as M


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("abZé 1<😀\n"), max_size=700), st.integers(0, 800))
def test_skip_list_reaches_every_rank(text, rank):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    found = M.SkipList(M.unit_widths(text))
    assert found.size == len(units) and found.code_points(rank) == len("".join(units[:rank]))


def test_forms_and_round_trip(spark):
    texts = ["", None, "one", "a <P> b", "x<S>", "<M>", "<<<", "é😀 two words<", "S>M>P>", "a\r\nb " * 3000, "w" * 50000]
    rows = [(i, texts[i % len(texts)], "form?", i) for i in range(600)] + [(None, "no id", "f", 0), (3, "a <P> b", "f", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string, `n.a` int").repartition(3)
    out = M.fill_in_middle(df)
    assert out.columns == ["doc_id", "n.a", "units", "form", "prefix_chars", "middle_chars", "output"]
    got = out.withColumn("restored", M.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    seen = set()
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id % len(texts)] or ""
        assert r.restored == text
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
        h = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.units, r.form, r.output) == (len(units), form, want)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(p), len(m)))
        seen.add(form)
    assert seen == {"plain", "psm", "spm"}
    assert M.fill_in_middle(df.limit(0)).count() == 0
