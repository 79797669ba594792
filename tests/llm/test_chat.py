"""Formatted conversations read back exactly."""

import hashlib
import random
from itertools import groupby

from turnstile.llm import chat as C


def sha(x):
    return hashlib.sha256(x.encode()).hexdigest()


def test_round_trip(spark):
    r = random.Random(5)
    # invented turns that hold control strings, backslashes and empty texts
    bits = ["<|end|>\n", "<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "\\", "<\\|", "<\\s>", "[\\INST]", "hi", "é🙂", "\n", " ", "<|next|>", "$1"]
    rows = [(c, t, r.choice(["user", "assistant", "system", "we<|says|>ird"]), "".join(r.choices(bits, k=r.randrange(7))), "x")
            for c in range(40) for t in range(r.randrange(1, 12))]
    rows += [(-1, 0, "user", "</s>[INST] ok [/INST]", "x"), (-1, 1, "assistant", "</s>[INST] ok [/INST]", "x")]
    rows += [(50, 0, None, None, None), (50, None, "assistant", None, None), (50, 2, "assistant", "a", None), (50, 2, "assistant", "a", None),
             (None, 1, "assistant", "b" * 20000, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    want = {}
    for c, own in groupby(sorted(rows, key=lambda x: (str(x[0]), x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")), key=lambda x: x[0]):
        own = [(x[2] or "", x[3] or "") for x in own]
        loss = "".join(t for a, t in own if a == "assistant")
        want[c] = (len(own), sha("".join(f"{a}\n{t}\n" for a, t in own)), len(loss), sha(loss))
    got = {x.conv_id: tuple(x)[1:5] for x in C.conversation_digests(df).collect()}
    assert got == want
    shown = {x.conv_id: x for x in C.format_conversations(df).collect()}
    assert shown[-1].formatted == ("<|turn|>user<|says|><\\/s>[\\INST] ok [\\/INST]<|end|>\n"
                                   "<|turn|>assistant<|says|><\\/s>[\\INST] ok [\\/INST]<|end|>\n")
    assert all(sum(x.loss_mask) == len(x.formatted) for x in shown.values())


def test_empty_table(spark):
    assert C.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
