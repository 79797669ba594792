"""Subword ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pyarrow as pa

from turnstile.llm.words import NOT_SPACE, split_words, text_bytes

#: Words whose ids a task remembers; beyond it, it starts to remember anew.
REMEMBERED = 500_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for all i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class SubwordEncoder:
    """Encodes texts with a tokenizer that always splits at white space and after words.

    Such a tokenizer never joins text across white space, nor an ASCII letter or digit with the
    punctuation that follows it. A text's ids are then those of the stretches between these places, in
    order, so each distinct stretch is encoded once and looked up by its fingerprint afterwards.
    """

    def __init__(self, json: str, lower: bool = False, punctuation: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer
        self.tokenizer, self.lower = Tokenizer.from_str(json), lower
        self.punctuation = punctuation  # False: stretches end at white space only
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.start, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has.

        Where ids mark the ends of words, plain words (Latin letters only, so that the tokenizer
        doesn't split them further) are encoded many at a time and told apart by those marks.
        """
        plain = np.array([w.isalpha() and max(w) < "\u0100" for w in words], bool) & self.ends_word.any()
        ids: list[np.ndarray] = []
        lengths = np.zeros(len(words), np.int64)
        many = np.flatnonzero(plain)
        for lo in range(0, len(many), 512):
            part = many[lo:lo + 512]
            own = np.array(self.tokenizer.encode(" ".join([words[i] for i in part]), add_special_tokens=False).ids, np.int32)
            lengths[part] = np.diff(np.flatnonzero(self.ends_word[own]), prepend=-1)
            ids.append(own)
        rest = np.flatnonzero(~plain)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        lengths[rest] = [len(x) for x in found]
        ids.append(np.array([x for own in found for x in own], np.int32))
        order = np.concatenate((many, rest))
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate(ids)[ragged(starts, lengths)], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids; where each word's ids begin; the first word of each text (both with a final end).

        The words are left in ``words``, their distinct fingerprints in ``keys``, and in ``which`` each word's
        position among those.
        """
        special = any(t.encode() in text_bytes(texts)[0].tobytes() for t in self.special)
        words = split_words(texts, NOT_SPACE, self.lower, punctuation=self.punctuation and not special)
        distinct = pa.array(words.codes).dictionary_encode()
        which, keys = distinct.indices.to_numpy(), distinct.dictionary.to_pylist()
        if len(self.slots) > REMEMBERED:
            self._forget()
        slots = np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[which] = np.arange(len(which))
            found, lengths = self._encode_words(words.texts(example[new]))
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip([keys[i] for i in new.tolist()], slots[new].tolist(), strict=True))
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(lengths) - lengths))
            self.length = np.concatenate((self.length, lengths))
            self.ids = np.concatenate((self.ids, found))
        slot = slots[which]
        self.words, self.keys, self.which = words, keys, which
        lengths = self.length[slot]
        return self.ids[ragged(self.start[slot], lengths)], np.concatenate(([0], np.cumsum(lengths))), words.first
