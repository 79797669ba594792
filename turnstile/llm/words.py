"""Words of many texts at once, as NumPy arrays over one byte buffer.

Tasks receive texts as Arrow batches. :func:`split_words` finds every word of a
batch with array operations on the UTF-8 bytes (no loop over texts or words) and
gives each a 64-bit fingerprint: a polynomial over the word's bytes, taken from one
running sum. Equal words have equal fingerprints in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from turnstile.operators.pages import ensure_workers_can_import

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that words are made of: letters, digits and everything outside ASCII; or all but white space.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the process and made longer when needed."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 21)
        for i, base in enumerate((_BASE, _INVERSE)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[i] = np.multiply.accumulate(p)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """Words of a batch of texts.

    ``data``: bytes of all texts; ``starts``/``ends``: byte range of each
    word; ``first[i]:first[i + 1]``: the words of text i; ``codes``: fingerprints.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        self.data, self.starts, self.ends, self.first = data, starts, ends, first
        power, self._inverse = _power(len(data) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * power[:len(data)], out=self._total[1:])
        self.codes = self.fingerprints(starts, ends)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of byte ranges."""
        return mix((self._total[ends] - self._total[starts]) * self._inverse[starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def texts(self, which: np.ndarray) -> list[str]:
        """The words at the given positions as strings."""
        data = self.data.tobytes()
        return [data[a:b].decode("utf-8", "replace")
                for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array, and where each text starts (null: empty)."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, lower: bool = True,
                punctuation: bool = False) -> Words:
    """Lower-case A-Z (if ``lower``) and find all words: longest runs of ``word_bytes`` within one text.

    ``punctuation``: a new word also starts where an ASCII letter or digit meets ASCII punctuation.
    """
    data, at = text_bytes(texts)
    data = _LOWER[data] if lower else data
    inside = word_bytes[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    if punctuation:
        cut = np.flatnonzero(_LETTER_OR_DIGIT[data[:-1]] & _PUNCTUATION[data[1:]])
        begin[cut + 1], end[cut] = True, True
    filled = np.diff(at) > 0
    begin[at[:-1][filled]] |= inside[at[:-1][filled]]
    last = at[1:][filled] - 1
    end[last] |= inside[last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    n, counts = len(words.codes), words.counts
    each = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(each)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], each)
    length = np.repeat(np.minimum(counts, size), each)
    out = np.zeros(len(at), np.uint64)
    codes = np.concatenate((words.codes, np.zeros(size, np.uint64))) if n else np.zeros(size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(k < length, codes[at + k], np.uint64(k + 1))
    return mix(out), first


def text_blocks(batch: pa.RecordBatch, *texts: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes in the given text columns together; a row with more is a slice of its own."""
    at = np.sum([text_bytes(batch.column(text))[1] for text in texts], axis=0)
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def add_text_columns(df: DataFrame, text: str, fields: list[T.StructField],
                     make: Callable[[], Callable[[pa.Array], list]], keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from whole texts, in blocks of bounded size.

    ``make()`` runs once in each task and returns a function from an Arrow string array
    to one list or array for each of ``fields``. The columns in ``keep`` (default: all)
    are passed on; one that has the name of a new column is replaced by it.
    """
    ensure_workers_can_import(df.sparkSession)
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in {f.name.lower() for f in fields}]
    source = df.select(*[column(df, c) for c in keep], column(df, text).cast("string").alias("__text"))
    schema = T.StructType([*(source.schema[c] for c in keep), *fields])
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        compute = make()
        for batch in batches:
            for part in text_blocks(batch, "__text"):
                new = [a if isinstance(a, pa.Array) else pa.array(a, t)
                       for a, t in zip(compute(part.column("__text")), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keep))), *new], schema.names)

    return source.mapInArrow(run, schema)


def column(df: DataFrame, name: str):
    """A column by its exact name, also when the name holds dots or backquotes."""
    return df["`" + name.replace("`", "``") + "`"]
