"""Benchmark passages inside documents, found by multi-pattern search over words.

The search is that of Wu and Manber with words as the alphabet. A table over hashed
pairs of adjacent words says how far a window may move on before any pattern can end
there, so most positions are never looked at. Where it says 0, the pair picks a bucket of
patterns that end with it, and these are compared word by word. Many stretches of a
batch are searched side by side, one array step for all.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.words import Words, add_text_columns, column, split_words
from turnstile.sources.tables import read_table, written

#: Most bytes of benchmark text in one search table, which every executor holds.
PART_BYTES = 16 << 20
_TABLE_BITS = 20
_STRETCH = 48


def _pairs(codes: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` (1 or 2) words that end at each word."""
    if block == 1:
        return codes
    out = codes.copy()
    out[1:] += codes[:-1] * np.uint64(0x9FB21C651E98DF25)
    return out ^ (out >> np.uint64(29))


class PatternTable:
    """Shift table and suffix buckets for patterns of one length, in words."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray):
        length = patterns.shape[1]
        self.length, self.block = length, min(2, length)
        self.shift = np.full(1 << _TABLE_BITS, length - self.block + 1, np.uint8 if length < 255 else np.int32)
        for end in range(self.block - 1, length):
            key = _pairs(patterns[:, :end + 1], 1)[:, end] if self.block == 1 else self._pair(patterns, end)
            np.minimum.at(self.shift, (key >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), length - 1 - end)
        suffix = patterns[:, -1] if self.block == 1 else self._pair(patterns, length - 1)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.patterns, self.items = suffix[order], patterns[order], items[order]

    @staticmethod
    def _pair(patterns: np.ndarray, end: int) -> np.ndarray:
        out = patterns[:, end] + patterns[:, end - 1] * np.uint64(0x9FB21C651E98DF25)
        return out ^ (out >> np.uint64(29))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and item index of every occurrence, each within one text."""
        n, m = len(words.codes), self.length
        none = np.zeros(0, np.int64)
        if n < m:
            return none, none
        key = _pairs(words.codes, self.block)
        at = np.arange(m - 1, n, _STRETCH)
        stop = np.minimum(at + _STRETCH, n)
        ends = []
        while len(at):
            move = self.shift[(key[at] >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)].astype(np.int64)
            ends.append(at[move == 0])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(ends)
        lo, hi = np.searchsorted(self.suffix, key[end], "left"), np.searchsorted(self.suffix, key[end], "right")
        many = hi - lo
        start = np.repeat(end, many) - m + 1
        which = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(lo, many)
        last = np.searchsorted(words.first, start, "right")
        inside = start + m <= words.first[last]
        start, which = start[inside], which[inside]
        for k in range(m):
            same = words.codes[start + k] == self.patterns[which, k]
            start, which = start[same], which[same]
        return start, self.items[which]


def pattern_tables(texts: list[str | None], window: int = 13) -> list[PatternTable]:
    """Tables of all windows of the texts; a text with fewer words, but not none, is one window."""
    words = split_words(pa.array(texts, pa.string()))
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, n in enumerate(words.counts):
        codes = words.codes[words.first[i]:words.first[i + 1]]
        if n:
            m = min(int(n), window)
            rows = np.lib.stride_tricks.sliding_window_view(codes, m)
            by_length.setdefault(m, []).append((rows, i))
    return [PatternTable(np.concatenate([r for r, _ in rows]), np.concatenate([np.full(len(r), i) for r, i in rows]))
            for rows in by_length.values()]


FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType()))])


def _search_part(tables, names: list[str]):
    def compute(texts: pa.Array) -> list:
        words = split_words(texts)
        found = [t.search(words) for t in tables.value]
        lengths = np.concatenate([np.full(len(s), t.length) for t, (s, _) in zip(tables.value, found, strict=True)] or [[]])
        start = np.concatenate([s for s, _ in found] or [[]]).astype(np.int64)
        item = np.concatenate([i for _, i in found] or [[]]).astype(np.int64)
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + lengths.astype(np.int64), -1)
        hit = np.cumsum(change[:-1]) > 0
        owner = np.searchsorted(words.first, start, "right") - 1
        spans, items = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for i in np.unique(owner):
            lo, hi = words.first[i], words.first[i + 1]
            edge = np.flatnonzero(np.diff(np.concatenate(([0], hit[lo:hi].astype(np.int8), [0]))))
            spans[i] = edge.tolist()
            items[i] = [names[k] for k in np.unique(item[owner == i])]
        return [words.counts, spans, items]
    return compute


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 13, out: str = "passages") -> DataFrame:
    """Add a struct column saying which words of each text belong to benchmark passages.

    A passage is ``window`` consecutive words of a benchmark text, or all its words if they are
    fewer. ``out`` holds ``n_words``; ``spans``, word positions where hit stretches start and end,
    in turn; and ``items``, the ids (as strings) of the benchmark texts concerned. A column
    named ``out`` is replaced. Null and empty texts have no words and no passages; null or empty
    benchmark texts match nothing; rows repeat as in the input. A benchmark of more than about ``PART_BYTES``
    is cut into parts. Each has a job of its own that stores its matches, so tasks hold one part at a time.
    """
    spark = docs.sparkSession
    tests = benchmark.select(column(benchmark, item).cast("string").alias("item"),
                             column(benchmark, item_text).alias("text")).where("text is not null").distinct()
    parts = 1 + (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    fields = [T.StructField(f"__{f.name}", f.dataType) for f in FOUND]

    def search(df: DataFrame, part: int, text: str, keep: list[str]) -> tuple[DataFrame, Broadcast]:
        rows = tests.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        tables = spark.sparkContext.broadcast(pattern_tables([r.text for r in rows], window))
        names = [r.item if r.item is not None else "null" for r in rows]
        return add_text_columns(df, text, fields, lambda: _search_part(tables, names), keep), tables

    if parts == 1:
        found, _ = search(docs, 0, text, docs.columns)
    else:
        matches = []
        texts = docs.select(column(docs, text).cast("string").alias("text")).withColumn("__of", F.md5("text"))
        for part in range(parts):
            hits, tables = search(texts, part, "text", ["__of"])
            matches.append(written(hits.where(F.size("__spans") > 0).dropDuplicates(["__of"]), "benchmark-matches"))
            tables.unpersist()
        matches = reduce(DataFrame.unionByName, matches).groupBy("__of").agg(
            _merged(F.collect_list("__spans")).alias("__spans"), F.flatten(F.collect_list("__items")).alias("__items"))
        counted = add_text_columns(docs, text, fields[:1], lambda: lambda texts: [split_words(texts).counts])
        found = counted.withColumn("__of", F.md5(column(counted, text).cast("string"))).join(matches, "__of", "left")
    none = F.array()
    return found.select(
        *[column(found, c) for c in docs.columns if c.lower() != out.lower()],
        F.struct(F.col("__n_words").alias("n_words"), F.coalesce("__spans", none.cast("array<bigint>")).alias("spans"),
                 F.array_distinct(F.coalesce("__items", none.cast("array<string>"))).alias("items")).alias(out))


def _merged(parts: F.Column) -> F.Column:
    """Union of stretches from several parts, again as alternating starts and ends."""
    steps = F.array_sort(F.flatten(F.transform(parts, lambda p: F.transform(
        p, lambda x, i: F.struct(x.alias("at"), F.when(i % 2 == 0, -1).otherwise(1).alias("end"))))))
    state = F.aggregate(
        steps, F.struct(F.lit(0).alias("open"), F.array().cast("array<bigint>").alias("spans")),
        lambda s, x: F.struct((s["open"] - x["end"]).alias("open"),
                              F.when((s["open"] == 0) | (s["open"] - x["end"] == 0), F.concat(s["spans"], F.array(x["at"])))
                              .otherwise(s["spans"]).alias("spans")))
    return state["spans"]


def hit_words(spans: F.Column) -> F.Column:
    """Number of words inside stretches."""
    return F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def is_contaminated(passages: F.Column) -> F.Column:
    """Whether at least a twentieth of a document's words belong to benchmark passages."""
    hits = hit_words(passages["spans"])
    return (hits > 0) & (20 * hits >= passages["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that are contaminated; columns as before."""
    found = find_passages(docs, benchmark, out="__passages")
    return found.where(~is_contaminated(F.col("__passages"))).drop("__passages")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many words and which benchmark items it shares passages with."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    p = F.col("passages")
    return found.select(
        "doc_id", p["n_words"].alias("n_words"), hit_words(p["spans"]).alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(p["items"]), ","), 256).alias("items_sha256"),
        is_contaminated(p).alias("contaminated"))
