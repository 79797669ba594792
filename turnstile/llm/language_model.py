"""Language-model scores of whole texts.

A text is a sequence of lower-cased words and an end. The probability of each mixes three models: its share of all
words counted in the training texts, its share of the words so far in its own text, and the product over its subwords
of what a causal self-attention model expects. The last predicts a subword's class, and counts over the whole corpus
say how common the subword is in its class. The weights of the three are those that suit training texts best
when a word's own occurrence isn't counted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm import attention
from turnstile.llm.components import stored
from turnstile.llm.labelled import remainder
from turnstile.llm.subwords import SubwordEncoder, tokenizer_json
from turnstile.llm.words import NOT_SPACE, add_text_columns, split_words, text_blocks
from turnstile.operators.pages import ensure_workers_can_import
from turnstile.sources.tables import read_table

#: Texts that the attention model's training starts with, before it goes on with all, and that the weights are set on.
SAMPLE_TEXTS = 600
#: Classes of subwords: the commonest have one each, the others share what is left.
CLASSES, SHARED = 384, 64
#: Most words whose counts every task holds; those of rarer words are joined.
COMMON_WORDS = 1 << 20
#: Words that a task counts before it hands the counts on.
COUNTED_WORDS = 1 << 20


def _counts(batches):
    """Distinct words of a task with their counts: (code, word, n)."""
    held: list[tuple] = []

    def merged():
        codes = np.concatenate([h[0] for h in held])
        order = np.argsort(codes, kind="stable")
        new = np.flatnonzero(np.diff(codes[order], prepend=codes[order][:1] ^ np.uint64(1)) != 0)
        totals = np.add.reduceat(np.concatenate([h[1] for h in held])[order], new)
        return codes[order][new], totals, pa.concat_arrays([h[2] for h in held]).take(pa.array(order[new]))

    for batch in batches:
        for part in text_blocks(batch, "text"):
            words = split_words(part.column("text"), NOT_SPACE)
            codes, example, counts = np.unique(words.codes, return_index=True, return_counts=True)
            if len(codes):
                held.append((codes, counts, pa.array(words.texts(example))))
            if sum(len(h[0]) for h in held) > 2 * COUNTED_WORDS:
                held = [merged()]
                if len(held[0][0]) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), held[0][2], pa.array(held[0][1])], ["code", "word", "n"])
                    held = []
    if held:
        codes, counts, texts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), texts, pa.array(counts)], ["code", "word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Number of occurrences of every word: (code, word, n)."""
    ensure_workers_can_import(texts.sparkSession)
    return texts.select("text").mapInArrow(_counts, "code long, word string, n long").groupBy("code").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def _subword_counts(json, size: int):
    """Events counted over a table of distinct words with their counts."""
    def run(batches):
        encoder, total = SubwordEncoder(json.value, lower=True, punctuation=False), np.zeros(size)
        for batch in batches:
            ids, at, first = encoder.encode(batch.column("word"))
            total += np.bincount(word_events(ids, at), np.repeat(batch.column("n").to_numpy(), np.diff(at[first])), size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].astype(np.int64))], ["event", "n"])
    return run


def word_events(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Subword ids doubled, odd where a word ends."""
    events = ids.astype(np.int64) * 2
    events[at[1:][np.diff(at) > 0] - 1] += 1
    return events


def text_events(encoder: SubwordEncoder, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Events of whole texts, each with its end; where texts begin; which events are subwords; where words begin among those."""
    ids, at, first = encoder.encode(texts)
    lengths = np.diff(at[first]) + 1
    events = np.full(lengths.sum(), end, np.int64)
    subwords = np.arange(len(ids)) + np.repeat(np.arange(len(texts)), lengths - 1)
    events[subwords] = word_events(ids, at)
    return events, np.concatenate(([0], np.cumsum(lengths))), subwords, at


@dataclass
class LanguageModel:
    """All that a task needs to score texts. The last event is the end of a text.

    ``weights``: of the corpus counts, the words so far in a text, and the attention model.
    """

    json: str
    network: attention.Attention
    class_of: np.ndarray
    within: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    total: float
    ends: float

    def held_counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words by fingerprint, and which of them are held."""
        if not len(self.codes):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(self.codes, keys), len(self.codes) - 1)
        held = self.codes[place] == keys
        return np.where(held, self.counts[place], 0.0), held

    def expected(self, encoder: SubwordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities that the attention model gives each word, and the end of each text."""
        end = len(self.class_of) - 1
        events, begin, subwords, at = text_events(encoder, texts, end)
        log = self.within[events]
        inputs, targets, where = attention.windows(self.class_of[events], begin, self.class_of[end])
        for lo in range(0, len(inputs), 1024):
            own = where[lo:lo + 1024]
            log[own[own >= 0]] += self.network.log_probabilities(inputs[lo:lo + 1024], targets[lo:lo + 1024], own >= 0)
        sums = np.concatenate(([0.0], np.cumsum(log[subwords])))
        words = np.where(np.diff(at) > 0, sums[at[1:]] - sums[at[:-1]], -14.0)
        return np.exp(np.maximum(words, -600)), np.exp(log[begin[1:] - 1])

    def uncounted(self, expected: np.ndarray, recent: np.ndarray | float) -> np.ndarray:
        """Part of the probability of words that doesn't come from their counts."""
        return self.weights[1] * recent + self.weights[2] * expected

    @property
    def counted(self) -> float:
        """What each occurrence in the training texts adds to a word's probability."""
        return self.weights[0] / self.total


def best_weights(shares: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of several models (rows) under which the given probabilities are largest together; none is zero."""
    weights = np.full(len(shares), 1 / len(shares))
    for _ in range(rounds if shares.size else 0):
        mixed = weights[:, None] * shares
        weights = np.maximum((mixed / np.maximum(mixed.sum(0), 1e-300)).mean(1), 1e-4)
        weights /= weights.sum()
    return weights


def _trained(model):
    """Sums of the attention model's parameters over all steps of a task, and the number of steps at -1."""
    def run(batches):
        m = model.value
        encoder, training, end = SubwordEncoder(m.json, lower=True, punctuation=False), attention.Training(m.network), len(m.class_of) - 1
        for batch in batches:
            for part in text_blocks(batch, "text"):
                events, begin, _, _ = text_events(encoder, part.column("text"), end)
                training.learn(m.class_of[events], begin, m.class_of[end])
        if training.adam.steps:
            total = np.concatenate([[training.adam.steps], *[t.ravel() for t in training.total]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total) - 1)), pa.array(total)], ["at", "total"])
    return run


def trained_on_all(texts: DataFrame, model: LanguageModel) -> attention.Attention:
    """The attention model after every task went on with its training on its own texts: the mean over all steps."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    sums = texts.mapInArrow(_trained(shared), "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    if not sums.num_rows:
        return model.network
    total = sums.column("total").to_numpy()[np.argsort(sums.column("at").to_numpy())]
    old = model.network.parameters()
    new = np.split((total[1:] / total[0]).astype(np.float32), np.cumsum([p.size for p in old])[:-1])
    return attention.Attention(*[n.reshape(p.shape) for n, p in zip(new, old, strict=True)])


def recent_share(which: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, its share of the words before it in its text. ``which`` numbers the distinct words."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = owner * (int(which.max(initial=0)) + 1) + which
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1) != 0)
    seen = np.empty(len(key), np.int64)
    seen[order] = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
    return seen / np.maximum(np.arange(len(key)) - first[:-1][owner], 1)


def sample_texts(texts: DataFrame, n: int) -> list[str]:
    """``n`` different texts (all, if there are fewer), by hash. Only hashes are compared, so no other text leaves its task."""
    hashed = texts.select("text", F.xxhash64("text").alias("at"))
    last = hashed.select("at").distinct().orderBy("at").limit(n).agg(F.max("at")).first()[0]
    rows = hashed.where(F.col("at") <= F.lit(last)).distinct().collect()
    return [r.text for r in sorted(rows, key=lambda r: (r["at"], r.text))]


def fit(texts: DataFrame, counts: DataFrame, tokenizer: str, tokenizer_dir: str | None) -> tuple[LanguageModel, int]:
    """The model, and the number of occurrences from which a word's count is held by every task."""
    spark = texts.sparkSession
    json = tokenizer_json(tokenizer, tokenizer_dir)
    encoder = SubwordEncoder(json, lower=True, punctuation=False)
    size = 2 * len(encoder.ends_word) + 1
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    # few distinct counts: the k-th commonest word occurs N / k times at most
    table = by_count.toArrow()
    n, words = table.column("n").to_numpy(), table.column("words").to_numpy()
    held = np.cumsum(words) <= COMMON_WORDS
    least = int(n[held][-1]) if held.any() else int(n.max(initial=0)) + 1
    common = counts.where(F.col("n") >= least).select("code", "n").toArrow()
    codes = common.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)

    events = counts.select("word", "n").mapInArrow(_subword_counts(spark.sparkContext.broadcast(json), size), "event long, n long").groupBy("event").agg(F.sum("n")).toArrow()
    ends = texts.count()
    seen = np.zeros(size)
    seen[events.column(0).to_numpy()] = events.column(1).to_numpy()
    seen[-1] = ends
    own = np.argsort(-seen, kind="stable")[:CLASSES - SHARED]
    if size - 1 not in own:
        own[-1] = size - 1
    class_of = CLASSES - SHARED + np.arange(size) % SHARED
    class_of[own] = np.arange(len(own))
    weight = seen + 0.05
    within = np.log(weight / np.bincount(class_of, weight, CLASSES)[class_of])

    sample = pa.array(sample_texts(texts, SAMPLE_TEXTS), pa.string())
    stream, begin, _, _ = text_events(encoder, sample, size - 1)
    network = attention.train(class_of[stream], begin, CLASSES, class_of[-1])
    total = max(float((n * words).sum() + ends), 1)
    model = LanguageModel(json, network, class_of, within, codes[order], common.column("n").to_numpy()[order].astype(float), np.ones(3) / 3, total, float(ends))
    model = replace(model, network=trained_on_all(texts, model))

    expected, expected_ends = model.expected(encoder, sample)
    own = counts.join(F.broadcast(spark.createDataFrame([(k,) for k in np.array(encoder.keys, np.uint64).view(np.int64).tolist()], "code long")), "code").select("code", "n").toArrow()
    true = dict(zip(own.column("code").to_numpy().view(np.uint64).tolist(), own.column("n").to_pylist(), strict=True))
    count = np.array([true[k] for k in encoder.keys], float)[encoder.which] if len(encoder.keys) else np.zeros(0)
    others = np.concatenate((count, np.full(len(sample), float(ends)))) - 1
    recent = np.concatenate((recent_share(encoder.which, encoder.words.first), np.zeros(len(sample))))
    return replace(model, weights=best_weights(np.stack((others / max(total - 1, 1), recent, np.concatenate((expected, expected_ends)))))), least


PARTS = T.StructType([
    T.StructField("row", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_known", T.LongType()),
    T.StructField("count_logs", T.DoubleType()), T.StructField("score", T.DoubleType()),
    T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("rare_rest", T.ArrayType(T.DoubleType()))])


def _score(model):
    m = model.value
    encoder, number = SubwordEncoder(m.json, lower=True, punctuation=False), TaskContext.get().partitionId() << 36

    def compute(texts: pa.Array) -> list:
        nonlocal number
        expected, expected_ends = m.expected(encoder, texts)
        first, which = encoder.words.first, encoder.which
        count, common = (x[which] for x in m.held_counts(np.array(encoder.keys, np.uint64)))
        rest = m.uncounted(expected, recent_share(which, first))
        add = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[first])
        rare = np.flatnonzero(~common)
        bounds = pa.array(np.searchsorted(rare, first), pa.int32())
        rows = number + np.arange(len(texts))
        number += len(texts)
        return [rows, np.diff(first), add(common).astype(np.int64), add(np.log10(count + 1)),
                add(np.where(common, np.log10(m.counted * count + rest), 0)) + np.log10(m.counted * m.ends + m.uncounted(expected_ends, 0.0)),
                pa.ListArray.from_arrays(bounds, pa.array(encoder.words.codes[rare].view(np.int64))), pa.ListArray.from_arrays(bounds, pa.array(rest[rare]))]
    return compute


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of the whole text, lower-cased: ``score`` by the model learned from the texts of
    ``training``, ``base_score`` by their smoothed word counts. ``n_tokens`` counts words and one end; ``n_known`` those
    that occur in ``training``, which has ``train_tokens``. Null texts count as empty: an end alone.
    """
    spark = docs.sparkSession
    texts = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(count_words(texts), "word-counts")
    model, least = fit(texts, counts, tokenizer, tokenizer_dir)
    words, ends, total = counts.count(), model.ends, model.total if model.ends else 0.0
    shared = spark.sparkContext.broadcast(model)
    parts = stored(add_text_columns(docs.select("doc_id", "text"), "text", list(PARTS), lambda: _score(shared), keep=["doc_id"]), "scores")
    rare = parts.select("row", F.explode(F.arrays_zip("rare", "rare_rest")).alias("x")).select("row", F.col("x.rare").alias("code"), F.col("x.rare_rest").alias("rest"))
    n = F.coalesce("n", F.lit(0))
    joined = rare.join(counts.where(F.col("n") < least).select("code", "n"), "code", "left").groupBy("row").agg(
        F.sum(F.log10(n + 1)).alias("more_logs"), F.sum((n > 0).cast("long")).alias("more_known"),
        F.sum(F.log10(F.lit(model.counted) * n + F.col("rest"))).alias("more"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    tokens = F.col("n_words") + 1
    return parts.join(joined, "row", "left").select(
        "doc_id", tokens.alias("n_tokens"), (F.col("n_known") + zero("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("count_logs") + zero("more_logs") + F.lit(float(np.log10(ends + 1))) - tokens * F.lit(float(np.log10(total + words + int(ends > 0) + 1)))).alias("base_score"),
        (F.col("score") + zero("more")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document; about a seventh of the documents is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, docs.where(remainder("doc_id", 7) != 2))
    return scores.select("doc_id", F.coalesce(remainder("doc_id", 7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
