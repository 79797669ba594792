"""Toxicity by weak supervision.

Many voters each look for one sign in a text: whole words of an insult lexicon, words that begin like one,
several insults at once, and words or word beginnings that mark the toxic ones among labelled documents. The
person who labelled a document is a voter too. A generative model of the votes estimates how often each voter speaks
up in toxic and in other texts of a language, and which voters repeat each other. Its posterior probabilities are the
labels that a linear classifier is trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.labelled import distinct_features, logistic, remainder, training_features
from turnstile.llm.words import add_text_columns, split_words
from turnstile.sources.tables import read_table

#: Insults in English, German, French and Spanish.
INSULTS = {
    "mind": ["idiot", "moron", "stupid", "dumb", "imbecile", "fool", "dumm", "trottel", "stupide", "imbécile", "estúpido", "tonto"],
    "worth": ["loser", "worthless", "pathetic", "useless", "failure", "versager", "wertlos", "minable", "inútil", "patético"],
    "filth": ["scum", "trash", "garbage", "disgusting", "filthy", "vile", "abschaum", "dreck", "ordure", "dégoûtant", "basura", "asqueroso"],
    "ridicule": ["clown", "freak", "creep", "jerk", "witzfigur", "bouffon", "payaso"],
}
#: Frequent words that tell the languages apart.
LANGUAGES = [
    ["the", "and", "of", "to", "is", "that", "was", "for", "with", "you"],
    ["der", "die", "und", "das", "nicht", "ist", "ein", "mit", "den", "sch"],
    ["le", "les", "et", "des", "est", "une", "dans", "pour", "qui", "du"],
    ["el", "los", "y", "que", "las", "por", "una", "con", "para", "del"],
]
#: Most labelled documents that voters and classifier are fitted on.
TRAINING_DOCUMENTS = 8000
#: Most voters drawn from labelled documents, and most features of the classifier.
VOTERS, FEATURES = 200, 600
#: Documents and log odds from which a word or word beginning may vote, and from which it is a feature.
VOTER_SIGN, FEATURE_SIGN = (5, 3.5), (3, 2.5)
#: A toxic text that is missed counts as much as this many others that are flagged.
MISSED = 4
#: Correlation within a class from which voters count as repeating each other.
CORRELATED = 0.5
#: Word beginnings of these many bytes are features, besides whole words.
BEGINNINGS = (4, 6)
_SIZE = 1 << 31


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashed words and word beginnings of all texts, the text of each, and the number of texts."""
    words = split_words(texts)
    owner, codes, owners = words.owner(), [words.codes], [words.owner()]
    for k, n in enumerate(BEGINNINGS):
        long = np.flatnonzero(words.ends - words.starts > n)
        codes.append(words.fingerprints(words.starts[long], words.starts[long] + n) + np.uint64(k + 1))
        owners.append(owner[long])
    return (np.concatenate(codes) >> np.uint64(33)).astype(np.int64), np.concatenate(owners), len(texts)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, owner, n = word_features(texts)
    return distinct_features(owner, codes, n, _SIZE)


def telling(weight: np.ndarray, features: np.ndarray, first: np.ndarray, most: int, least: tuple[int, float]) -> np.ndarray:
    """Features commoner where ``weight`` (0 to 1, by document) is high, the most telling first.

    ``least``: documents of that kind that have the feature, and its log odds.
    """
    owner = np.repeat(np.arange(len(weight)), np.diff(first))
    codes, which = np.unique(features, return_inverse=True)
    high, low = np.bincount(which, weight[owner], len(codes)), np.bincount(which, 1 - weight[owner], len(codes))
    odds = np.log((high + 0.5) / (weight.sum() + 1)) - np.log((low + 0.5) / ((1 - weight).sum() + 1))
    good = np.flatnonzero((high >= least[0]) & (odds > least[1]))
    return codes[good[np.argsort(-odds[good] * np.sqrt(high[good]), kind="stable")][:most]]


def presence(columns: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Matrix of documents by ``columns``: 1 where a document has the feature."""
    order = np.argsort(columns)
    at = np.minimum(np.searchsorted(columns, features, sorter=order), max(len(columns) - 1, 0))
    hit = columns[order][at] == features if len(columns) else np.zeros(len(features), bool)
    out = np.zeros((len(first) - 1, len(columns)), np.float32)
    out[np.repeat(np.arange(len(first) - 1), np.diff(first))[hit], order[at[hit]]] = 1
    return out


def votes(y: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Matrix of documents by voters: lexicon groups, patterns, and signs learned from labels ``y``."""
    groups = []
    for insults in INSULTS.values():
        codes, _, _ = word_features(pa.array(insults))
        begin = len(codes) - sum(len(w.encode()) > BEGINNINGS[-1] for w in insults)  # the longest beginnings come last
        groups += [presence(np.unique(c), features, first).max(1, initial=0) for c in (codes[:len(insults)], codes[begin:])]
    several = (sum(groups[::2]) >= 2).astype(np.float32)
    learned = presence(telling((y > 0).astype(float), features, first, VOTERS, VOTER_SIGN), features, first)
    return np.column_stack([*groups, several, learned])


def languages(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of the language that most of a text's frequent words belong to."""
    return np.argmax([presence(np.unique(word_features(pa.array(w))[0]), features, first).sum(1) for w in LANGUAGES], axis=0)


def label_model(seen: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes, which are 1 or (silence) 0.

    Expectation maximization of a model with two classes, where each voter speaks up with a probability of its own in
    each. Correlations that remain within the classes are then estimated, each voter's evidence is divided by the
    number of voters that it amounts to, and the model is fitted again. Silence counts as evidence, so all rows should
    be ones that the voters could judge, such as texts of one language.
    """
    seen = seen.astype(np.float64)
    share, posterior = np.ones(seen.shape[1]), np.clip(seen.sum(1) / 3, 0.01, 0.95)
    for last in (False, True):
        for _ in range(rounds):
            total = np.array([(1 - posterior).sum(), posterior.sum()]) + 1
            rate = np.clip(np.stack(((1 - posterior) @ seen + 0.02, posterior @ seen + 0.05)) / total[:, None], 1e-4, 1 - 1e-4)
            spoke, silent = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
            posterior = logistic(seen @ (share * (spoke - silent)) + share @ silent + np.log(total[1] / total[0]))
        if not last:
            rest = seen - np.outer(1 - posterior, rate[0]) - np.outer(posterior, rate[1])
            spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
            correlation = rest.T @ rest / len(rest) / np.outer(spread, spread)
            share = 1 / np.where(correlation > CORRELATED, correlation, 0).sum(0).clip(1)
    return posterior


@dataclass
class SignModel:
    """Logistic model over the presence of a few words and word beginnings (sorted codes)."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, owner, n = word_features(texts)
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, features), len(self.codes) - 1)
            hits = np.unique(np.stack((owner, at), 1)[self.codes[at] == features], axis=0)
        else:
            hits = np.zeros((0, 2), np.int64)
        return logistic(np.bincount(hits[:, 0], self.weights[hits[:, 1]] if len(hits) else None, n) + self.bias)


def fit(y: np.ndarray, features: np.ndarray, first: np.ndarray) -> SignModel:
    """Classifier of posterior labels; without documents it knows no signs."""
    if not len(y):
        return SignModel(np.zeros(0, np.int64), np.zeros(0), -3.0)
    seen, language, posterior = np.column_stack((votes(y, features, first), y > 0)), languages(features, first), np.zeros(len(y))
    for k in np.unique(language):
        posterior[language == k] = label_model(seen[language == k])
    codes = np.sort(telling(posterior, features, first, FEATURES, FEATURE_SIGN))
    x = np.column_stack((presence(codes, features, first), np.ones(len(y), np.float32))).astype(float)
    w = np.zeros(x.shape[1])
    w[-1] = -3.0
    ridge, cost = np.full(len(w), 0.1), 1 + (MISSED - 1) * posterior
    ridge[-1] = 1e-3
    for _ in range(25):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (cost * p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (cost * (posterior - p)) - ridge * w)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return SignModel(codes, w[:-1], float(w[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, out: str = "score", most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add the probability that a whole text is toxic.

    ``labels`` (doc_id, toxic 0 or 1) teach some of the voters; nothing but texts is seen by the model. Null and empty
    texts get the score of a text without signs. Without labels no text has any. A column named ``out`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*training_features(docs, labels, "toxic", most, distinct_words)))
    return add_text_columns(docs, "text", [T.StructField(out, T.DoubleType())], lambda: lambda texts: [model.value.scores(texts)])


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(remainder("doc_id", 5) != 0)
    return score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
