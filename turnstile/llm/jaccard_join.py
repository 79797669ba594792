"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Documents with the same set of shingles form one set, compared once. MinHash bands find sets that
might be similar; sets joined through common band values form candidate groups. Within a group,
MinHash values are compared a few at a time, and a pair is dropped once the posterior
probability that it reaches the threshold is negligible; what is left is verified on the shingles. Large
groups are cut into blocks, and each pair of blocks is one unit of work. Only counts of links and
enough links to connect each class leave a task, never all pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.components import candidates, connected_components, stored
from turnstile.llm.minhash import signatures
from turnstile.llm.words import add_text_columns, mix, shingles, split_words
from turnstile.sources.tables import read_table

#: Bands and values in each: two sets of similarity 0.8 share no band with a probability of 0.00005.
BANDS, ROWS = 25, 5
#: Sets compared with each other at once.
BLOCK = 256
#: Probability of reaching the threshold below which a pair is dropped.
TOLERANCE = 1e-5


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin."""
    codes, first = shingles(split_words(texts), size)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_ids(codes: np.ndarray, first: np.ndarray) -> pa.Array:
    """A fingerprint of each set; null for an empty one."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)))))
    ids = mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)
    return pa.array(ids, mask=np.diff(first) == 0)


def _sketch(texts: pa.Array, size: int) -> list:
    codes, first = shingle_sets(texts, size)
    values = signatures(codes, first, BANDS * ROWS).astype(np.uint64).reshape(len(texts), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(texts), 1), np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return [set_ids(codes, first), pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))]


def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest equal MinHash values of ``compared`` that leave a pair a chance.

    With every similarity equally likely beforehand, the posterior after m matches is a beta distribution,
    whose part above the threshold is this binomial sum.
    """
    chance, n = 0.0, compared + 1
    for m in range(compared + 1):
        chance += comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


def candidate_pairs(a: np.ndarray, b: np.ndarray, threshold: float, step: int = 25) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two signature matrices that survive the incremental comparison."""
    equal = np.zeros((len(a), len(b)), np.int16)
    for k in range(step):
        equal += a[:, k][:, None] == b[:, k][None, :]
    i, j = np.nonzero(equal >= least_matches(step, threshold))
    matches = equal[i, j].astype(np.int64)
    for lo in range(step, a.shape[1], step):
        matches += (a[i, lo:lo + step] == b[j, lo:lo + step]).sum(1)
        alive = matches >= least_matches(min(lo + step, a.shape[1]), threshold)
        i, j, matches = i[alive], j[alive], matches[alive]
    return i, j


def common_shingles(sets_a: list[np.ndarray], sets_b: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of common elements of every set of one list with every set of the other."""
    flat_a, flat_b = np.concatenate(sets_a), np.concatenate(sets_b)
    shared = np.intersect1d(flat_a, flat_b)
    out = np.zeros((len(sets_a), len(sets_b)), np.float32)
    at = []
    for flat, sets in ((flat_a, sets_a), (flat_b, sets_b)):
        where = np.minimum(np.searchsorted(shared, flat), max(len(shared) - 1, 0))
        inside = shared[where] == flat if len(shared) else np.zeros(len(flat), bool)
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[inside]
        order = np.argsort(where[inside], kind="stable")
        at.append((where[inside][order], rows[order], len(sets)))
    for lo in range(0, len(shared), columns):
        part = []
        for where, rows, n in at:
            s = slice(*np.searchsorted(where, [lo, lo + columns]))
            m = np.zeros((n, min(columns, len(shared) - lo)), np.float32)
            m[rows[s], where[s] - lo] = 1
            part.append(m)
        out += part[0] @ part[1].T
    return out


def similar_pairs(sets_a: list, sets_b: list, signatures_a: np.ndarray, signatures_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets whose Jaccard similarity is at least ``threshold``."""
    i, j = candidate_pairs(signatures_a, signatures_b, threshold)
    if not len(i):
        return i, j
    own, other = np.unique(i), np.unique(j)
    common = common_shingles([sets_a[k] for k in own], [sets_b[k] for k in other])[np.searchsorted(own, i), np.searchsorted(other, j)]
    union = np.array([len(s) for s in sets_a])[i] + np.array([len(s) for s in sets_b])[j] - common
    real = common >= threshold * union - 1e-6
    return i[real], j[real]


LINK = "set_id long, links long, neighbour long"


def _compare(threshold: float, size: int):
    """Links within one unit of work: each set's number of linked documents, and links that connect them."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        first_block, second_block = key[1].as_py(), key[2].as_py()
        table = table.combine_chunks()
        ids, once = np.unique(table.column("set_id").to_numpy(), return_index=True)
        table = table.take(once)
        codes, first = shingle_sets(table.column("text").combine_chunks(), size)
        sets = [codes[first[k]:first[k + 1]] for k in range(len(ids))]
        values, copies = signatures(codes, first, BANDS * ROWS), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        a, b = np.flatnonzero(block == first_block), np.flatnonzero(block == second_block)
        if not len(a) or not len(b):
            return pa.table({c: pa.array([], pa.int64()) for c in ("set_id", "links", "neighbour")})
        i, j = similar_pairs([sets[k] for k in a], [sets[k] for k in b], values[a], values[b], threshold)
        i, j = a[i], b[j]
        if first_block == second_block:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        # the least linked neighbour of each, and of those in turn, connects what is connected here
        root = np.arange(len(ids))
        while len(i):
            low = np.minimum(root[i], root[j])
            new = root.copy()
            np.minimum.at(new, root[i], low)
            np.minimum.at(new, root[j], low)
            new = new[new]
            if (new == root).all():
                break
            root = new[root]
        linked = links > 0
        return pa.table({"set_id": ids[linked], "links": links[linked].astype(np.int64), "neighbour": ids[root[linked]]})
    return run


def linked_sets(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> tuple[DataFrame, DataFrame]:
    """Sets of shingles and their links.

    Returns each document's (doc_id, set_id), and for every set that several documents have or that is
    similar to another: (set_id, component, class_id, links), ``links`` being the number of other documents that
    a document with this set is linked to, and ``class_id`` the least id of all connected documents.
    """
    fields = [T.StructField("set_id", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    sketches = stored(add_text_columns(docs, "text", fields, lambda: lambda texts: _sketch(texts, size), keep=["doc_id"]), "sketches")
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    sets = stored(sets, "sets")
    keys = sets.select("set_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("set_id").alias("v"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(keys.join(shared, "band").select(F.col("set_id").alias("u"), "v"))
    groups = stored(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")), "groups")
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(blocks, "group").join(sets.select("set_id", "doc_id", "copies"), "set_id")
               .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")))
    members = stored(members, "members")
    texts = docs.select(F.col("doc_id").alias("__id"), "text")
    texts = candidates(texts, F.col("__id"), members.select("doc_id"))
    units = (members.join(texts, F.col("doc_id").eqNullSafe(F.col("__id")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "set_id", "copies", "block", "text"))
    own = lambda: lambda part: [set_ids(*shingle_sets(part, size))]
    units = add_text_columns(units, "text", [T.StructField("own_id", T.LongType())], own).where("own_id = set_id")
    links = stored(units.groupBy("group", "one", "two").applyInArrow(_compare(threshold, size), LINK), "links")
    classes = connected_components(links.select(F.col("set_id").alias("u"), F.col("neighbour").alias("v")))
    linked = (sets.select("set_id", "doc_id", "copies")
              .join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
              .where("copies > 1 or links is not null")
              .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return sketches.select("doc_id", "set_id"), stored(linked.join(least, "component").select(
        "set_id", "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "linked")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """One row for each document: doc_id, class_id, n_links.

    Linked are documents whose sets of ``size``-word shingles have a Jaccard similarity of ``threshold`` or more; a
    text with fewer words is one shingle. ``n_links`` counts the other documents linked to this one.
    ``class_id`` is the least doc_id of all that are connected through links, its own if there are none.
    Null texts and texts without words have no links. Repeated rows are documents of their own.
    """
    rows, linked = linked_sets(docs, threshold, size)
    return rows.join(linked, "set_id", "left").select(
        "doc_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The documents without near-duplicates: of each class, one with the least doc_id stays; columns as before.

    What goes is found among ids alone. Documents that aren't concerned pass without being moved.
    """
    rows, linked = linked_sets(docs, threshold, size)
    classed = rows.join(linked.select("set_id", "component", "class_id"), "set_id")
    dropped = stored(classed.where("not (doc_id <=> class_id)").select(F.col("doc_id").alias("__id"), F.col("set_id").alias("__set")).distinct(), "dropped")
    # Where several rows have the least id of a class, one of them stays.
    again = classed.where("doc_id <=> class_id").groupBy("component").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("__id"), F.collect_set("set_id").alias("sets")).where("n > 1")
    again = stored(again.select("component", "__id", F.explode("sets").alias("__set")), "repeated")
    concerned = stored(dropped.select("__id").union(again.select("__id")), "concerned")
    named = add_text_columns(candidates(docs, F.col("doc_id"), concerned), "text", [T.StructField("__set_id", T.LongType())],
                             lambda: lambda texts: [set_ids(*shingle_sets(texts, size))])
    kept = named.join(dropped, F.col("__set_id").eqNullSafe(F.col("__set")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left_anti")
    if not again.isEmpty():
        joined = kept.join(again.select("component", "__set"), F.col("__set_id") == F.col("__set"), "left")
        kept = joined.where("component is null").unionByName(joined.where("component is not null").dropDuplicates(["component"]))
    return candidates(docs, F.col("doc_id"), concerned, "left_anti").union(kept.select(docs.columns))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
