"""Approximate nearest neighbours by cross-polytope hashing.

Each of several tables turns a unit vector with a fast pseudo-rotation (random signs and a Hadamard
transform, three times) and files it under the nearest signed axis. A query looks into the axes nearest to
it, and the vectors found there are ranked by their exact inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.components import stored
from turnstile.llm.words import column
from turnstile.operators.pages import ensure_workers_can_import
from turnstile.sources.tables import read_table

#: Tables, and axes that a query looks into in each.
TABLES, PROBES = 16, 12
#: Most vectors, and most queries, of a bucket handled together (on average).
BLOCK = 16384


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, h = x.shape[1], 1
    while h < n:
        y = x.reshape(len(x), n // (2 * h), 2, h)
        x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), 2).reshape(len(x), n)
        h *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """For each vector and table, numbers of the ``probes`` signed axes nearest to it, nearest first."""
    width = 1 << int(vectors.shape[1] - 1).bit_length()
    unit = np.zeros((len(vectors), width))
    # scaled first by the largest component, so that squares neither overflow nor vanish
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    unit[:, :vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    signs = np.random.default_rng(5).choice([-1.0, 1.0], (tables, 3, width))
    out = np.zeros((len(vectors), tables, probes), np.int32)
    for t in range(tables):
        turned = unit
        for s in signs[t]:
            turned = hadamard(turned * s)
        both = np.concatenate((turned, -turned), 1)
        out[:, t] = np.argsort(-both, 1, kind="stable")[:, :probes] + t * 2 * width
    return out


def _filed(tables: int, probes: int, size: int):
    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                axes = nearest_axes(part.column("vector").flatten().to_numpy().reshape(-1, size), tables, min(probes, 2 * size))
                at = np.where(part.column("is_query").to_numpy(zero_copy_only=False), axes[0].size if len(axes) else 0, 0)
                asked = axes.reshape(len(axes), -1)[at > 0].ravel()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(axes[:, :, 0]), pa.list_(pa.int32())), pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(at))), pa.int32()), pa.array(asked, pa.int32()))], [*part.schema.names, "bucket", "asked"])
    return run


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """The k vectors with the largest inner product for each query: its id, their ids and products.

    A matrix product finds the k-th largest; the final products are summed in one order everywhere, so that
    equal vectors tie exactly, in all blocks.
    """
    out = []
    for lo in range(0, len(queries), 256):
        products = queries[lo:lo + 256] @ vectors.T
        products[query_ids[lo:lo + 256, None] == ids] = -np.inf
        least = -np.partition(-products, k - 1, 1)[:, k - 1] if len(ids) > k else np.full(len(products), -np.inf)
        for row, q, own, low in zip(products, queries[lo:lo + 256], query_ids[lo:lo + 256], least, strict=True):
            near = np.flatnonzero((row >= low - 1e-9 * max(1, abs(low) if np.isfinite(low) else 1)) & (row > -np.inf))
            exact = (vectors[near] * q).sum(1)
            order = np.lexsort((ids[near], -exact))[:k]
            out.append((own, ids[near][order], exact[order]))
    return out


FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("found", T.ArrayType(T.StructType([
    T.StructField("far", T.DoubleType()), T.StructField("vec_id", T.LongType())])))])


def _rank(k: int, size: int):
    kind = pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        rows = best(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k) if asks.any() and not asks.all() else []
        return pa.table({"query_id": pa.array([q for q, _, _ in rows], pa.int64()), "found": pa.array(
            [[{"far": -s, "vec_id": i} for i, s in zip(found.tolist(), score.tolist(), strict=True)] for _, found, score in rows], pa.list_(kind))})
    return run


def _search(filed: DataFrame, asked: DataFrame, k: int, size: int) -> DataFrame:
    """Best candidates of each query from each bucket it looks into. Buckets are cut into blocks of both kinds."""
    rows = filed.select(F.explode("bucket").alias("bucket"), "vec_id", "vector")
    # at most 2 * tables * width rows
    blocks = F.broadcast(rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
                         .join(asked.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "bucket"))

    def placed(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine, all_others = F.pmod(F.xxhash64("vec_id"), own).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(blocks, "bucket").select("bucket", mine.alias(own[:-1]), all_others.alias(other[:-1]), "vec_id", "vector", F.lit(asks).alias("asks"))

    units = placed(rows, "blocks", "query_blocks", False).unionByName(placed(asked, "query_blocks", "blocks", True))
    return units.groupBy("bucket", "block", "query_block").applyInArrow(_rank(k, size), FOUND)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank from 1, vec_id and score, the inner product.

    ``queries``: which rows of ``vectors`` are queries. The largest inner products are nearest, ties go to the
    smaller id. Repeated rows count once. Null and zero vectors, those with null or non-finite components, of another
    length than most, or without an id take no part. Tables and probes were set for a recall over 0.9 on vectors of
    similar length with neighbours at large angles; a query for which the tables hold fewer than k vectors is
    compared with all of them.
    """
    ensure_workers_can_import(vectors.sparkSession)
    own = column(vectors, vector).cast("array<double>")
    valid = vectors.select(column(vectors, vec_id).cast("long").alias("vec_id"), own.alias("vector"), F.coalesce(queries, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)).distinct()
    common = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 1
    schema = T.StructType([*valid.schema, T.StructField("bucket", T.ArrayType(T.IntegerType())), T.StructField("asked", T.ArrayType(T.IntegerType()))])
    filed = stored(valid.where(F.size("vector") == size).mapInArrow(_filed(tables, probes, size), schema), "vectors")
    asked = filed.where("is_query").select(F.explode("asked").alias("bucket"), "vec_id", "vector")

    def merged(found: DataFrame) -> DataFrame:
        # the same vector, found in several tables, has the same score each time and so stands side by side
        ranked = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
        once = F.filter("found", lambda x, i: (i == 0) | (x["vec_id"] != F.get("found", i - 1)["vec_id"]))
        return ranked.select("query_id", F.slice(once, 1, k).alias("found"))

    near = stored(merged(_search(filed, asked, k, size)), "neighbours")
    short = filed.where("is_query").join(near.where(F.size("found") >= k), F.col("vec_id") == F.col("query_id"), "left_anti")
    whole = filed.withColumn("bucket", F.slice("bucket", 1, 1))
    width = 2 * (1 << int(size - 1).bit_length())
    rest = merged(_search(whole, short.select(F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bucket"), "vec_id", "vector"), k, size))
    return near.where(F.size("found") >= k).union(rest).select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
