"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.sources.tables import new_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written to a new folder of the cluster's shared work folder, and read from there."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def candidates(df: DataFrame, value: Column, among: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``value`` may be in the only column of ``among``: all that are, and few others; ``left_anti``: the rest.

    Every task gets a table of bits, one for the hash of each value. It never takes more than 16 MB, so with very many values more rows
    pass. A join after it gives the exact answer, but needn't move the rows that cannot match.
    """
    places = lambda c: (F.shiftrightunsigned(F.xxhash64(c), 44), F.xxhash64(c).bitwiseAND(63).cast("int"))
    word, bit = places(among[among.columns[0]])
    bits = among.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits"))
    word, bit = places(value)
    return df.join(F.broadcast(bits), (word == F.col("__word")) & (F.getbit("__bits", bit) == 1), how)


def _to_least(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Link each node's given neighbours (and the node itself) to the least of them all."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return (moved.union(own) if keep_self else moved).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); a component is named after its least node.

    Alternates between linking each node's larger neighbours and its smaller ones to the least
    node around, until nothing changes: a number of rounds that grows with the logarithm of the longest
    path. Minima are combined before the shuffle, so a node with very many edges is no hot spot.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = stored(_to_least(large, keep_self=True), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
