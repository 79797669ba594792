"""Exact global positions without a single-task window.

``Window.orderBy(...)`` with no partition runs the whole table through one
task. Here the table is range-partitioned on the order, each partition
numbers its own rows and writes them, and a per-partition count table (one row per
partition, so its size is bounded by the partition count) supplies the
offsets through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.tables import new_folder


def add_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal",
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) so that
    re-running a lost task gives every row the same position.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(max(1, n), *cols).sortWithinPartitions(*cols)
    # Range partitioning samples its input, so a second shuffle of the same rows may cut them elsewhere.
    # The numbered rows are written once, and both the counts and the offsets refer to that copy.
    path = new_folder(spark, "ordinal")
    (ranged.withColumn("__part", F.spark_partition_id())
     .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part")
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__offset") + F.col("__local") + 1)
            .drop("__part", "__local", "__offset"))


def attach_by_position(left: DataFrame, left_order: list, right: DataFrame, right_order: list,
                       name: str = "ordinal") -> DataFrame:
    """Give the k-th row of ``left`` the columns of the k-th row of ``right`` (null where right is short)."""
    lpos = add_ordinal(left, left_order, name)
    rpos = add_ordinal(right, right_order, name)
    return lpos.join(rpos, name, "left")


def rank_within(df: DataFrame, groups: list[str], value: str, keys: list[str], name: str = "rank") -> DataFrame:
    """Add 1 plus the number of rows of the same group with a greater value; equal values share a rank.

    Groups may hold any number of rows: positions come from :func:`add_ordinal`, so a group spreads over many tasks.
    ``keys`` identify a row. Rows with a null value have a null rank.
    """
    placed = add_ordinal(df.where(F.col(value).isNotNull()), [*groups, F.desc(value), *keys], "__pos")
    starts = placed.groupBy(*groups).agg(F.min("__pos").alias("__start"))
    ties = placed.groupBy(*groups, value).agg(F.min("__pos").alias("__first"))
    ranked = (placed.join(ties, [*groups, value]).join(starts, groups)
              .select(*df.columns, (F.col("__first") - F.col("__start") + 1).alias(name)))
    return ranked.unionByName(df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("bigint")))


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of a column with linear interpolation between order statistics.

    Values are ranked with :func:`add_ordinal` (range-partitioned, so no task
    holds the whole column) and only the two order statistics around each
    requested position come back to the driver.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    n = vals.count()
    if n == 0:
        return [None] * len(probs)
    spots = []
    for p in probs:
        h = (n - 1) * p
        lo = int(h)
        spots.append((lo + 1, min(lo + 2, n), h - lo))
    needed = sorted({r for lo, hi, _ in spots for r in (lo, hi)})
    ranked = add_ordinal(vals, ["v"], "__rank")
    got = {r["__rank"]: r["v"] for r in ranked.where(F.col("__rank").isin(needed)).collect()}
    return [got[lo] + frac * (got[hi] - got[lo]) for lo, hi, frac in spots]
