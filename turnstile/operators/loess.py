"""Local quadratic regression (LOESS) trend curves as a Spark job.

The points of a series are gathered into one array, and a grid of evaluation
points x0 spans its range. For each x0 the bandwidth h is the q-th smallest
distance with q = floor(span * n), tricube weights (1 - (d/h)^3)^3 apply for
d < h, and the weighted least-squares quadratic in (x - x0) is solved from eight
weighted sums in closed form. Its value at x0 is the fitted value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def loess(points: DataFrame, keys: list[str], x: str = "x", y: str = "y",
          span: float = 0.75, grid: int = 80) -> DataFrame:
    """Smoothed curve per series: keys, idx (0..grid-1), x (the grid value), fitted.

    The only rows are the points and the curve's own; a series should fit in one row, as yearly ones do.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    series = (points.where(xs.isNotNull() & ys.isNotNull()).groupBy(*keys)
              .agg(F.collect_list(F.struct(xs.alias("x"), ys.alias("y"))).alias("points"), F.min(xs).alias("lo"), F.max(xs).alias("hi")))
    step = (F.col("hi") - F.col("lo")) / F.lit(max(grid - 1, 1))
    at = series.select(*keys, "points", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("idx")).select(
        *keys, "idx", "points", F.when(F.col("idx") == grid - 1, F.col("hi")).otherwise(F.col("lo") + F.col("idx") * step).alias("x0"))
    q = F.floor(F.size("points") * F.lit(span)).cast("int")
    distances = F.array_sort(F.transform("points", lambda p: F.abs(p["x"] - F.col("x0"))))
    near = at.withColumn("h", F.when(q >= 1, F.get(distances, q - 1)))

    def weighted(p: Column) -> Column:
        u = p["x"] - F.col("x0")
        w = F.when(F.abs(u) < F.col("h"), F.pow(F.lit(1.0) - F.pow(F.abs(u) / F.col("h"), 3), 3)).otherwise(F.lit(0.0))
        return F.struct(w.alias("w"), u.alias("u"), p["y"].alias("y"))

    def total(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.transform("terms", term), F.lit(0.0), lambda a, b: a + b)

    terms = near.withColumn("terms", F.transform("points", weighted))
    sums = terms.select(
        *keys, "idx", "x0", *[total(lambda p: p["w"] * F.pow(p["u"], F.lit(k))).alias(f"s{k}") for k in range(5)],
        *[total(lambda p: p["w"] * p["y"] * F.pow(p["u"], F.lit(k))).alias(f"t{k}") for k in range(3)],
        F.size(F.array_distinct(F.transform(F.filter("terms", lambda p: p["w"] > 0), lambda p: p["u"]))).alias("nd"))
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = (F.col(c) for c in ("t0", "t1", "t2"))
    quad = F.try_divide(_det3(t0, s1, s2, t1, s2, s3, t2, s3, s4), _det3(s0, s1, s2, s1, s2, s3, s2, s3, s4))
    line = F.try_divide(t0 * s2 - s1 * t1, s0 * s2 - s1 * s1)
    const = F.try_divide(t0, s0)
    fitted = (F.when(F.col("nd") >= 3, quad).when(F.col("nd") == 2, line)
              .when(F.col("nd") == 1, const))
    return sums.select(*keys, "idx", F.col("x0").alias("x"), fitted.alias("fitted"))
