"""Least squares on Spark: one aggregate of moments, a tiny solve on the driver.

The design matrix never leaves the executors. A single aggregate returns
X'X, X'y, y'y and n (a (k+1)^2 table), the coefficients are solved from it,
and residual statistics come from a second pass that evaluates the fitted
line as a column expression. Tail probabilities of the t and F
distributions use the regularized incomplete beta function.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.operators.ordinal import exact_quantiles


# ---- distributions ---------------------------------------------------------------

def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b), from the mathematics library that comes with Spark."""
    jvm = SparkContext.getOrCreate()._jvm
    return float(jvm.org.apache.commons.math3.special.Beta.regularizedBeta(float(x), float(a), float(b)))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with df degrees of freedom."""
    if t is None or df <= 0 or not math.isfinite(t):
        return float("nan") if t is None else 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# ---- fitting -----------------------------------------------------------------------

def moment_aggregates(y: str, xs: list[str]) -> list[Column]:
    """Sums needed for the normal equations of y on an intercept and xs."""
    terms = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    for i, a in enumerate(terms):
        aggs.append(F.sum(a * F.col(y)).alias(f"xy_{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.sum(a * terms[j]).alias(f"xx_{i}_{j}"))
    return aggs


class OlsFit:
    """Coefficients of an OLS fit solved from aggregated moments (intercept first)."""

    def __init__(self, xs: list[str], n: int, xtx: np.ndarray, xty: np.ndarray, yy: float):
        self.xs = xs
        self.n = n
        self.xtx = xtx
        self.xty = xty
        self.yy = yy
        k = len(xs) + 1
        self.ok = n > k and np.linalg.matrix_rank(xtx, tol=1e-10 * max(1.0, float(np.abs(xtx).max()))) == k
        self.beta = np.linalg.solve(xtx, xty) if self.ok else None

    @property
    def df(self) -> int:
        return self.n - len(self.xs) - 1

    def prediction(self) -> Column:
        """b0 + sum(bi * xi) as a column; null when any predictor is null."""
        if self.beta is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.beta[0]))
        for b, x in zip(self.beta[1:], self.xs):
            expr = expr + F.lit(float(b)) * F.col(x)
        return expr


def fit_ols(df: DataFrame, y: str, xs: list[str]) -> OlsFit:
    """Fit y ~ 1 + xs over the complete rows of ``df`` with one distributed aggregate."""
    complete = df.where(F.col(y).isNotNull())
    for x in xs:
        complete = complete.where(F.col(x).isNotNull())
    row = complete.agg(*moment_aggregates(y, xs)).first()
    k = len(xs) + 1
    n = int(row["n"])
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    if n > 0:
        for i in range(k):
            xty[i] = row[f"xy_{i}"]
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    return OlsFit(xs, n, xtx, xty, float(row["yy"] or 0.0))


def coefficient_rows(fit: OlsFit, sse: float | None, names: list[str]) -> list[tuple]:
    """(term, estimate, std_error, t_value, p_value) rows; all null if the fit is undefined."""
    if not fit.ok or sse is None or fit.df <= 0:
        return [(nm, None, None, None, None) for nm in names]
    sigma2 = sse / fit.df
    cov = sigma2 * np.linalg.inv(fit.xtx)
    out = []
    for i, nm in enumerate(names):
        est = float(fit.beta[i])
        se = float(math.sqrt(cov[i, i])) if cov[i, i] > 0 else float("nan")
        t = est / se if se and math.isfinite(se) and se > 0 else None
        p = t_two_sided_p(t, fit.df) if t is not None else None
        out.append((nm, est, se if math.isfinite(se) else None, t, p))
    return out


def residual_summary(df: DataFrame, fit: OlsFit, y: str, want_quantiles: bool = True) -> dict:
    """SSE and SST in one pass over the complete rows, and exact residual quantiles
    (linear interpolation) from a distributed ranking."""
    complete = df.where(F.col(y).isNotNull())
    for x in fit.xs:
        complete = complete.where(F.col(x).isNotNull())
    r = complete.select(F.col(y).cast("double").alias("y"), (F.col(y) - fit.prediction()).alias("e"))
    row = r.agg(F.sum(F.col("e") * F.col("e")).alias("sse"),
                F.var_pop("y").alias("var_y"),
                F.count(F.lit(1)).alias("n")).first()
    n = int(row["n"])
    sst = row["var_y"] * n if n else None
    q = exact_quantiles(r, "e", [0.0, 0.25, 0.5, 0.75, 1.0]) if want_quantiles else None
    return {"sse": row["sse"], "sst": sst, "n": n, "q": q}
