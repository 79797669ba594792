"""The win-share model: stratified split, OLS fit, fit report and holdout predictions.

Win share of a team-season is regressed on three roster measures:
returning points share, returning minutes share and team experience. The
first and last seasons are left out (no previous season, a partial last one).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.ordinal import add_ordinal, exact_quantiles
from turnstile.operators.regression import coefficient_rows, f_upper_p, fit_ols, residual_summary
from turnstile.plans.fact import fact_source
from turnstile.sources.tables import ensure_checkpoint_dir, replace_table

PREDICTORS = ["pts_returning", "min_returning", "experience"]
TERMS = ["intercept"] + PREDICTORS
EDGE_SEASONS = ["2014-15", "2024-25"]
TRAIN_SHARE = 0.9
SEED = 123


def model_rows(spark: SparkSession, tables_dir: str, edge: list[str] = EDGE_SEASONS,
               fact: DataFrame | None = None) -> DataFrame:
    """Fact rows without the edge seasons (a null season would survive, as it is not listed)."""
    ensure_checkpoint_dir(spark)
    f = fact_source(spark, tables_dir, fact)
    return f.where(~F.coalesce(F.col("season").isin(edge), F.lit(False)))


def stratified_split(df: DataFrame, y: str = "win_pct", p: float = TRAIN_SHARE, seed: int = SEED,
                     keys: tuple[str, ...] = ("team", "season")) -> DataFrame:
    """Add ``bin`` (quartile interval of y, from 1) and ``in_training``.

    Breaks are the distinct values among min, quartiles and max (linear
    interpolation, exact, from a distributed ranking); intervals are
    right-closed and the first includes the minimum. Each bin trains exactly ceil(p * size) rows, chosen by a seeded
    hash of the keys, so the same input and seed always give the same split.
    Positions within a bin come from a distributed ordinal, not a per-bin window.
    """
    qs = exact_quantiles(df, y, [0.0, 0.25, 0.5, 0.75, 1.0])
    breaks = sorted({q for q in qs if q is not None})
    # bin = 1 + number of inner breaks (all but the first and last) below y
    below = F.lit(1)
    for b in breaks[1:-1]:
        below = below + F.when(F.col(y) > F.lit(b), 1).otherwise(0)
    with_bin = df.withColumn("bin", F.when(F.col(y).isNotNull(), below.cast("int")))
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    binned = with_bin.where(F.col("bin").isNotNull()).withColumn("__h", h)
    pos = add_ordinal(binned, ["bin", "__h", *keys], "__pos")
    sizes = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select("bin", "__size",
                          F.coalesce(F.sum("__size").over(
                              _preceding_bins()), F.lit(0)).alias("__start"))
    train = (pos.join(F.broadcast(starts), "bin")
             .withColumn("in_training",
                         (F.col("__pos") - F.col("__start")) <= F.ceil(F.col("__size") * F.lit(p)))
             .drop("__h", "__pos", "__size", "__start"))
    unbinned = with_bin.where(F.col("bin").isNull()).withColumn("in_training", F.lit(False))
    return train.unionByName(unbinned)


def _preceding_bins():
    from pyspark.sql import Window
    # One row per bin (at most four): a single ordered window here is bounded.
    return Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)


def coefficients_frame(spark: SparkSession, rows: DataFrame, y: str = "win_pct") -> DataFrame:
    """Coefficient table (term, estimate, std_error, t_value, p_value) of win share on the three roster measures."""
    fit = fit_ols(rows, y, PREDICTORS)
    sse = residual_summary(rows, fit, y, want_quantiles=False)["sse"] if fit.ok else None
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
                           T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType())])
    return spark.createDataFrame(coefficient_rows(fit, sse, TERMS), schema)


def fit_statistics_frame(spark: SparkSession, rows: DataFrame, y: str = "win_pct") -> DataFrame:
    """One-row fit summary: n, df, R squared, adjusted R squared, residual standard error, F test and residual quartiles."""
    fit = fit_ols(rows, y, PREDICTORS)
    k = len(PREDICTORS)
    n, df = fit.n, fit.n - k - 1
    vals = dict(r2=None, adj_r2=None, residual_se=None, f_stat=None, f_p_value=None,
                resid_min=None, resid_q1=None, resid_median=None, resid_q3=None, resid_max=None)
    if fit.ok and df > 0:
        s = residual_summary(rows, fit, y)
        sse, sst = s["sse"], s["sst"]
        r2 = 1.0 - sse / sst if sst else None
        vals["r2"] = r2
        if r2 is not None:
            vals["adj_r2"] = 1.0 - (1.0 - r2) * (n - 1) / df
            if r2 < 1.0:
                vals["f_stat"] = (r2 / k) / ((1.0 - r2) / df)
                vals["f_p_value"] = f_upper_p(vals["f_stat"], k, df)
        vals["residual_se"] = math.sqrt(sse / df)
        q = s["q"]
        for name, v in zip(["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"], q):
            vals[name] = float(v)
    schema = ("n bigint, df bigint, r2 double, adj_r2 double, residual_se double, f_stat double, "
              "f_p_value double, resid_min double, resid_q1 double, resid_median double, "
              "resid_q3 double, resid_max double")
    row = (n, df, vals["r2"], vals["adj_r2"], vals["residual_se"], vals["f_stat"], vals["f_p_value"],
           vals["resid_min"], vals["resid_q1"], vals["resid_median"], vals["resid_q3"], vals["resid_max"])
    return spark.createDataFrame([row], schema)


# ---- jobs over a folder of tables ------------------------------------------------

def win_model_stratified_split(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Seeded 90/10 train-holdout split of team-seasons by win-share quartile bins."""
    return stratified_split(model_rows(spark, tables_dir, fact=fact).checkpoint()).select("team", "season", "bin", "in_training")


def win_share_ols_coefficients(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Estimate, standard error, t and p of each term of the win-share regression (all rows)."""
    # Two passes (moments, then residuals) read the rows: checkpoint them once.
    return coefficients_frame(spark, model_rows(spark, tables_dir, fact=fact).checkpoint())


def win_share_ols_fit_statistics(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Residual quartiles, residual standard error, R squared and F test of the win-share regression."""
    return fit_statistics_frame(spark, model_rows(spark, tables_dir, fact=fact).checkpoint())


def win_model_train_and_predict(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Split, fit on the training rows, report the fit and predict the holdout rows.

    The split is checkpointed so the fit and the predictions see the same rows.
    When ``out_dir`` is given, coefficients, fit statistics and predictions are
    written there as tables.
    """
    split = stratified_split(model_rows(spark, tables_dir).checkpoint()).checkpoint()  # fit and predictions share it
    train = split.where(F.col("in_training"))
    fit = fit_ols(train, "win_pct", PREDICTORS)
    holdout = split.where(~F.col("in_training"))
    pred = holdout.select("team", "season", fit.prediction().alias("predicted_win_pct"))
    if out_dir is not None:
        replace_table(coefficients_frame(spark, train), f"{out_dir}/coefficients")
        replace_table(fit_statistics_frame(spark, train), f"{out_dir}/fit_statistics")
        replace_table(pred, f"{out_dir}/predictions")
    return pred
