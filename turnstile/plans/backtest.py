"""How well win share can be forecast: every season is predicted from earlier seasons only.

Three forecasts compete: the mean of the earlier win shares, the linear win model, and a random forest on the same
measures. The sums behind the first two run on from season to season, so one aggregate over the rows serves all of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators.regression import OlsFit, moment_aggregates
from turnstile.plans.model import PREDICTORS, SEED, model_rows
from turnstile.sources.tables import new_folder, read_versioned, replace_table, written

TARGET = "win_pct"
#: Rows of earlier seasons that a season needs at least: one more than the linear model has coefficients.
MIN_TRAINING = len(PREDICTORS) + 2
TREES, DEPTH = 50, 5
#: Training rows of one partition of the forest, whatever the cluster, so that the same rows give the same forest.
FOREST_BLOCK = 200_000


def earlier_moments(rows: DataFrame) -> list:
    """Per season, the regression moments, mean and range of win share over all earlier seasons (one row each)."""
    per = rows.groupBy("season_start").agg(*moment_aggregates(TARGET, PREDICTORS), F.min(TARGET).alias("low"), F.max(TARGET).alias("high"))
    # One row per season here, so a single ordered window is bounded by the calendar.
    before = Window.orderBy("season_start").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(c).over(before).alias(c) for c in per.columns if c not in ("season_start", "low", "high")]
    return per.select("season_start", *sums, F.min("low").over(before).alias("low"), F.max("high").over(before).alias("high")).collect()


def linear_coefficients(moments) -> list[float | None]:
    """Intercept and slopes of the least-squares fit behind one row of moments; all None if predictors are collinear."""
    k = len(PREDICTORS) + 1
    xtx = np.array([[moments[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
    scale = np.sqrt(np.diag(xtx))
    if not scale.all():
        return [None] * k
    # Columns of equal length make the test for collinear predictors independent of their units.
    fit = OlsFit(PREDICTORS, int(moments["n"]), xtx / np.outer(scale, scale), np.array([moments[f"xy_{i}"] for i in range(k)]) / scale, moments["yy"])
    return [float(b) for b in fit.beta / scale] if fit.ok else [None] * k


def forest_forecast(train: DataFrame, season: DataFrame, low: float, high: float, blocks: int, seed: int) -> DataFrame:
    """The rows of ``season`` with the mean prediction of many trees, each grown on a random sample of ``train``.

    Equal rows and seed give equal forests: rows are dealt and ordered by their key, and win shares are rounded to
    multiples of 1/8192, whose sums are exact in any order.
    """
    features = VectorAssembler(inputCols=PREDICTORS, outputCol="features")
    ordered = train.repartition(blocks, "team", "season").sortWithinPartitions("team", "season")
    label = (F.round(F.col(TARGET) * 8192) / 8192).alias("label")
    forest = RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=1.0, featureSubsetStrategy="2", minInstancesPerNode=3, seed=seed)
    model = forest.fit(features.transform(ordered).select("features", label))
    guess = F.least(F.greatest(F.col("prediction"), F.lit(low)), F.lit(high))
    return model.transform(features.transform(season)).select(*season.columns, guess.alias("predicted_forest"))


def backtest(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Forecasts of every row that has enough rows in earlier seasons; ``rows`` are read several times, so write them first.

    Columns: team, season, win_pct, trained (earlier rows), predicted_mean, predicted_linear (null if the measures
    were collinear), predicted_forest. One forest is grown per season; the number of seasons is set by the calendar.
    """
    parts = []
    for m in earlier_moments(rows):
        if (m["n"] or 0) < MIN_TRAINING:
            continue
        start = F.col("season_start")
        season = forest_forecast(rows.where(start < m["season_start"]), rows.where(start == m["season_start"]),
                                 m["low"], m["high"], 1 + m["n"] // FOREST_BLOCK, seed)
        b = [F.lit(c).cast("double") for c in linear_coefficients(m)]
        linear = sum((c * F.col(x) for c, x in zip(b[1:], PREDICTORS)), b[0])
        parts.append(season.select("team", "season", TARGET, F.lit(m["n"]).cast("bigint").alias("trained"),
                                   F.lit(m["xy_0"] / m["n"]).alias("predicted_mean"), linear.alias("predicted_linear"), "predicted_forest"))
    if not parts:
        return rows.sparkSession.createDataFrame([], "team string, season string, win_pct double, trained bigint, "
                                                     "predicted_mean double, predicted_linear double, predicted_forest double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error per model, for each season and (season null) over all of them."""
    models = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"predicted_{m}").alias("guess")) for m in ("mean", "linear", "forest")]))
    e = forecasts.select("season", TARGET, models.alias("m")).select("season", "m.model", (F.col(TARGET) - F.col("m.guess")).alias("e"))
    return (e.groupingSets([["season", "model"], ["model"]], "season", "model")
            .agg(F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.count("e").alias("rows")))


def win_model_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every season from earlier ones; writes the tables ``forecasts`` and ``forecast_errors`` under ``out_dir``.

    Returns the stored forecasts. Team-seasons without a win share or one of the three measures are left out.
    """
    out_dir = out_dir or new_folder(spark, "win-backtest")
    columns = ["team", "season", "season_start", TARGET, *PREDICTORS]
    replace_table(backtest(written(model_rows(spark, tables_dir).select(*columns).dropna(subset=[TARGET, *PREDICTORS]), "model-rows")), f"{out_dir}/forecasts")
    forecasts = read_versioned(spark, f"{out_dir}/forecasts")
    replace_table(forecast_errors(forecasts), f"{out_dir}/forecast_errors")
    return forecasts
