"""Trend curves behind the dashboard charts, smoothed with LOESS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.loess import loess
from turnstile.plans.fact import fact_source, fact_with_conference


def retention_series(fact: DataFrame) -> DataFrame:
    """Points of every retention chart: national means, conference means and team series."""
    national = (fact.groupBy("season_start").agg(F.avg("retention").alias("y"))
                .select(F.lit("national").alias("series_kind"), F.lit(None).cast("string").alias("series"),
                        F.col("season_start").alias("x"), "y"))
    conference = (fact.where(F.col("conference").isNotNull())
                  .groupBy("conference", "season_start").agg(F.avg("retention").alias("y"))
                  .select(F.lit("conference").alias("series_kind"), F.col("conference").alias("series"),
                          F.col("season_start").alias("x"), "y"))
    team = fact.select(F.lit("team").alias("series_kind"), F.col("team").alias("series"),
                       F.col("season_start").alias("x"), F.col("retention").alias("y"))
    return national.unionByName(conference).unionByName(team)


def retention_trend_curves(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Smoothed retention trends: national, per conference and per team (80 points each)."""
    pts = retention_series(fact_with_conference(spark, tables_dir, fact, teams))
    return loess(pts, ["series_kind", "series"]).select("series_kind", "series", "idx", "x", "fitted")


def roster_size_trend_curve(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Smoothed trend of national average roster size by season."""
    f = fact_source(spark, tables_dir, fact)
    pts = f.groupBy("season_start").agg(F.avg("roster_size").alias("y")).select(
        F.lit(1).alias("series"), F.col("season_start").alias("x"), "y")
    return loess(pts, ["series"]).select("idx", "x", "fitted")
