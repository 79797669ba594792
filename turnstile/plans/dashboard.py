"""Data for the dashboard's charts: every mark with its position and hover text, and averages for chosen seasons.

Both jobs store the small team-season table once and read it for all of their charts and reports.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import percent_fixed, row_label, trimmed_number
from turnstile.plans.fact import conference_source, fact_source, fact_with_conference
from turnstile.plans.reports import (
    in_seasons,
    inner_season_bounds,
    roster_size_by_conference,
    roster_size_by_season,
    roster_size_by_team,
    scoped,
)
from turnstile.sources.tables import written

#: Seasons since players may change teams freely.
SINCE_RULE_CHANGE = ("2021-22", "2022-23", "2023-24", "2024-25")

#: Charts of win share: measure on the x axis and its label.
WIN_CHARTS = {
    "experience": ("experience", "Avg. Experience"),
    "minutes": ("min_returning", "% Min Returning"),
    "points": ("pts_returning", "% Pts Returning"),
}


def build_dashboard_points(spark: SparkSession, tables_dir: str, first: int = 2018, last: int = 2023,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """One row per mark of the six point and bar charts, with the text shown when the pointer rests on it.

    Three charts show average roster size (per season, per conference and season, per team), three show win share
    against experience and returning shares. Experience is drawn for seasons that start from ``first`` to ``last``,
    the shares for all but the first and last season, as in the fitted lines beside them. Marks without a position are left out.
    """
    fact = written(fact_source(spark, tables_dir, fact), "fact")
    teams = written(conference_source(spark, tables_dir, teams), "conferences")
    none = F.lit(None).cast("string")

    def sizes(chart: str, df: DataFrame, labels: list[tuple[str, str]], size_label: str) -> DataFrame:
        named = {c: F.col(c) if c in df.columns else none for c in ("conference", "team", "season")}
        x = F.col("season_start") if "season_start" in df.columns else F.lit(None)
        hover = row_label([*labels, (size_label, trimmed_number("avg_roster_size", 2))])
        return df.select(F.lit(chart).alias("chart"), *[v.alias(c) for c, v in named.items()], x.cast("double").alias("x"),
                         F.col("avg_roster_size").alias("y"), hover.alias("hover"))

    def win_mark(chart: str, shown: Column) -> Column:
        measure, label = WIN_CHARTS[chart]
        hover = row_label([("Team", "team"), ("Season", "season"), (label, trimmed_number(measure, 3)), ("Win %", percent_fixed("win_pct"))])
        return F.when(shown & F.col(measure).isNotNull(), F.struct(
            F.lit(chart).alias("chart"), F.col(measure).cast("double").alias("x"), hover.alias("hover")))

    start, bounds = F.col("season_start"), inner_season_bounds(fact)
    inner = (start > bounds["lo"]) & (start < bounds["hi"])
    marks = F.array_compact(F.array(win_mark("experience", start.between(first, last)), win_mark("minutes", inner), win_mark("points", inner)))
    wins = (fact.where(F.col("win_pct").isNotNull()).join(teams, "team", "left")
            .select("conference", "team", "season", "win_pct", F.explode(marks).alias("mark"))
            .select("mark.chart", "conference", "team", "season", "mark.x", F.col("win_pct").alias("y"), "mark.hover"))
    stored = {"fact": fact, "teams": teams}
    return (sizes("size_national", roster_size_by_season(spark, tables_dir, **stored), [("Season", "season")], "Avg. Roster Size")
            .unionByName(sizes("size_conference", roster_size_by_conference(spark, tables_dir, **stored),
                               [("Season", "season"), ("Conference", "conference")], "Roster Size"))
            .unionByName(sizes("size_team", roster_size_by_team(spark, tables_dir, **stored), [("Team", "team")], "Roster Size (avg)"))
            .unionByName(wins))


def reports_for_chosen_seasons(spark: SparkSession, tables_dir: str, seasons: Collection[str] = SINCE_RULE_CHANGE,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Average roster size per team, and lines of win share on three roster measures, for the seasons a user picks.

    Measures look back at earlier seasons, so they are computed over all of them first and limited afterwards. Lines
    are fitted overall (no conference) and per conference, over rows that have both values; one with fewer than two
    rows or an unchanging measure has no slope. Labels of seasons that don't exist change nothing; no season gives no rows.
    """
    chosen = written(in_seasons(fact_with_conference(spark, tables_dir, fact, teams), list(seasons)), "chosen-seasons")
    none = F.lit(None).cast("double")
    sizes = (chosen.where(F.col("conference").isNotNull()).groupBy("conference", "team")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("roster_size").alias("average"))
             .select(F.lit("roster_size").alias("report"), "conference", "team", "n", "average", none.alias("slope"), none.alias("intercept")))

    def line(measure: str) -> Column:
        x, y = F.when(F.col("win_pct").isNotNull(), F.col(measure)), F.col("win_pct")
        fitted = (F.count(x) >= 2) & (F.min(x) < F.max(x))
        return F.struct(F.lit(measure).alias("report"), F.count(x).alias("n"), F.avg(x).alias("average"),
                        F.when(fitted, F.regr_slope(y, x)).alias("slope"), F.when(fitted, F.regr_intercept(y, x)).alias("intercept"))

    measures = [measure for measure, _ in WIN_CHARTS.values()]
    lines = (scoped(chosen, [line(m).alias(m) for m in measures], levels=("national", "conference"))
             .where((F.col("scope") == "national") | F.col("name").isNotNull())
             .select(F.col("name").alias("conference"), F.explode(F.array(*measures)).alias("line"))
             .select("line.report", "conference", F.lit(None).cast("string").alias("team"), "line.n", "line.average", "line.slope", "line.intercept"))
    return sizes.unionByName(lines)
