"""League-wide developments: player size, who produces, and what the 2021 rule change did to each roster measure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import season_start
from turnstile.operators.membership import members, player_history, previous_season_links
from turnstile.operators.stats import current_stats
from turnstile.plans.fact import conference_source, fact_with_conference
from turnstile.plans.reports import ERA_CUTOFF, MEASURES, scoped
from turnstile.sources.tables import read_table, written

_S = r"[\s\u00a0]*"


def inches(height: Column) -> Column:
    """'6-5' and 6'5" are 77; null if unreadable."""
    pattern = f"^{_S}([0-9]){_S}[-']{_S}(1[01]|[0-9]){_S}\"?{_S}$"
    return F.regexp_extract(height, pattern, 1).try_cast("int") * 12 + F.regexp_extract(height, pattern, 2).try_cast("int")


def pounds(weight: Column) -> Column:
    """'205 lbs' is 205; null if unreadable."""
    return F.regexp_extract(weight, f"(?i)^{_S}([0-9]{{1,3}}){_S}(?:lbs?)?{_S}$", 1).try_cast("int")


def player_size_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average listed height and weight per season, nationally and per conference.

    A player counts once per team-season, with the readable value that was loaded last (the larger one of several).
    """
    rows = read_table(spark, tables_dir, "roster_entries").where(F.col("player_id").isNotNull())

    def latest(value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("loaded_at", value.alias("value"))))["value"]

    per = rows.groupBy("team", "season", "player_id").agg(latest(inches(F.col("height"))).alias("height"), latest(pounds(F.col("weight"))).alias("weight"))
    sums = per.groupBy("team", "season").agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{k}") for c in ("height", "weight")
                                                                          for k, f in (("sum", F.sum), ("n", F.count))])
    mean = [(F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_n"), F.lit(0))).alias(name) for c, name in (("height", "avg_height_in"), ("weight", "avg_weight_lb"))]
    out = scoped(sums.join(conference_source(spark, tables_dir), "team", "left"), [F.sum("n").alias("players"), *mean],
                 levels=("national", "conference"), extra=["season"])
    return out.select("scope", F.col("name").alias("conference"), "season", season_start("season").alias("season_start"), "players", "avg_height_in", "avg_weight_lb")


ORIGINS = ["returning", "newcomer", "other_arrival"]


def production_by_player_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of minutes and points of returning players, first-time players and arrivals from elsewhere, per season.

    Shares are taken per team-season and averaged without weights. Players are summed up by their own history before
    they meet the team's previous season, so a large team is never joined row by row.
    """
    m = written(members(read_table(spark, tables_dir, "roster_entries")), "members")
    stats = current_stats(read_table(spark, tables_dir, "player_stats")).select("team", "season", "player_id", "minutes", "points")
    groups = (player_history(m).join(stats, ["team", "season", "player_id"], "left")
              .groupBy("team", "season", "prev_on_team", (F.col("experience") == 1).alias("first_time"))
              .agg(F.count(F.lit(1)).alias("players"), F.sum("minutes").alias("minutes"), F.sum("points").alias("points")))
    first = m.agg(F.min("season_start")).scalar()
    links = previous_season_links(m).where(F.col("season_start") > first).select("team", "season", "previous_start")
    origin = (F.when(F.col("prev_on_team") == F.col("previous_start"), "returning").when(F.col("first_time"), "newcomer").otherwise("other_arrival"))
    sums = groups.join(links, ["team", "season"]).withColumn("origin", origin).groupBy("team", "season").agg(
        F.sum("minutes").alias("all_minutes"), F.sum("points").alias("all_points"),
        *[F.coalesce(F.sum(F.when(F.col("origin") == o, F.col(c))), F.lit(0)).alias(f"{o}_{c}") for o in ORIGINS for c in ("players", "minutes", "points")])

    def share(o: str, c: str) -> Column:
        return (F.col(f"{o}_{c}") / F.nullif(F.col(f"all_{c}"), F.lit(0))).alias(c)

    cells = F.array(*[F.struct(F.lit(o).alias("origin"), F.col(f"{o}_players").alias("players"), share(o, "minutes"), share(o, "points")) for o in ORIGINS])
    rows = sums.select("team", "season", F.explode(cells).alias("c")).select("team", "season", "c.*").join(conference_source(spark, tables_dir), "team", "left")
    out = scoped(rows, [F.sum("players").alias("players"), F.avg("minutes").alias("minutes_share"), F.avg("points").alias("points_share")],
                 levels=("national", "conference"), extra=["season", "origin"])
    return out.select("scope", F.col("name").alias("conference"), "season", "origin", "players", "minutes_share", "points_share")


_PAIRS = [(i, j) for i in range(3) for j in range(i, 3)]


def _matrix(row, name: str) -> np.ndarray:
    m = np.zeros((3, 3))
    for i, j in _PAIRS:
        m[i, j] = m[j, i] = row[f"{name}{i}{j}"]
    return m


def rule_change_effect(spark: SparkSession, tables_dir: str, cutoff: int = ERA_CUTOFF,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Interrupted time series: shift in level and trend of each measure at the rule change, beyond the earlier trend.

    Every team has its own intercept. Standard errors of the level change allow for errors that are alike within a
    team. A team's rows enter as a few sums about its means, and only one small matrix per measure and conference
    reaches the driver. Estimates are null where the seasons can't tell trend and change apart.
    """
    f = fact_with_conference(spark, tables_dir, fact, teams)
    t = (F.col("season_start") - cutoff).cast("double")
    post = (t >= 0).cast("double")
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("y")) for m in MEASURES])).alias("m")
    x = [F.when(F.col("y").isNotNull(), F.col(f"x{i}")) for i in range(3)]
    rows = f.select("team", "conference", t.alias("x0"), post.alias("x1"), (t * post).alias("x2"), cells).select("*", "m.*")

    def about_means(a: Column, b: Column) -> Column:
        return F.coalesce(F.sum(a * b) - F.sum(a) * F.sum(b) / F.count("y"), F.lit(0.0))

    per_team = written(rows.groupBy("measure", "team", "conference").agg(
        F.count("y").alias("n"), *[about_means(x[i], x[j]).alias(f"xx{i}{j}") for i, j in _PAIRS],
        *[about_means(x[i], F.col("y")).alias(f"xy{i}") for i in range(3)]), "team-moments")
    # every team counts for the nation and, if it has one, for its conference
    scopes = F.array(F.struct(F.lit("national").alias("scope"), F.lit(None).cast("string").alias("name")), F.struct(F.lit("conference").alias("scope"), F.col("conference").alias("name")))
    per_team = per_team.select("*", F.explode(scopes).alias("s")).where("s.scope = 'national' or s.name is not null")
    sums = [c for c in per_team.columns if c == "n" or c.startswith("x")]
    keys = ["measure", F.col("s.scope").alias("scope"), F.col("s.name").alias("conference")]
    fits = per_team.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.count(F.when(F.col("n") > 0, True)).alias("teams")).collect()

    solved = {}
    for r in fits:
        xx = _matrix(r, "xx")
        scale = np.sqrt(np.diag(xx).clip(0))
        if scale.min() > 1e-6 and np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] > 1e-9:
            solved[(r.measure, r.scope, r.conference)] = np.linalg.solve(xx, [r[f"xy{i}"] for i in range(3)]), np.linalg.inv(xx)
    spread = {}
    if solved:
        coefficients = spark.createDataFrame([(m, s, c or "", *map(float, b)) for (m, s, c), (b, _) in solved.items()],
                                             "measure string, scope string, name string, b0 double, b1 double, b2 double")
        left = [F.col(f"xy{i}") - sum((F.col(f"xx{min(i, j)}{max(i, j)}") * F.col(f"b{j}") for j in range(3)), F.lit(0.0)) for i in range(3)]
        scored = per_team.select("*", "s.scope", F.coalesce("s.name", F.lit("")).alias("name")).join(F.broadcast(coefficients), ["measure", "scope", "name"])
        for r in scored.groupBy("measure", "scope", "name").agg(*[F.sum(left[i] * left[j]).alias(f"ee{i}{j}") for i, j in _PAIRS]).collect():
            spread[(r.measure, r.scope, r.name or None)] = _matrix(r, "ee")
    out = []
    for r in fits:
        key = (r.measure, r.scope, r.conference)
        b, se = (None,) * 3, None
        if key in solved:
            b, inverse = solved[key]
            if r.teams >= 2 and r.n > r.teams + 3:
                se = float(np.sqrt(max((inverse @ spread[key] @ inverse)[1, 1], 0)))
            b = tuple(map(float, b))
        out.append((*key, r.n, r.teams, *b, se))
    return spark.createDataFrame(out, "measure string, scope string, conference string, n bigint, teams bigint, trend double, level_change double, "
                                      "trend_change double, level_se double")
