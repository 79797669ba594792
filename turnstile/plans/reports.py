"""Dashboard reports over the fact and tenure tables.

Means are unweighted means of team-season values (never pooled ratios).
National, conference and team levels are computed together as grouping
sets: one expand, one partial aggregate per task, one shuffle of the
partial results. ``grouping_id`` tells the national total apart from the
group of teams without a conference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import label_era, percent_fixed, percent_trimmed, round_metric, row_label
from turnstile.operators.membership import members, stays
from turnstile.operators.ordinal import add_ordinal, rank_within
from turnstile.operators.reshape import map_cells, metric_maps
from turnstile.plans.directory import team_dimension
from turnstile.plans.fact import (
    TEAM_SEASON_FACT_SQL,
    conference_source,
    fact_source,
    fact_with_conference,
)
from turnstile.sources.tables import read_table, written

ERA_CUTOFF = 2021
MEASURES = ["roster_size", "retention", "experience", "min_returning", "pts_returning", "win_pct"]


def scoped(df: DataFrame, aggs: list[Column], levels=("national", "conference", "team"),
           extra: list[str] = ()) -> DataFrame:
    """Aggregate at national, conference and team level in one pass.

    Output: scope, name (null for national), the ``extra`` grouping columns
    (grouped at every level), then the aggregates.
    """
    sets = {"national": [], "conference": ["conference"], "team": ["team"]}
    gsets = [sets[lv] + list(extra) for lv in levels]
    cols = [c for c in ("conference", "team") if any(c in s for s in gsets)]
    flags = [F.grouping(c).alias(f"__g_{c}") for c in cols]
    g = df.groupingSets(gsets, *cols, *extra).agg(*flags, *aggs)

    def grouped(c: str) -> Column:
        return F.col(f"__g_{c}") == 0

    scope = name = None
    for lv in levels:
        if lv == "national":
            cond = F.lit(True)
            for c in cols:
                cond = cond & ~grouped(c)
            nm = F.lit(None).cast("string")
        else:
            cond = grouped(lv)
            nm = F.col(lv)
        scope = F.when(cond, F.lit(lv)) if scope is None else scope.when(cond, F.lit(lv))
        name = F.when(cond, nm) if name is None else name.when(cond, nm)
    rest = [c for c in g.columns if c not in cols and c not in extra and not c.startswith("__g_")]
    return g.select(scope.alias("scope"), name.alias("name"), *extra, *rest)


# ---- roster size -----------------------------------------------------------------

def roster_size_by_season(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """National average roster size per season (unweighted over team-seasons)."""
    f = fact_source(spark, tables_dir, fact)
    return f.groupBy("season", "season_start").agg(
        F.avg("roster_size").alias("avg_roster_size"), F.count(F.lit(1)).alias("teams"))


def roster_size_by_conference(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Average roster size per conference and season; teams outside the dimension form a null group."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    return f.groupBy("conference", "season", "season_start").agg(
        F.avg("roster_size").alias("avg_roster_size"), F.count(F.lit(1)).alias("teams"))


def roster_size_by_team(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        seasons: list[str] | None = None) -> DataFrame:
    """Average roster size of each studied team over all (or the given) seasons, ranked within its conference."""
    conf = conference_source(spark, tables_dir, teams)
    f = in_seasons(fact_source(spark, tables_dir, fact), seasons).join(conf, "team", "inner")
    per = f.groupBy("conference", "team").agg(F.avg("roster_size").alias("avg_roster_size"))
    w = Window.partitionBy("conference").orderBy(F.desc("avg_roster_size"), "team")
    return per.select("conference", "team", "avg_roster_size",
                      F.row_number().over(w).cast("int").alias("rank"))


# ---- retention -------------------------------------------------------------------

def retention_by_season(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """National mean retention per season; first seasons (null) are skipped."""
    f = fact_source(spark, tables_dir, fact)
    return f.groupBy("season", "season_start").agg(
        F.avg("retention").alias("avg_retention"), F.count("retention").alias("teams"))


def retention_by_conference_season(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Mean retention per conference and season."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    return f.groupBy("conference", "season", "season_start").agg(
        F.avg("retention").alias("avg_retention"), F.count("retention").alias("teams"))


def retention_by_team_season(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Each team's retention series with its conference."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    return f.select("team", "conference", "season", "season_start", "retention")


def retention_by_era(spark: SparkSession, tables_dir: str, cutoff: int = ERA_CUTOFF,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Mean retention before and after the cutoff, nationally, per conference and per team."""
    f = fact_with_conference(spark, tables_dir, fact, teams).withColumn("era", label_era("season_start", cutoff))
    out = scoped(f, [F.avg(F.when(F.col("era") == "pre", F.col("retention"))).alias("pre_retention"),
                     F.avg(F.when(F.col("era") == "post", F.col("retention"))).alias("post_retention")])
    return out.select("scope", "name", "pre_retention", "post_retention",
                      percent_trimmed("pre_retention").alias("pre_label"),
                      percent_trimmed("post_retention").alias("post_label"))


def retention_season_team_grid(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Every (season, team) pair of the fact with its retention (null where absent).

    The grid is the result itself: each distinct team is expanded over the
    season domain (a handful of labels).
    """
    f = fact_source(spark, tables_dir, fact).select("team", "season", "retention")
    # the season domain is a handful of labels: one scalar array, exploded per team
    seasons = f.select(F.array_sort(F.collect_set("season"))).scalar()
    grid = f.select("team").distinct().withColumn("season", F.explode(seasons))
    return grid.join(f, ["team", "season"], "left").select("season", "team", "retention")


def retention_matrix_wide(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Season-by-team retention matrix: one row per season, holding a map from team to retention.

    A map has no limit on the number of teams, as columns would. ``pivot_metric`` makes columns of chosen
    teams; the long form is ``retention_season_team_grid``.
    """
    return metric_maps(fact_source(spark, tables_dir, fact), "season", "team", "retention").orderBy("season")


def retention_matrix_cells(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """The wide retention matrix melted to one row per season and team that it holds, for charts that need long data."""
    return map_cells(retention_matrix_wide(spark, tables_dir, fact), "season", "team", "retention")


def top_retention_teams_by_conference(spark: SparkSession, tables_dir: str, k: int = 5,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """The k studied teams with the highest mean retention in each conference."""
    conf = conference_source(spark, tables_dir, teams)
    f = fact_source(spark, tables_dir, fact).join(conf, "team", "inner")
    per = (f.groupBy("conference", "team").agg(F.avg("retention").alias("avg_retention"))
           .where(F.col("avg_retention").isNotNull()))
    w = Window.partitionBy("conference").orderBy(F.desc("avg_retention"), "team")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("conference", "rank", "team", "avg_retention")


def retention_change_by_team(spark: SparkSession, tables_dir: str, cutoff: int = ERA_CUTOFF,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Per team: mean retention before and after the cutoff, the change, and its national rank."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    per = f.groupBy("team", "conference").agg(
        F.avg(F.when(F.col("season_start") < cutoff, F.col("retention"))).alias("pre"),
        F.avg(F.when(F.col("season_start") >= cutoff, F.col("retention"))).alias("post"))
    per = per.withColumn("change", F.col("post") - F.col("pre"))
    ranked = add_ordinal(per.where(F.col("change").isNotNull()),
                         [F.desc("change"), F.asc("team")], "rank")
    unranked = per.where(F.col("change").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(unranked).select("team", "conference", "pre", "post", "change",
                                               F.col("rank").cast("int").alias("rank"))


# ---- tenure ----------------------------------------------------------------------

def tenures_with_conference(spark: SparkSession, tables_dir: str, teams: DataFrame | None = None,
                            tenures: DataFrame | None = None) -> DataFrame:
    """(player_id, team, num_seasons, conference): a stored tenure table when given
    (it already carries the conference), else built from the roster feed."""
    if tenures is not None:
        return tenures.select("player_id", "team", "num_seasons", "conference")
    from turnstile.operators.membership import player_tenures
    m = members(read_table(spark, tables_dir, "roster_entries"))
    conf = conference_source(spark, tables_dir, teams)
    return player_tenures(m).join(conf, "team", "left")


def tenure_histogram(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        tenures: DataFrame | None = None) -> DataFrame:
    """Players per number of seasons with one team, at every scope; empty inner bins count 0."""
    t = tenures_with_conference(spark, tables_dir, teams, tenures)
    g = scoped(t, [F.count(F.lit(1)).alias("players")], extra=["num_seasons"])
    bounds = g.groupBy("scope", "name").agg(F.min("num_seasons").alias("lo"),
                                            F.max("num_seasons").alias("hi"))
    bins = bounds.select("scope", "name", F.explode(F.sequence("lo", "hi")).alias("num_seasons"))
    b, c = bins.alias("b"), g.alias("c")
    # name is null for the national row and the null-conference group: match nulls as equal
    cond = ((F.col("b.scope") == F.col("c.scope")) & F.col("b.name").eqNullSafe(F.col("c.name"))
            & (F.col("b.num_seasons") == F.col("c.num_seasons")))
    return (b.join(c, cond, "left")
            .select("b.scope", "b.name", F.col("b.num_seasons").cast("bigint").alias("num_seasons"),
                    F.coalesce("c.players", F.lit(0)).cast("bigint").alias("players")))


def tenure_mean(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        tenures: DataFrame | None = None) -> DataFrame:
    """Mean tenure per scope, rounded half to even to three decimals."""
    t = tenures_with_conference(spark, tables_dir, teams, tenures)
    out = scoped(t, [F.avg("num_seasons").alias("mean"), F.count(F.lit(1)).alias("rows")])
    return out.select("scope", "name", round_metric("mean", 3).alias("mean_tenure"), "rows")


def tenure_median(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        tenures: DataFrame | None = None) -> DataFrame:
    """Exact median tenure per scope (the mean of the middle pair for an even count)."""
    t = tenures_with_conference(spark, tables_dir, teams, tenures)
    out = scoped(t, [F.median("num_seasons").alias("median_tenure")])
    return out.select("scope", "name", F.col("median_tenure").cast("double").alias("median_tenure"))


def tenure_survival_by_era(spark: SparkSession, tables_dir: str, cutoff: int = ERA_CUTOFF) -> DataFrame:
    """How likely a player is to stay with a team for one more season, and for all seasons up to it.

    A stay's season is at risk if the team plays another one, whose start year decides the era; stays still running
    at the end of the data therefore don't count as departures. Stays that began in the team's first season are left
    out, as their true start is unknown. ``survival`` is the running product of 1 - departed / at_risk.
    """
    m = members(read_table(spark, tables_dir, "roster_entries"))
    risk = (stays(m).where(F.col("departed").isNotNull() & ~F.col("began_first"))
            .withColumn("era", F.when(F.col("next_start") < cutoff, "pre").otherwise("post"))
            .groupBy("team", "era", "year").agg(F.count(F.lit(1)).alias("at_risk"), F.sum(F.col("departed").cast("bigint")).alias("departed")))
    per = scoped(risk.join(conference_source(spark, tables_dir), "team", "left"),
                 [F.sum("at_risk").alias("at_risk"), F.sum("departed").alias("departed")],
                 levels=("national", "conference"), extra=["era", "year"])
    years = Window.partitionBy("scope", "name", "era").orderBy("year")
    return per.select("scope", F.col("name").alias("conference"), "era", "year", "at_risk", "departed",
                      F.product(1 - F.col("departed") / F.col("at_risk")).over(years).alias("survival"))


def approx_tenure_quantiles(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        tenures: DataFrame | None = None) -> DataFrame:
    """Approximate tenure quartiles and 90th percentile nationally and per conference."""
    t = tenures_with_conference(spark, tables_dir, teams, tenures)
    out = scoped(t, [F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("num_seasons", [0.25, 0.5, 0.75, 0.9], 10000).alias("q")],
                 levels=("national", "conference"))
    return out.select("scope", "name", "n",
                      *[F.col("q")[i].cast("bigint").alias(c) for i, c in enumerate(["q25", "q50", "q75", "q90"])])


def approx_players_by_conference_season(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Approximate distinct players per conference and season.

    The feed is sketched per team and season as it is read; only sketches are shuffled, joined and merged.
    """
    feed = read_table(spark, tables_dir, "roster_entries").where(F.col("player_id").isNotNull())
    sketches = feed.groupBy("team", "season").agg(F.hll_sketch_agg("player_id", 14).alias("players"))
    return (sketches.join(conference_source(spark, tables_dir, teams), "team", "left").groupBy("conference", "season")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players")))


# ---- outcomes ----------------------------------------------------------------------

def outcome_scatter_points(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Team-season points of experience and returning shares against win share, with colour and label."""
    if teams is None:
        teams = team_dimension(read_table(spark, tables_dir, "listing_pages"),
                               read_table(spark, tables_dir, "detail_pages"),
                               read_table(spark, tables_dir, "team_colors"))
    dim = teams.select("team", "conference", "hex_color")
    f = fact_source(spark, tables_dir, fact).join(dim, "team", "left")
    return f.select("team", "season", "season_start", "conference", "hex_color", "experience",
                    "min_returning", "pts_returning", "win_pct", percent_fixed("win_pct").alias("win_label"))


def team_season_labels(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Text to show beside each team-season's point in a chart: who and when, roster size, retention and win share."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    label = row_label([("Team", "team"), ("Conference", "conference"), ("Season", "season"), ("Roster size", "roster_size"),
                       ("Retention", percent_trimmed("retention")), ("Win share", percent_fixed("win_pct"))])
    return f.select("team", "season", label.alias("label"))


def line_fit(df: DataFrame, x: str, y: str = "win_pct", conferences: DataFrame | None = None) -> DataFrame:
    """Least-squares line of y on x overall ('all') and per conference; incomplete pairs dropped.

    ``conferences`` (one column, conference) lists the conferences that get a
    row even without pairs; by default the conferences present in ``df``.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept")]
    overall = pairs.agg(*aggs).select(F.lit("all").alias("scope"),
                                      F.lit(None).cast("string").alias("conference"), "n", "slope", "intercept")
    per = pairs.where(F.col("conference").isNotNull()).groupBy("conference").agg(*aggs)
    if conferences is None:
        conferences = df.where(F.col("conference").isNotNull()).select("conference").distinct()
    per = (conferences.join(per, "conference", "left")
           .select(F.lit("conference").alias("scope"), "conference",
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "slope", "intercept"))
    # regr_* leave a constant x null; the guard keeps n < 2 null as well.
    ok = (F.col("n") >= 2)
    return overall.unionByName(per).select(
        "scope", "conference", "n", F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok & F.col("slope").isNotNull(), F.col("intercept")).alias("intercept"))


def _studied_conferences(spark: SparkSession, tables_dir: str, teams: DataFrame | None = None) -> DataFrame:
    return (conference_source(spark, tables_dir, teams)
            .where(F.col("conference").isNotNull()).select("conference").distinct())


def in_seasons(f: DataFrame, seasons: list[str] | None) -> DataFrame:
    """Rows of the given season labels; all rows if there is no choice."""
    return f if seasons is None else f.where(F.col("season").isin(seasons))


def inner_season_bounds(f: DataFrame) -> Column:
    """Start years (lo, hi) of the first and last season present, as a scalar for use in a filter."""
    return f.agg(F.struct(F.min("season_start").alias("lo"), F.max("season_start").alias("hi"))).scalar()


def _inner_seasons(f: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """Fact rows of the given seasons, by default all but the first and last season present (by start year)."""
    if seasons is not None:
        return in_seasons(f, seasons)
    bounds = inner_season_bounds(f)
    return f.where((F.col("season_start") > bounds["lo"]) & (F.col("season_start") < bounds["hi"]))


def experience_vs_win(spark: SparkSession, tables_dir: str, first: int = 2018, last: int = 2023,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        seasons: list[str] | None = None) -> DataFrame:
    """Win share on team experience, overall and per conference, in the given seasons (default: 2018-19 to 2023-24)."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    f = f.where(F.col("season_start").between(first, last)) if seasons is None else in_seasons(f, seasons)
    return line_fit(f, "experience", conferences=_studied_conferences(spark, tables_dir, teams))


def minutes_returning_vs_win(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        seasons: list[str] | None = None) -> DataFrame:
    """Win share on returning minutes share, overall and per conference, in the given seasons (default: inner ones)."""
    return line_fit(_inner_seasons(fact_with_conference(spark, tables_dir, fact, teams), seasons), "min_returning",
                    conferences=_studied_conferences(spark, tables_dir, teams))


def points_returning_vs_win(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None,
        seasons: list[str] | None = None) -> DataFrame:
    """Win share on returning points share, overall and per conference, in the given seasons (default: inner ones)."""
    return line_fit(_inner_seasons(fact_with_conference(spark, tables_dir, fact, teams), seasons), "pts_returning",
                    conferences=_studied_conferences(spark, tables_dir, teams))


def conference_season_report(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Every measure averaged over a conference's teams, per season."""
    f = fact_with_conference(spark, tables_dir, fact, teams)
    return f.groupBy("conference", "season", "season_start").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        *[F.avg(m).alias(m) for m in MEASURES])


def era_comparison_by_conference(spark: SparkSession, tables_dir: str, cutoff: int = ERA_CUTOFF,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Every measure before and after the cutoff, nationally and per conference."""
    f = fact_with_conference(spark, tables_dir, fact, teams).withColumn(
        "era", F.when(F.col("season_start") < cutoff, "pre").otherwise("post"))
    g = scoped(f, [F.count(F.lit(1)).alias("team_seasons"), *[F.avg(m).alias(m) for m in MEASURES]],
               levels=("national", "conference"), extra=["era"])
    return g.select("scope", F.col("name").alias("conference"), "era", "team_seasons", *MEASURES)


def team_report_cards(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Every measure of every team-season beside its conference's and the nation's mean, with its national rank.

    Six rows per team-season; a missing value keeps its row but has no rank. Means are unweighted over teams that
    have a value in that season. Teams outside the dimension form one group.
    """
    f = fact_with_conference(spark, tables_dir, fact, teams)
    cells = f.select("team", "season", "conference", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])).alias("m"))
    cells = written(cells.select("team", "season", "m.measure", "conference", "m.value"), "measures")
    nation = cells.groupBy("season", "measure").agg(F.avg("value").alias("national_mean"), F.count("value").alias("teams"))
    # a struct is never null itself, so teams without a conference meet their group's mean
    group = F.struct("conference").alias("group")
    conference = cells.groupBy("season", "measure", group).agg(F.avg("value").alias("conference_mean"))
    ranked = rank_within(cells, ["season", "measure"], "value", ["team"])
    return (ranked.select("*", group).join(conference, ["season", "measure", "group"]).join(nation, ["season", "measure"])
            .select("team", "season", "measure", "conference", "value", "national_mean", "conference_mean", "rank", "teams"))


def season_domain(spark: SparkSession, tables_dir: str,
        fact: DataFrame | None = None, teams: DataFrame | None = None) -> DataFrame:
    """Sorted season choices with the default and the trimmed windows the reports use."""
    f = fact_source(spark, tables_dir, fact).where(F.col("season").isNotNull())
    seasons = f.select("season").distinct()
    # The domain is the set of season labels (bounded by the calendar), so one window is bounded.
    w = Window.orderBy("season")
    s = seasons.withColumn("position", F.row_number().over(w).cast("int")) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    return s.select("season", "position", F.substring("season", 1, 4).try_cast("int").alias("season_start"),
                    (F.col("position") == 1).alias("is_default"),
                    ((F.col("position") > 1) & (F.col("position") < F.col("n"))).alias("in_trimmed"),
                    ((F.col("position") > 4) & (F.col("position") < F.col("n"))).alias("in_experience_window"))


# ---- the same results stated in SQL (DuckDB, tables registered as views under their names) ----

ROSTER_SIZE_BY_SEASON_SQL = f"""
WITH fact AS ({TEAM_SEASON_FACT_SQL})
SELECT season, season_start, avg(roster_size) AS avg_roster_size, count(*) AS teams FROM fact GROUP BY ALL
"""

RETENTION_BY_SEASON_SQL = f"""
WITH fact AS ({TEAM_SEASON_FACT_SQL})
SELECT season, season_start, avg(retention) AS avg_retention, count(retention) AS teams FROM fact GROUP BY ALL
"""

RETENTION_SEASON_TEAM_GRID_SQL = f"""
WITH fact AS ({TEAM_SEASON_FACT_SQL})
SELECT s.season, t.team, f.retention
FROM (SELECT DISTINCT season FROM fact) s CROSS JOIN (SELECT DISTINCT team FROM fact) t
LEFT JOIN fact f ON f.season = s.season AND f.team = t.team
"""

SEASON_DOMAIN_SQL = f"""
WITH fact AS ({TEAM_SEASON_FACT_SQL}),
s AS (SELECT season, CAST(row_number() OVER (ORDER BY season) AS INTEGER) AS position,
             count(*) OVER () AS n FROM (SELECT DISTINCT season FROM fact WHERE season IS NOT NULL))
SELECT season, position, TRY_CAST(substr(season, 1, 4) AS INTEGER) AS season_start,
       position = 1 AS is_default, position > 1 AND position < n AS in_trimmed,
       position > 4 AND position < n AS in_experience_window
FROM s
"""
