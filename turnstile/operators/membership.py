"""Membership measures: who was on which team in which season, and what changed.

The member table is the distinct (team, season, player_id) triples. Every
measure here is computed with joins, grouping and windows whose partitions
are bounded by one team's seasons or one player's seasons, never by a
team's players; a team that holds a large share of all rows therefore
spreads over many tasks.

Previous season means the team's previous *observed* season: a team that
skips a year is compared with the last season it played, not with the
calendar year before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import season_start

TEAM, SEASON, PLAYER = "team", "season", "player_id"


def members(roster_entries: DataFrame, group: str = TEAM, period: str = SEASON, member: str = PLAYER,
            period_order=None) -> DataFrame:
    """Distinct (team, season, player_id) with a known player, plus ``season_start``.

    Repeated rows and a player listed twice in one team-season count once.
    Deduplication runs as a map-side partial aggregate before the shuffle.

    Any membership table works: name its group, period and member columns
    (departments, quarters and employees, say) and give ``period_order``, an
    integer column expression that orders the periods; by default the start
    year of a 'YYYY-YY' season label. Output columns always use the names
    team, season, player_id and season_start, so every measure here applies.
    """
    order = season_start(F.col(period)) if period_order is None else period_order
    return (roster_entries
            .where(F.col(member).isNotNull())
            .select(F.col(group).alias(TEAM), F.col(period).alias(SEASON), F.col(member).alias(PLAYER),
                    order.alias("season_start"))
            .distinct())


def player_history(m: DataFrame) -> DataFrame:
    """Member rows with each player's running history.

    ``experience``: distinct seasons with a membership on any team up to and
    including this one (starts at 1; gaps do not reset it).
    ``prev_on_team``: start year of the player's latest earlier season on the
    same team, null if none.
    Both windows are partitioned by player, so one exchange serves them.
    """
    by_player = Window.partitionBy(PLAYER).orderBy("season_start")
    by_player_team = Window.partitionBy(PLAYER, TEAM).orderBy("season_start")
    return (m.repartition(PLAYER)
            .withColumn("experience", F.dense_rank().over(by_player))
            .withColumn("prev_on_team", F.lag("season_start").over(by_player_team)))


def previous_season_links(m: DataFrame) -> DataFrame:
    """One row per team-season with members and its team's previous observed season.

    Columns: team, season, season_start, roster_size, previous_season,
    previous_start, gap (previous start is not season_start - 1; null without one).
    """
    ts = m.groupBy(TEAM, SEASON, "season_start").agg(F.count(F.lit(1)).alias("roster_size"))
    w = Window.partitionBy(TEAM).orderBy("season_start")
    return (ts
            .withColumn("previous_season", F.lag(SEASON).over(w))
            .withColumn("previous_start", F.lag("season_start").over(w))
            .withColumn("previous_size", F.lag("roster_size").over(w))
            .withColumn("gap", F.when(F.col("previous_start").isNotNull(),
                                      F.col("previous_start") != F.col("season_start") - 1)))


def roster_measures(m: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Roster size, retention, experience and churn per team-season.

    retention = members also on the team's previous observed roster / members,
    null in a team's first season. ``links`` (from :func:`previous_season_links`
    of the same members) may be passed in so that other measures share it.
    Returning players are counted per (team-season, player's previous season on
    the team) from the player-partitioned member rows, so member rows are never
    joined to the team-season table; only team-season-sized tables meet in joins.
    """
    links = previous_season_links(m) if links is None else links
    hist = player_history(m)
    per_ts = hist.groupBy(TEAM, SEASON).agg(
        F.avg("experience").alias("experience"),
        F.count(F.when(F.col("experience") == 1, True)).cast("bigint").alias("newcomers"))
    per_prev = (hist.where(F.col("prev_on_team").isNotNull())
                .groupBy(TEAM, SEASON, "prev_on_team").agg(F.count(F.lit(1)).alias("n")))
    returning = (links.select(TEAM, SEASON, "previous_start")
                 .join(per_prev, [TEAM, SEASON], "inner")
                 .where(F.col("prev_on_team") == F.col("previous_start"))
                 .select(TEAM, SEASON, F.col("n").alias("returning")))
    out = (links.join(per_ts, [TEAM, SEASON], "left")
           .join(returning, [TEAM, SEASON], "left")
           .withColumn("returning", F.coalesce("returning", F.lit(0)).cast("bigint")))
    return out.select(
        TEAM, SEASON, "season_start", "roster_size", "previous_season", "previous_start", "gap",
        F.when(F.col("previous_start").isNotNull(),
               F.col("returning") / F.col("roster_size")).alias("retention"),
        "experience", "returning", "newcomers",
        (F.col("roster_size") - F.col("returning") - F.col("newcomers")).alias("other_arrivals"),
        F.when(F.col("previous_size").isNotNull(),
               F.col("previous_size") - F.col("returning")).otherwise(F.lit(0)).cast("bigint")
        .alias("departed"),
    )


def retention(m: DataFrame) -> DataFrame:
    """(team, season, season_start, roster_size, retention) per team-season with members."""
    return roster_measures(m).select(TEAM, SEASON, "season_start", "roster_size", "retention")


def player_tenures(m: DataFrame) -> DataFrame:
    """Seasons each player spent with each team; separate spells add up."""
    return m.groupBy(PLAYER, TEAM).agg(F.count(F.lit(1)).alias("num_seasons"))


def stays(m: DataFrame) -> DataFrame:
    """Member rows with their place in the player's current stay, an unbroken run of the team's seasons.

    ``year`` counts the stay's seasons from 1; coming back after a season away starts again. ``began_first`` tells
    whether the stay began in the team's first season. ``next_start`` is the start year of the team's next season
    and ``departed`` whether the player is missing from it; both are null in the team's last season.
    """
    w = Window.partitionBy(TEAM).orderBy("season_start", SEASON)
    seasons = m.select(TEAM, SEASON, "season_start").distinct().select(
        TEAM, SEASON, F.row_number().over(w).alias("place"), F.lead("season_start").over(w).alias("next_start"),
        F.lead(SEASON).over(w).isNotNull().alias("has_next"))
    by_player = Window.partitionBy(PLAYER, TEAM).orderBy("place")
    placed = (m.join(seasons, [TEAM, SEASON])
              .withColumn("run", F.col("place") - F.row_number().over(by_player))
              .withColumn("following", F.lead("place").over(by_player)))
    year = F.row_number().over(Window.partitionBy(PLAYER, TEAM, "run").orderBy("place"))
    back = F.coalesce(F.col("following") == F.col("place") + 1, F.lit(False))
    return (placed.withColumn("year", year)
            .select(TEAM, SEASON, PLAYER, "season_start", "year", (F.col("place") == F.col("year")).alias("began_first"), "next_start",
                    F.when(F.col("has_next"), ~back).alias("departed")))


def player_seasons(m: DataFrame) -> DataFrame:
    """One row per (player, season) with the running experience and the number of teams."""
    per_season = (m.groupBy(PLAYER, SEASON, "season_start")
                  .agg(F.count(F.lit(1)).alias("teams")))
    w = Window.partitionBy(PLAYER).orderBy("season_start")
    return per_season.select(PLAYER, SEASON, "season_start",
                             F.row_number().over(w).cast("bigint").alias("experience"),
                             "teams")


def member_lists(roster_entries: DataFrame) -> DataFrame:
    """Per team, a map from season to the ordered list of member ids (repeats kept).

    The order is player_name ascending by code point with nulls last, then id.
    A team-season list lives in one row, so it is built per team-season first
    (bounded by one roster) and the per-team map holds one entry per season.
    """
    rows = roster_entries.where(F.col(PLAYER).isNotNull())
    per_season = (rows.groupBy(TEAM, SEASON)
                  .agg(F.sort_array(F.collect_list(F.struct(
                      F.col("player_name").isNull().alias("k0"),
                      F.coalesce(F.col("player_name"), F.lit("")).alias("k1"),
                      F.col(PLAYER).alias("k2")))).alias("entries"))
                  .select(TEAM, SEASON, F.transform("entries", lambda e: e["k2"]).alias("ids")))
    return (per_season.groupBy(TEAM)
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(SEASON, "ids"))))
                 .alias("members")))
