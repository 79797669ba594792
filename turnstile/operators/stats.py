"""Season totals: late corrections and the shares of last season that return.

A stats feed may report a (team, season, player) several times; the row
with the latest ``reported_at`` is the current one. Picking it is a
max-of-struct aggregate, which Spark combines map-side before the shuffle,
so a heavily corrected key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.membership import PLAYER, SEASON, TEAM

#: Parts that the stats rows of one team-season are dealt over when they meet its next season.
SPREAD = 16


def current_stats(player_stats: DataFrame) -> DataFrame:
    """One current row per (team, season, player_id); rows without a player are left out.

    The latest ``reported_at`` wins; ties go to the larger minutes, then the
    larger points, nulls lowest. Exact repeats are harmless.
    """
    best = F.max(F.struct("reported_at", "minutes", "points")).alias("best")
    return (player_stats.where(F.col(PLAYER).isNotNull())
            .groupBy(TEAM, SEASON, PLAYER).agg(best)
            .select(TEAM, SEASON, PLAYER, "best.minutes", "best.points", "best.reported_at"))


def returning_shares(m: DataFrame, links: DataFrame, stats: DataFrame) -> DataFrame:
    """Share of a team's previous-season minutes and points held by players on its current roster.

    ``m``: member rows; ``links``: team-seasons with ``previous_season``;
    ``stats``: current stats rows. Stats of the previous season are re-keyed to
    the season that follows it, for which each team's rows are dealt over SPREAD parts, and left-joined to the
    current members on the full (team, season, player) key, so no join key ever concentrates a team.
    Null without a previous season or when its total is null or 0; 0 when nobody returns.
    """
    nxt = links.where(F.col("previous_season").isNotNull()).select(
        TEAM, F.col("previous_season").alias(SEASON), F.col(SEASON).alias("next_season"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    part = F.pmod(F.xxhash64(PLAYER), F.lit(SPREAD)).cast("int")
    prev_stats = (stats.withColumn("part", part).join(nxt, [TEAM, SEASON, "part"])
                  .select(TEAM, F.col("next_season").alias(SEASON), PLAYER, "minutes", "points"))
    flagged = prev_stats.join(m.select(TEAM, SEASON, PLAYER, F.lit(True).alias("back")),
                              [TEAM, SEASON, PLAYER], "left")
    sums = flagged.groupBy(TEAM, SEASON).agg(
        F.sum(F.when(F.col("back"), F.col("minutes"))).alias("min_back"),
        F.sum("minutes").alias("min_all"),
        F.sum(F.when(F.col("back"), F.col("points"))).alias("pts_back"),
        F.sum("points").alias("pts_all"),
    )

    def share(back: str, total: str):
        return F.when(F.col(total).isNotNull() & (F.col(total) != 0),
                      F.coalesce(F.col(back), F.lit(0)) / F.col(total))

    return sums.select(TEAM, SEASON, share("min_back", "min_all").alias("min_returning"),
                       share("pts_back", "pts_all").alias("pts_returning"))
