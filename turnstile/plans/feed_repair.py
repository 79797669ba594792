"""Late and incomplete feeds: registry ids found through names, and published measures restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import normalize_name
from turnstile.plans.fact import FEED_COLUMNS, team_season_fact, write_fact
from turnstile.sources.tables import new_folder, read_table, read_versioned, replace_table

#: Measures that later feed rows can change.
RESTATED = ["roster_size", "retention", "experience", "min_returning", "pts_returning"]


def with_recovered_ids(feed: DataFrame) -> DataFrame:
    """Fill in a missing player_id if all rows of the same team and name that have one agree on it.

    Adds ``id_source``: 'feed' (had an id), 'name' (recovered), 'ambiguous' (several players of that name) or 'none'.
    Case and spacing of names never matter. Repeated rows stay. Only rows without an id are joined.
    """
    name = F.nullif(normalize_name("player_name"), F.lit("")).alias("name")
    known = feed.where(F.col("player_id").isNotNull())
    players = known.select("team", name, "player_id").where(F.col("name").isNotNull()).groupBy("team", "name").agg(
        F.min("player_id").alias("low"), F.max("player_id").alias("high"))
    missing = feed.where(F.col("player_id").isNull()).select("*", name).join(players, ["team", "name"], "left")
    source = F.when(F.col("low").isNull(), "none").when(F.col("low") == F.col("high"), "name").otherwise("ambiguous")
    found = missing.withColumn("id_source", source).withColumn("player_id", F.when(F.col("id_source") == "name", F.col("low")))
    columns = [*feed.columns, "id_source"]
    return known.withColumn("id_source", F.lit("feed")).select(columns).unionByName(found.select(columns))


def changed_measures(old: DataFrame, new: DataFrame, measures: list[str] = RESTATED) -> DataFrame:
    """One row per team-season and measure that differs between two states of the fact table."""
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("team", "season", F.struct(*[F.col(m).cast("double").alias(m) for m in measures]).alias(name))

    both = side(old, "old").join(side(new, "new"), ["team", "season"], "full")
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("old")[m].alias("old_value"), F.col("new")[m].alias("new_value")) for m in measures])
    status = F.when(F.col("old").isNull(), "added").otherwise("restated").alias("status")
    return (both.select("team", "season", status, F.explode(cells).alias("c")).select("team", "season", "c.measure", "status", "c.old_value", "c.new_value")
            .where("not (old_value <=> new_value)"))


# ---- jobs over a folder of tables ------------------------------------------------

def recover_missing_player_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the roster feed with recovered ids under ``out_dir``; returns the stored rows."""
    table = f"{out_dir or new_folder(spark, 'repaired')}/roster_feed"
    replace_table(with_recovered_ids(read_table(spark, tables_dir, "roster_entries")), table)
    return read_versioned(spark, table).select(*FEED_COLUMNS, "id_source")


def restate_team_seasons(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01T00:00:00Z", fact_dir: str | None = None) -> DataFrame:
    """Bring the fact table as published at ``cutoff`` up to date and report the measures that changed.

    The fact of all rows loaded and reported up to ``cutoff`` is stored first, then replaced by that of all rows.
    """
    fact_dir = fact_dir or new_folder(spark, "fact")
    roster, stats, outcomes = (read_table(spark, tables_dir, t) for t in ("roster_entries", "player_stats", "outcomes"))
    until = F.to_timestamp(F.lit(cutoff))
    write_fact(team_season_fact(roster.where(F.col("loaded_at") <= until), stats.where(F.col("reported_at") <= until), outcomes), fact_dir)
    published = read_versioned(spark, fact_dir)
    write_fact(team_season_fact(roster, stats, outcomes), fact_dir)
    return changed_measures(published, read_versioned(spark, fact_dir))
