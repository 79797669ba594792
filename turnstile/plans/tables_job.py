"""Build and store every core table in one run: the job to schedule.

The core tables are written as one new set beside the previous one and then
made current in a single step, so readers never see tables of two runs mixed,
and a rerun replaces the measures without adding rows or columns. Large tables
are partitioned by season so season filters prune files.

    python -m turnstile.plans.tables_job --tables <input folder> --out <output folder>

After the core tables, the report tables are written from the stored fact and
team tables, so each report reads a small team-season table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.membership import members, player_tenures
from turnstile.plans import curves, directory, fact, model, reports, rosters
from turnstile.sources.tables import (
    new_folder,
    read_table,
    read_table_set,
    read_versioned,
    replace_table,
    replace_table_set,
    written,
)


def _store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace one table under ``out_dir`` (by default a new folder of the work dir); returns the stored table."""
    out_dir = out_dir or new_folder(spark, "tables")
    replace_table(df, f"{out_dir}/{name}", partition_by=partition_by)
    return _in_column_order(read_versioned(spark, f"{out_dir}/{name}"), name)


def store_teams(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the team dimension."""
    return _store(spark, directory.build_team_dimension(spark, tables_dir), "teams", out_dir)


def store_rosters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the harmonised rosters, and beside them the team-seasons without a usable capture.

    Captured pages are parsed once; both tables come from the written result.
    """
    out_dir = out_dir or new_folder(spark, "tables")
    pages = written(rosters.capture_pages(read_table(spark, tables_dir, "captures")), "parsed-captures")
    failed = rosters.failed_captures(rosters.manifest_from_tables(spark, tables_dir), pages)
    _store(spark, failed, "failed_captures", out_dir)
    return _store(spark, rosters.roster_rows(rosters.chosen_captures(pages)), "rosters", out_dir, ["season"])


def store_roster_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean feed rows and quarantined ones to their tables; returns all of them with their problem."""
    out_dir = out_dir or new_folder(spark, "tables")
    tagged = written(fact.validate_roster_feed(spark, tables_dir), "tagged-feed")
    fact.write_validated_feed(tagged, f"{out_dir}/roster_feed", f"{out_dir}/quarantine")
    clean = read_versioned(spark, f"{out_dir}/roster_feed").withColumn("problem", F.lit(None).cast("string"))
    return read_versioned(spark, f"{out_dir}/quarantine").unionByName(clean)


def store_current_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the stats feed into the table of current season totals."""
    out_dir = out_dir or new_folder(spark, "tables")
    return fact.upsert_current_stats(spark, read_table(spark, tables_dir, "player_stats"), f"{out_dir}/current_stats")


def store_fact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the team-season fact."""
    return _store(spark, fact.build_team_season_fact(spark, tables_dir), "fact", out_dir)


def store_tenures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the seasons that each player spent with each team."""
    return _store(spark, fact.build_player_tenures(spark, tables_dir), "tenures", out_dir)


def store_win_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the win-share model and write coefficients, fit statistics and holdout predictions; returns the predictions."""
    out_dir = out_dir or new_folder(spark, "win-model")
    model.win_model_train_and_predict(spark, tables_dir, out_dir)
    return read_versioned(spark, f"{out_dir}/predictions")


# Column order of the tables stored partitioned by season (partition columns read back last).
COLUMN_ORDER = {"rosters": rosters.ROSTER_COLUMNS, "roster_feed": fact.FEED_COLUMNS}

#: The league's tables; ``failed_captures`` beside them lists team-seasons to fetch again.
LEAGUE_TABLES = ["teams", "rosters", "roster_feed", "roster_quarantine", "current_stats", "team_season_fact", "player_tenures"]


def _in_column_order(df: DataFrame, name: str) -> DataFrame:
    return df.select(*COLUMN_ORDER[name]) if name in COLUMN_ORDER else df


def build_league(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Build the league's tables from raw pages and feeds and replace the set under ``out_dir``; returns the stored tables.

    Pages are parsed once and the feed is tagged once. A run that stops halfway leaves the earlier set in use.
    """
    teams = written(directory.build_team_dimension(spark, tables_dir), "teams")
    pages = written(rosters.capture_pages(read_table(spark, tables_dir, "captures")), "parsed-captures")
    tagged = written(fact.validate_roster_feed(spark, tables_dir), "tagged-feed")
    tenures = player_tenures(members(read_table(spark, tables_dir, "roster_entries")))
    replace_table_set(spark, out_dir, {
        "teams": teams,
        "rosters": rosters.roster_rows(rosters.chosen_captures(pages)),
        "failed_captures": rosters.failed_captures(rosters.team_seasons(teams), pages),
        "roster_feed": tagged.where(F.col("problem").isNull()).drop("problem"),
        "roster_quarantine": tagged.where(F.col("problem").isNotNull()),
        "current_stats": fact.merge_stat_corrections(spark, tables_dir),
        "team_season_fact": fact.build_team_season_fact(spark, tables_dir),
        "player_tenures": tenures.join(teams.select("team", "conference"), "team", "left").select("player_id", "team", "conference", "num_seasons"),
    }, partition_by={name: ["season"] for name in COLUMN_ORDER})
    return read_league(spark, out_dir)


def read_league(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables that the last complete run of :func:`build_league` stored, by name."""
    return {name: _in_column_order(df, name) for name, df in read_table_set(spark, out_dir).items()}


def table_counts(league: dict[str, DataFrame]) -> DataFrame:
    """Rows of each stored table, its teams, and how many of those the team dimension doesn't know; zeros for an empty table."""
    spark = league["teams"].sparkSession
    per_team = None
    for name in LEAGUE_TABLES:
        part = league[name].groupBy("team").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        per_team = part if per_team is None else per_team.unionByName(part)
    known = league["teams"].select("team", F.lit(True).alias("known")).distinct()
    counts = per_team.join(known, "team", "left").groupBy("table_name").agg(
        F.sum("n").alias("rows"), F.count("team").alias("teams"),
        F.count(F.when(F.col("team").isNotNull() & F.col("known").isNull(), True)).alias("unknown_teams"))
    names = spark.createDataFrame([(n,) for n in LEAGUE_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0)


def refresh_league_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole league database and report what each stored table holds."""
    return table_counts(build_league(spark, tables_dir, out_dir or new_folder(spark, "league")))


# Reports written from the stored fact and team tables. The wide matrix (one column per
# team) is a display shape and is not stored; its long form is.
REPORT_JOBS = {
    "roster_size_by_season": reports.roster_size_by_season,
    "roster_size_by_conference": reports.roster_size_by_conference,
    "roster_size_by_team": reports.roster_size_by_team,
    "retention_by_era": reports.retention_by_era,
    "retention_by_season": reports.retention_by_season,
    "retention_by_conference_season": reports.retention_by_conference_season,
    "retention_by_team_season": reports.retention_by_team_season,
    "retention_season_team_grid": reports.retention_season_team_grid,
    "top_retention_teams_by_conference": reports.top_retention_teams_by_conference,
    "retention_change_by_team": reports.retention_change_by_team,
    "outcome_scatter_points": reports.outcome_scatter_points,
    "experience_vs_win": reports.experience_vs_win,
    "minutes_returning_vs_win": reports.minutes_returning_vs_win,
    "points_returning_vs_win": reports.points_returning_vs_win,
    "conference_season_report": reports.conference_season_report,
    "era_comparison_by_conference": reports.era_comparison_by_conference,
    "season_domain": reports.season_domain,
    "team_report_cards": reports.team_report_cards,
    "retention_trend_curves": curves.retention_trend_curves,
    "roster_size_trend_curve": curves.roster_size_trend_curve,
    "win_model_stratified_split": model.win_model_stratified_split,
    "win_share_ols_coefficients": model.win_share_ols_coefficients,
    "win_share_ols_fit_statistics": model.win_share_ols_fit_statistics,
}


TENURE_REPORT_JOBS = {
    "tenure_histogram": reports.tenure_histogram,
    "tenure_mean": reports.tenure_mean,
    "tenure_median": reports.tenure_median,
    "approx_tenure_quantiles": reports.approx_tenure_quantiles,
}


def build_report_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    """Write every report table from the stored fact, team and tenure tables (built first).

    Reports then read small stored tables instead of recomputing membership
    measures from the feeds and re-parsing directory pages for each report.
    """
    league = read_league(spark, out_dir)
    stored_fact, stored_teams, stored_tenures = league["team_season_fact"], league["teams"], league["player_tenures"]
    for name, job in REPORT_JOBS.items():
        replace_table(job(spark, tables_dir, fact=stored_fact, teams=stored_teams), f"{out_dir}/reports/{name}")
    for name, job in TENURE_REPORT_JOBS.items():
        replace_table(job(spark, tables_dir, tenures=stored_tenures), f"{out_dir}/reports/{name}")
    return list(REPORT_JOBS) + list(TENURE_REPORT_JOBS)


def main(argv: list[str] | None = None) -> None:
    """Command line: build the core tables, then the report tables."""
    from turnstile.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--tables", required=True, help="folder holding <name>.parquet input tables")
    p.add_argument("--out", required=True, help="folder for the versioned output tables")
    args = p.parse_args(argv)
    spark = build_session("turnstile-tables")
    for r in refresh_league_tables(spark, args.tables, args.out).collect():
        print(f"{r.table_name}: {r.rows} rows, {r.teams} teams, {r.unknown_teams} of them not in the directory")
    for name in build_report_tables(spark, args.tables, args.out):
        print(f"report {name}: written")


if __name__ == "__main__":
    main()
