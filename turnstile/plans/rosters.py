"""Roster rows from captured roster pages, and the fetch manifest around them.

A team-season may have been fetched several times (attempts 1, 2, 3, rarely
a later re-capture). The usable capture is the lowest attempt whose page
holds a table outside comments and scripts; its roster table is the first
table with a body row and a roster marker in its header. Each page is parsed
once; the choice of table is an array expression on the parsed page, and
only the chosen table's rows travel through the shuffle that compares the
attempts of a team-season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import fill_template, format_season, name_key, season_label
from turnstile.operators.harmonize import (
    FIELD_RULES,
    ROSTER_FIELDS,
    ROSTER_MARKERS,
    field_value,
    harmonized_fields,
    header_field,
    roster_table,
)
from turnstile.operators.membership import retention as retention_of
from turnstile.operators.pages import page_table_rows, parse_pages
from turnstile.plans.directory import studied_teams, teams_with_sites
from turnstile.sources.tables import read_table

FIRST_SEASON, LAST_SEASON = 2014, 2024
ROSTER_PATH = "sports/mens-basketball/roster/"

ROSTER_COLUMNS = ["team", "season"] + ROSTER_FIELDS


def capture_pages(captures: DataFrame, markers: list[str] = ROSTER_MARKERS) -> DataFrame:
    """One row per capture: team, season, attempt, page_id, usable, roster (chosen table or null)."""
    parsed = parse_pages(captures, ["team", "season", "attempt", "page_id", "fetched_at"])
    return parsed.select("team", "season", "attempt", "page_id", "fetched_at",
                         (F.size("tables") > 0).alias("usable"),
                         roster_table(F.col("tables"), markers).alias("roster"))


def chosen_captures(pages: DataFrame) -> DataFrame:
    """The usable capture of each team-season (lowest attempt; then earliest fetch, then page_id).

    The window is partitioned by team-season, so it holds that team-season's few
    attempts only, however many seasons or rows a team has.
    """
    w = Window.partitionBy("team", "season")
    first = F.min(F.when(F.col("usable"), F.struct("attempt", "fetched_at", "page_id"))).over(w)
    return (pages.withColumn("first", first)
            .where(F.col("usable") & (F.struct("attempt", "fetched_at", "page_id") == F.col("first")))
            .drop("first"))


def roster_rows(chosen: DataFrame, rules=FIELD_RULES) -> DataFrame:
    """Harmonised roster rows of the chosen captures; rows without a name are dropped."""
    rows = chosen.where(F.col("roster").isNotNull()).select(
        "team", "season", F.col("roster.headers").alias("headers"),
        F.explode("roster.rows").alias("cells"))
    out = rows.select("team", "season", *harmonized_fields(F.col("headers"), F.col("cells"), rules))
    return out.where(F.col("player_name").isNotNull())


def manifest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster URL manifest of all studied teams, from the directory pages and the override rules."""
    teams = teams_with_sites(studied_teams(read_table(spark, tables_dir, "listing_pages")),
                             read_table(spark, tables_dir, "detail_pages"))
    return roster_url_manifest(teams, read_table(spark, tables_dir, "url_overrides"))


def rosters_from_captures(captures: DataFrame) -> DataFrame:
    """team, season, player_name, jersey, height, weight, class_year; repeats stay."""
    return roster_rows(chosen_captures(capture_pages(captures)))


def with_name_keys(rosters: DataFrame) -> DataFrame:
    """Add ``player_key``: a 64-bit hash of the normalised name (case and spacing never matter)."""
    return rosters.withColumn("player_key", name_key("player_name"))


def season_labels(first: int = FIRST_SEASON, last: int = LAST_SEASON):
    """Array column of the season labels first-(first+1) to last-(last+1)."""
    return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda y: season_label(y))


def team_seasons(teams: DataFrame, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Every team with every season label, and the team's other columns."""
    return teams.withColumn("season", F.explode(season_labels(first, last)))


def roster_url_manifest(teams: DataFrame, overrides: DataFrame, first: int = FIRST_SEASON,
                        last: int = LAST_SEASON, path: str = ROSTER_PATH) -> DataFrame:
    """One roster URL per team and season: the team's template if it has one, else site + path + season."""
    grid = team_seasons(teams.select("team", "website"), first, last)
    o = overrides.select("team", "template", "prefix", "season_style")
    joined = grid.join(o, "team", "left")
    custom = fill_template("template", format_season("season", "season_style"), "prefix")
    default = F.concat(F.col("website"), F.lit(path), F.col("season"))
    return joined.select("team", "season",
                         F.when(F.col("template").isNotNull(), custom).otherwise(default).alias("url"))


def capture_status(pages: DataFrame, rules=FIELD_RULES) -> DataFrame:
    """Per fetched team-season: attempts, usable, with_roster and players (named roster rows).

    One window pass over the parsed pages and an aggregate on the same
    partitioning, so the pages are parsed and shuffled once.
    """
    w = Window.partitionBy("team", "season")
    key = F.struct("attempt", "fetched_at", "page_id")
    first = F.min(F.when(F.col("usable"), key)).over(w)
    _, inc, exc = rules[0]
    named = F.size(F.filter(F.col("roster.rows"), lambda cells: field_value(
        F.col("roster.headers"), cells, inc, exc).isNotNull()))
    x = pages.withColumn("chosen", F.coalesce(F.col("usable") & (key == first), F.lit(False)))
    return x.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("usable").alias("usable"),
        F.max(F.col("chosen") & F.col("roster").isNotNull()).alias("with_roster"),
        F.coalesce(F.sum(F.when(F.col("chosen"), named)), F.lit(0)).alias("players"))


# ---- jobs over a folder of tables ------------------------------------------------

def build_roster_url_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster page URL of every studied team and season 2014-15 to 2024-25."""
    return manifest_from_tables(spark, tables_dir)


def build_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonised roster rows from the captured roster pages."""
    return rosters_from_captures(read_table(spark, tables_dir, "captures"))


def extract_page_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every HTML table of every captured roster page as header and cell arrays."""
    return page_table_rows(read_table(spark, tables_dir, "captures"))


def report_failed_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest team-seasons for which no fetch attempt gave a usable page."""
    return failed_captures(manifest_from_tables(spark, tables_dir), capture_pages(read_table(spark, tables_dir, "captures")))


def failed_captures(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of the manifest (team, season, maybe url) without a usable page among the parsed captures, and how often they were tried."""
    status = pages.groupBy("team", "season").agg(F.count(F.lit(1)).alias("attempts"),
                                                 F.max(F.col("usable").cast("int")).alias("ok"))
    return (manifest.join(status, ["team", "season"], "left")
            .where(F.coalesce(F.col("ok"), F.lit(0)) == 0)
            .select("team", "season", *[c for c in manifest.columns if c == "url"],
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def capture_coverage_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per studied team: manifest seasons, fetched, usable, with a roster table, with players, attempts."""
    manifest = manifest_from_tables(spark, tables_dir).select("team", "season", F.lit(True).alias("listed"))
    status = capture_status(capture_pages(read_table(spark, tables_dir, "captures")))
    both = manifest.join(status, ["team", "season"], "full")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    by_team = both.groupBy("team").agg(
        F.count(F.when(listed, True)).alias("seasons"),
        F.count(F.when(listed & (F.col("attempts") > 0), True)).alias("fetched"),
        F.count(F.when(listed & F.col("usable"), True)).alias("usable"),
        F.count(F.when(listed & F.col("with_roster"), True)).alias("with_roster"),
        F.count(F.when(listed & (F.col("players") > 0), True)).alias("with_players"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("attempts"))
    return by_team.where(F.col("seasons") > 0)


def roster_header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw roster header spellings in use, how many chosen roster tables carry each, and the field it feeds."""
    chosen = chosen_captures(capture_pages(read_table(spark, tables_dir, "captures")))
    headers = (chosen.where(F.col("roster").isNotNull())
               .select("team", "season", F.explode(F.array_distinct(
                   F.filter("roster.headers", lambda h: h.isNotNull()))).alias("header")))
    return (headers.groupBy("header").agg(F.count(F.lit(1)).alias("tables"))
            .withColumn("field", header_field(F.col("header"))))


def assign_name_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured roster rows with a player key derived from the normalised name."""
    return with_name_keys(rosters_from_captures(read_table(spark, tables_dir, "captures")))


def retention_from_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster size and retention straight from captured pages, with name-based player keys."""
    from turnstile.functions.columns import season_start
    r = with_name_keys(rosters_from_captures(read_table(spark, tables_dir, "captures")))
    m = (r.where(F.col("player_key").isNotNull())
         .select("team", "season", F.col("player_key").alias("player_id")).distinct()
         .withColumn("season_start", season_start("season")))
    return retention_of(m)
