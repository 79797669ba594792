"""What captured roster tables hold beyond the harmonised fields: every original column, and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import name_key
from turnstile.operators.harmonize import FIELD_RULES, field_value
from turnstile.plans.directory import studied_teams
from turnstile.plans.rosters import capture_pages, chosen_captures
from turnstile.sources.tables import read_table, written

#: Kinds of position by the first of their letters in the position text.
POSITIONS = {"G": "guards", "F": "forwards", "C": "centers"}


def body_rows(chosen: DataFrame) -> DataFrame:
    """One row per body row of each chosen roster table, with its place ``row_idx`` from 0, headers and cells."""
    return chosen.where(F.col("roster").isNotNull()).select(
        "team", "season", F.col("roster.headers").alias("headers"), F.posexplode("roster.rows").alias("row_idx", "cells"))


def _first_cell(cells: Column, places: Column) -> Column:
    """The first non-null cell at the given places."""
    return F.get(F.filter(F.transform(places, lambda p: F.get(cells, p)), lambda c: c.isNotNull()), 0)


def stack_by_header(chosen: DataFrame) -> DataFrame:
    """All body rows of each team's roster tables under the union of the team's headers.

    ``fields`` maps every header that any season of the team uses to the row's first non-null cell under it, null
    if there is none. Headers stay data, so teams with thousands of spellings between them still make one plan.
    Where each header stands is worked out once per table, not once per row.
    """
    tables = chosen.where(F.col("roster").isNotNull())
    headers = tables.select("team", F.explode("roster.headers").alias("h")).where(F.trim("h") != "")
    union = headers.groupBy("team").agg(F.array_sort(F.collect_set("h")).alias("keys"))
    places = F.transform("keys", lambda k: F.filter(
        F.transform("roster.headers", lambda h, i: F.when(h == k, i)), lambda i: i.isNotNull()))
    rows = (tables.join(union, "team").withColumn("places", places)
            .select("team", "season", "keys", "places", F.posexplode("roster.rows").alias("row_idx", "cells")))
    values = F.transform("places", lambda p: _first_cell(F.col("cells"), p))
    return rows.select("team", "season", "row_idx", F.map_from_arrays("keys", values).alias("fields"))


def position_kind(text: Column) -> Column:
    """'PG' and 'G/F' are guards, 'F/C' a forward: the first of G, F and C decides; null without any."""
    letter = F.upper(F.regexp_extract(text, "(?i)[GFC]", 0))
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in POSITIONS.items() for x in kv]), letter)


def position_mix(chosen: DataFrame) -> DataFrame:
    """Members per team-season and how many of them are guards, forwards, centers or of unknown position.

    A member is a distinct normalised name; of its rows, the first on the page with a known position counts.
    """
    headers, cells = F.col("headers"), F.col("cells")
    _, name_in, name_out = FIELD_RULES[0]
    rows = body_rows(chosen).select("team", "season", "row_idx", name_key(field_value(headers, cells, name_in, name_out)).alias("player"),
                                    position_kind(field_value(headers, cells, ["pos"], [])).alias("kind"))
    first = F.min(F.when(F.col("kind").isNotNull(), F.struct("row_idx", "kind")))["kind"]
    members = rows.where(F.col("player").isNotNull()).groupBy("team", "season", "player").agg(first.alias("kind"))
    return members.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("players"), *[F.count(F.when(F.col("kind") == k, True)).alias(k) for k in POSITIONS.values()],
        F.count(F.when(F.col("kind").isNull(), True)).alias("unknown"))


def home_state(hometown: Column) -> Column:
    """'Yordale, OK / Central High' gives OK: two letters after the last comma before any slash; else null."""
    state = F.upper(F.trim(F.regexp_extract(F.substring_index(hometown, "/", 1), ",([^,]*)$", 1)))
    return F.when(state.rlike("^[A-Z]{2}$"), state)


def home_states(chosen: DataFrame, team_states: DataFrame) -> DataFrame:
    """Where each team-season's members come from, beside the team's own state (``team_states``: team, team_state).

    A member is a distinct normalised name; of its rows, the first on the page with a readable state counts.
    """
    headers, cells = F.col("headers"), F.col("cells")
    _, name_in, name_out = FIELD_RULES[0]
    rows = body_rows(chosen).select("team", "season", "row_idx", name_key(field_value(headers, cells, name_in, name_out)).alias("player"),
                                    home_state(field_value(headers, cells, ["hometown"], [])).alias("state"))
    first = F.min(F.when(F.col("state").isNotNull(), F.struct("row_idx", "state")))["state"]
    members = rows.where(F.col("player").isNotNull()).groupBy("team", "season", "player").agg(first.alias("state"))
    states = members.groupBy("team", "season", "state").agg(F.count(F.lit(1)).alias("n")).join(team_states, "team", "left")
    located = F.coalesce(F.sum(F.when(F.col("state").isNotNull(), F.col("n"))), F.lit(0))
    home = F.coalesce(F.sum(F.when(F.col("state") == F.col("team_state"), F.col("n"))), F.lit(0))
    out = states.groupBy("team", "season", "team_state").agg(F.sum("n").alias("players"), located.alias("located"), F.count("state").alias("home_states"), home.alias("home"))
    return out.withColumn("in_state", F.when(F.col("team_state").isNotNull(), F.col("home"))).withColumn(
        "in_state_share", F.col("in_state") / F.nullif("located", F.lit(0))).drop("home")


# ---- jobs over a folder of tables ------------------------------------------------

def stack_raw_roster_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive of all captured roster rows with every original column; pages are parsed once and written."""
    chosen = chosen_captures(capture_pages(read_table(spark, tables_dir, "captures")))
    return stack_by_header(written(chosen.select("team", "season", "roster"), "roster-tables"))


def roster_position_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guards, forwards and centers on each team-season's captured roster."""
    return position_mix(chosen_captures(capture_pages(read_table(spark, tables_dir, "captures"))))


def home_state_recruiting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each team recruits in its own state, from the hometowns on its captured roster."""
    teams = studied_teams(read_table(spark, tables_dir, "listing_pages")).select("team", F.upper("state").alias("team_state"))
    return home_states(chosen_captures(capture_pages(read_table(spark, tables_dir, "captures"))), teams)
