"""Captured rosters with all original columns, position mix, and colours from a sheet."""

import datetime as dt
import tempfile

import pytest
from league import write_tables
from pyspark.sql import functions as F

from turnstile.plans import raw_rosters, rosters, team_colors
from turnstile.sources.tables import new_folder, write_csv

T0 = dt.datetime(2024, 4, 1)


def _page(headers, rows):
    cells = lambda tag, row: "".join(f"<{tag}>{c}</{tag}>" for c in row)
    return f"<table><tr>{cells('th', headers)}</tr>{''.join(f'<tr>{cells('td', r)}</tr>' for r in rows)}</table>"


@pytest.fixture(scope="module")
def captures_dir(spark):
    """Made-up pages whose headers drift, repeat and go missing."""
    pages = [("A", "2019-20", 1, _page(["Name", "Ht", "Pos", "Pos", ""], [["Al", "6-1", "", "G/F", "x"], ["Al", "6-2", "C", "", "y", "beyond"], ["", "6-3", "C", "", ""]])),
             ("A", "2020-21", 1, None),
             ("A", "2020-21", 2, _page(["NAME", "HT", "Position", "Home"], [["Bo", "6-4", "pf", "Reno"], ["Cy", "", "n/a"], ["AL ", "6-1", "--", ""], ["Al", "6-1", "Center", ""]])),
             ("a", "2020-21", 1, _page(["Name", "Ht"], [["Di", "6-0"]]))]
    folder = tempfile.mkdtemp(prefix="pages-")
    rows = [(i, team, season, attempt, "u", T0, html) for i, (team, season, attempt, html) in enumerate(pages)]
    spark.createDataFrame(rows, "page_id bigint, team string, season string, attempt int, url string, fetched_at timestamp, html string") \
        .write.parquet(f"{folder}/captures.parquet")
    return folder


def test_stacked_rows_keep_every_original_column(spark, captures_dir):
    got = {(r.team, r.season, r.row_idx): r.fields for r in raw_rosters.stack_raw_roster_tables(spark, captures_dir).collect()}
    none = dict.fromkeys(["HT", "Home", "Ht", "NAME", "Name", "Pos", "Position"])
    assert got == {
        ("A", "2019-20", 0): none | {"Name": "Al", "Ht": "6-1", "Pos": "G/F"},  # the first filled cell of a repeated header
        ("A", "2019-20", 1): none | {"Name": "Al", "Ht": "6-2", "Pos": "C"},
        ("A", "2019-20", 2): none | {"Ht": "6-3", "Pos": "C"},
        ("A", "2020-21", 0): none | {"NAME": "Bo", "HT": "6-4", "Position": "pf", "Home": "Reno"},
        ("A", "2020-21", 1): none | {"NAME": "Cy", "Position": "n/a"},
        ("A", "2020-21", 2): none | {"NAME": "AL", "HT": "6-1", "Position": "--"},
        ("A", "2020-21", 3): none | {"NAME": "Al", "HT": "6-1", "Position": "Center"},
        ("a", "2020-21", 0): {"Name": "Di", "Ht": "6-0"}}


def test_first_known_position_of_a_member_counts(spark, captures_dir):
    got = {(r.team, r.season): tuple(r)[2:] for r in raw_rosters.roster_position_mix(spark, captures_dir).collect()}
    assert got == {("A", "2019-20"): (1, 1, 0, 0, 0), ("A", "2020-21"): (3, 0, 1, 1, 1), ("a", "2020-21"): (1, 0, 0, 0, 1)}


def test_stack_and_mix_agree_with_rosters(spark, data_root):
    sf = f"{data_root}/sf0.001"
    raw = raw_rosters.stack_raw_roster_tables(spark, sf)
    named = raw.where(F.exists(F.map_entries("fields"), lambda e: F.lower(e["key"]).contains("name") & e["value"].isNotNull()))
    assert named.count() == rosters.build_rosters(spark, sf).count()
    assert raw.groupBy("team").agg(F.count_distinct(F.map_keys("fields")).alias("n")).where("n > 1").count() == 0
    mix = raw_rosters.roster_position_mix(spark, sf)
    assert mix.where("players != guards + forwards + centers + unknown").count() == 0
    sizes = rosters.retention_from_captures(spark, sf).select("team", "season", "roster_size")
    assert mix.select("team", "season", "players").exceptAll(sizes).count() == 0 and mix.count() == sizes.count()


def test_colors_from_a_sheet(spark):
    folder = tempfile.mkdtemp(prefix="league-")
    write_tables(spark, folder)
    sheet = new_folder(spark, "sheet")
    # made up for the test: codes as people type them
    write_csv(spark.createDataFrame([(9, " #d5a\n"), (2, 'red, "dark"')], "ordinal long, Hex_Code string"), sheet)
    got = {r.team: tuple(r)[1:] for r in team_colors.colors_from_sheet(spark, folder, sheet).collect()}
    assert got == {"Alpha": (2, 'red, "dark"', None), "Beta": (9, " #d5a\n", "#DD55AA"), "Gamma": (None, None, None)}


def test_color_repair(spark):
    codes = {"0df672": "#0DF672", "#D52": "#DD5522", "#dd5522": "#DD5522", "##D52": None, "12345": None, "#12345G": None, "": None,
             None: None, "  #ABCDEF ": "#ABCDEF", "a\nb": None, "abcdef\n1": None}
    df = spark.createDataFrame([(c,) for c in codes], "c string").withColumn("color", team_colors.repaired_color(F.col("c")))
    rows = df.withColumn("again", team_colors.repaired_color(F.col("color"))).collect()
    assert {r.c: r.color for r in rows} == codes and all(r.color == r.again for r in rows)
