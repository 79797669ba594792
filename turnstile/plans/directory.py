"""The team dimension, built from captured directory pages.

Listing pages hold the paged member directory (one table per page, a
"next" control that is disabled on the last page); detail pages hold each
member's links, among them the athletics site; a colour sheet gives the
k-th studied team its chart colour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.columns import drop_last_word, normalize_site
from turnstile.operators.ordinal import attach_by_position
from turnstile.operators.pages import nth_block_link, parse_pages
from turnstile.sources.tables import read_table, written

# The seven conferences the study covers, as the directory spells them.
STUDIED_CONFERENCES = [
    "Great Lakes Conference",
    "Prairie Ten Conference",
    "High Plains 12 Conference",
    "Tidewater Coast Conference",
    "Southern Pines Conference",
    "Sierra West Conference",
    "Pacific Shore Conference",
]

DIRECTORY_BASE = "https://directory.example.org/"

# Directory columns: header text -> output column.
DIRECTORY_COLUMNS = [
    ("Name", "team"),
    ("Conference", "conference"),
    ("Division", "division"),
    ("Reclass Division", "reclass_division"),
    ("Public/Private", "public_private"),
    ("HBCU", "hbcu"),
    ("Region", "region"),
    ("State", "state"),
]

DROPPED_COLUMNS = ["division", "reclass_division", "public_private", "hbcu", "region"]


def directory_rows(listing_pages: DataFrame) -> DataFrame:
    """Body rows of each listing page's first table, up to and including the listing's last page.

    The last page is the smallest page_no whose ``a#dirTable_next`` class contains
    'disabled'; stale pages after it never contribute (all pages if none is last).
    Columns: listing, page_no, page_id, row_idx, the directory columns, relative_link.
    """
    # Each page is parsed once and written. The last page comes from page numbers and link classes alone, as one
    # small row per listing, so the parsed tables of a listing are never gathered.
    parsed = written(parse_pages(listing_pages, ["page_id", "listing", "page_no"], row_links=True, class_of="a#dirTable_next"), "listings")
    last = parsed.where(F.col("id_class").contains("disabled")).groupBy("listing").agg(F.min("page_no").alias("last_page"))
    pages = (parsed.join(last, "listing", "left")
             .where(F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page")))
             .select("page_id", "listing", "page_no", F.get("tables", 0).alias("t"))
             .where(F.col("t").isNotNull()))
    rows = pages.select("page_id", "listing", "page_no", F.col("t.headers").alias("headers"),
                        F.col("t.links").alias("all_links"),
                        F.posexplode("t.rows").alias("row_idx", "cells"))

    def cell(header: str):
        pos = F.array_position(F.col("headers"), F.lit(header)).cast("int")
        return F.when(pos > 0, F.get(F.col("cells"), pos - 1))

    return rows.select(
        "listing", "page_no", "page_id", F.col("row_idx").cast("int").alias("row_idx"),
        *[cell(h).alias(c) for h, c in DIRECTORY_COLUMNS],
        F.get(F.get(F.col("all_links"), F.col("row_idx")), 0).alias("relative_link"),
    )


def first_appearance(rows: DataFrame) -> DataFrame:
    """One row per team: its first appearance by (listing, page_no, row position).

    A min-of-struct aggregate, combined map-side, so a team repeated on many
    pages never gathers in one task.
    """
    payload = [c for _, c in DIRECTORY_COLUMNS if c != "team"] + ["relative_link"]
    best = F.min(F.struct("listing", "page_no", "row_idx", "page_id", *payload)).alias("b")
    return (rows.where(F.col("team").isNotNull()).groupBy("team").agg(best)
            .select("team", *[F.col(f"b.{c}").alias(c) for c in ["listing", "page_no", "row_idx", "page_id"] + payload]))


def assemble_directory(listing_pages: DataFrame) -> DataFrame:
    """The whole directory, all conferences, one row per team with its detail link."""
    d = first_appearance(directory_rows(listing_pages))
    return d.select(*[c for _, c in DIRECTORY_COLUMNS], "relative_link")


def team_websites(detail_pages: DataFrame) -> DataFrame:
    """Athletics site per detail page url: the 2nd link of the 2nd ``div.list-group``.

    One row per url; when a url was captured more than once, the latest
    fetched_at wins, then the largest page_id. ``website`` has an https scheme
    and a closing slash.
    """
    parsed = parse_pages(detail_pages, ["url", "fetched_at", "page_id"], tables=False,
                         block=("div", "list-group"))
    links = parsed.select("url", "fetched_at", "page_id",
                          nth_block_link("blocks", 1, 1).alias("raw_link"))
    # Only the small parsed result is shuffled: the latest capture per url wins.
    best = links.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "raw_link")).alias("b"))
    return best.select("url", F.col("b.raw_link").alias("raw_link")) \
        .withColumn("website", normalize_site("raw_link"))


def studied_teams(listing_pages: DataFrame, conferences: list[str] = STUDIED_CONFERENCES) -> DataFrame:
    """Directory teams of the studied conferences, one row each, with their first-appearance position."""
    rows = directory_rows(listing_pages).where(F.col("conference").isin(conferences))
    return first_appearance(rows).drop(*DROPPED_COLUMNS)


def teams_with_sites(teams: DataFrame, detail_pages: DataFrame,
                     base_url: str = DIRECTORY_BASE) -> DataFrame:
    """Attach each team's normalised athletics site through its detail page url."""
    sites = team_websites(detail_pages).select("url", "website")
    return (teams.withColumn("url", F.concat(F.lit(base_url), F.col("relative_link")))
            .join(sites, "url", "left").drop("url"))


def team_dimension(listing_pages: DataFrame, detail_pages: DataFrame, team_colors: DataFrame,
                   conferences: list[str] = STUDIED_CONFERENCES,
                   base_url: str = DIRECTORY_BASE) -> DataFrame:
    """team, conference, relative_link, website, hex_color for the studied conferences.

    conference drops the directory's last word ('Sierra West Conference' ->
    'Sierra West'). The k-th studied team by first appearance gets the colour of
    the k-th smallest ordinal of the colour sheet.
    """
    teams = attach_by_position(
        studied_teams(listing_pages, conferences), ["listing", "page_no", "row_idx", "page_id", "team"],
        team_colors.select("ordinal", F.col("hex_code").alias("hex_color")), ["ordinal"], "k")
    out = teams_with_sites(teams, detail_pages, base_url)
    return out.select("team", drop_last_word("conference").alias("conference"),
                      "relative_link", "website", "hex_color")


def team_conferences(listing_pages: DataFrame,
                     conferences: list[str] = STUDIED_CONFERENCES) -> DataFrame:
    """(team, conference) of the studied teams, without the detail pages or colours."""
    return studied_teams(listing_pages, conferences).select(
        "team", drop_last_word("conference").alias("conference"))


# ---- jobs over a folder of tables ------------------------------------------------

def build_team_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team dimension of the studied conferences (listing pages, detail pages, colour sheet)."""
    return team_dimension(read_table(spark, tables_dir, "listing_pages"),
                          read_table(spark, tables_dir, "detail_pages"),
                          read_table(spark, tables_dir, "team_colors"))


def assemble_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole paged directory, one row per team with its detail link."""
    return assemble_directory(read_table(spark, tables_dir, "listing_pages"))


def resolve_team_websites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised athletics site of every captured detail page url."""
    return team_websites(read_table(spark, tables_dir, "detail_pages"))


def conference_palette(spark: SparkSession, tables_dir: str,
                       palette: list[str] | None = None) -> DataFrame:
    """Chart colour per studied conference by sorted rank, plus black for the national series."""
    palette = palette or CONFERENCE_PALETTE
    conf = (team_conferences(read_table(spark, tables_dir, "listing_pages"))
            .where(F.col("conference").isNotNull()).select("conference").distinct())
    # The domain is the handful of studied conferences, so one ordered window is bounded.
    ranked = conf.withColumn("rank", F.row_number().over(Window.orderBy("conference")).cast("int"))
    colors = F.array(*[F.lit(c) for c in palette])
    out = ranked.withColumn("color", F.try_element_at(colors, F.col("rank")))
    national = spark.createDataFrame([(None, None, "#000000")], "conference string, rank int, color string")
    return out.select("conference", "rank", "color").unionByName(national)


# Chart colours of the conferences in sorted order.
CONFERENCE_PALETTE = ["#013CA6", "#C41230", "#ED1A39", "#0088CE", "#4f2d7f", "#22356B", "#2CCCD3"]


def team_picker_labels(spark: SparkSession, tables_dir: str, width: int = 20) -> DataFrame:
    """Team choices per conference in name order, with long names shortened for display."""
    from turnstile.functions.columns import truncate_label
    teams = team_conferences(read_table(spark, tables_dir, "listing_pages"))
    w = Window.partitionBy("conference").orderBy("team")
    return teams.select("conference", "team", F.row_number().over(w).cast("int").alias("position"),
                        truncate_label("team", width).alias("label"))
