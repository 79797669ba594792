"""Player movement and roster make-up: transfers between conferences and class-year mix.

Both read the roster feed; conferences come from the team dimension (teams
outside it form a null group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators.membership import members
from turnstile.plans.directory import team_conferences
from turnstile.sources.tables import read_table

# Class-year spellings after removing a redshirt prefix, lower-cased and without dots.
CLASS_CODES = {
    "fr": "FR", "freshman": "FR",
    "so": "SO", "soph": "SO", "sophomore": "SO",
    "jr": "JR", "junior": "JR",
    "sr": "SR", "senior": "SR",
    "gr": "GR", "grad": "GR", "graduate": "GR",
}
CLASSES = ["FR", "SO", "JR", "SR", "GR"]


def transfers(m: DataFrame) -> DataFrame:
    """(player_id, season, season_start, from_team, to_team) for every move between a
    player's consecutive observed seasons: the player left ``from_team`` and joined
    ``to_team``.

    The previous season is the player's own previous season with a membership
    (gaps allowed). Pairs are formed per player between two of that player's
    seasons only, so a pair set is bounded by one player's teams.
    """
    seasons = m.select("player_id", "season_start").distinct()
    w = Window.partitionBy("player_id").orderBy("season_start")
    prev = seasons.withColumn("prev_start", F.lag("season_start").over(w)).where(F.col("prev_start").isNotNull())
    cur = m.join(prev, ["player_id", "season_start"])
    before = m.select("player_id", F.col("season_start").alias("prev_start"), F.col("team").alias("from_team"))
    pairs = cur.join(before, ["player_id", "prev_start"]).where(F.col("team") != F.col("from_team"))
    # the player must have left from_team (not on it this season) and be new at to_team
    still_there = m.select("player_id", F.col("team").alias("from_team"), "season_start")
    was_there = m.select("player_id", F.col("team").alias("to_team"), F.col("season_start").alias("prev_start"))
    moved = (pairs.withColumnRenamed("team", "to_team")
             .join(still_there, ["player_id", "from_team", "season_start"], "left_anti")
             .join(was_there, ["player_id", "to_team", "prev_start"], "left_anti"))
    return moved.select("player_id", "season", "season_start", "from_team", "to_team")


def transfer_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players moving between conferences per season: from_conference, to_conference, season, players.

    A move is counted when a player leaves one team and joins another between
    consecutive observed seasons; each player counts once per flow and season.
    """
    m = members(read_table(spark, tables_dir, "roster_entries"))
    conf = team_conferences(read_table(spark, tables_dir, "listing_pages"))
    t = (transfers(m)
         .join(conf.select(F.col("team").alias("from_team"), F.col("conference").alias("from_conference")),
               "from_team", "left")
         .join(conf.select(F.col("team").alias("to_team"), F.col("conference").alias("to_conference")),
               "to_team", "left"))
    keys = ["from_conference", "to_conference", "season", "season_start"]
    return t.select(*keys, "player_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("players"))


def class_code(c) -> F.Column:
    """'R-Fr.', 'Freshman', 'FR' -> 'FR'; unknown spellings give null."""
    raw = F.lower(F.regexp_replace(F.trim(c), r"[.\s]", ""))
    base = F.regexp_replace(raw, r"^(r-|rs-|rs|r)(?=[a-z])", "")
    mapping = F.create_map(*[F.lit(x) for kv in CLASS_CODES.items() for x in kv])
    return F.try_element_at(mapping, base)


def is_redshirt(c) -> F.Column:
    """True for class spellings with a redshirt prefix ('R-Fr.', 'RS Sr.'); false for other spellings and for null."""
    raw = F.lower(F.regexp_replace(F.trim(c), r"[.\s]", ""))
    return F.coalesce(raw.rlike(r"^(r-|rs-|rs|r)(fr|so|jr|sr|gr|freshman|sophomore|junior|senior|graduate)"),
                      F.lit(False))


def roster_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team-season: members and how many are freshmen, sophomores, juniors, seniors,
    graduates, of unknown class, and redshirts, after normalising class spellings.

    A player listed twice in a team-season counts once, with the known class that was loaded last (the higher
    one if both came at once).
    """
    r = read_table(spark, tables_dir, "roster_entries").where(F.col("player_id").isNotNull())
    code = class_code(F.col("class_year"))
    order = F.array_position(F.array(*[F.lit(k) for k in CLASSES]), code)
    per_member = (r.groupBy("team", "season", "player_id")
                  .agg(F.max(F.when(code.isNotNull(), F.struct("loaded_at", order.alias("order"), code.alias("cls"))))["cls"].alias("cls"),
                       F.max(is_redshirt(F.col("class_year"))).alias("rs")))
    counts = [F.count(F.when(F.col("cls") == k, True)).alias(k.lower()) for k in CLASSES]
    return (per_member.groupBy("team", "season")
            .agg(F.count(F.lit(1)).alias("members"), *counts,
                 F.count(F.when(F.col("cls").isNull(), True)).alias("unknown"),
                 F.count(F.when(F.col("rs"), True)).alias("redshirt"))
            .withColumn("season_start", F.substring("season", 1, 4).try_cast("int")))


def transfer_share_by_era(spark: SparkSession, tables_dir: str, cutoff: int = 2021) -> DataFrame:
    """Share of each roster that arrived from another team, before and after the rule change.

    Per team-season: players who joined the team from another team since their
    previous observed season, divided by the roster size. The first season of
    the feed is left out (nobody has a previous season there yet). Unweighted
    means over team-seasons per era, nationally and per conference (teams
    outside the dimension form a null group).
    Columns: scope, conference, era, team_seasons, transfer_share.
    """
    from turnstile.operators.membership import previous_season_links
    from turnstile.plans.reports import scoped

    m = members(read_table(spark, tables_dir, "roster_entries"))
    sizes = previous_season_links(m).select("team", "season", "season_start", "roster_size")
    first = m.agg(F.min("season_start")).scalar()
    incoming = (transfers(m).select(F.col("to_team").alias("team"), "season", "player_id").distinct()
                .groupBy("team", "season").agg(F.count(F.lit(1)).alias("incoming")))
    conf = team_conferences(read_table(spark, tables_dir, "listing_pages"))
    per_ts = (sizes.where(F.col("season_start") > first)
              .join(incoming, ["team", "season"], "left")
              .join(conf, "team", "left")
              .withColumn("share", F.coalesce("incoming", F.lit(0)) / F.col("roster_size"))
              .withColumn("era", F.when(F.col("season_start") < cutoff, "pre").otherwise("post")))
    out = scoped(per_ts, [F.count(F.lit(1)).alias("team_seasons"), F.avg("share").alias("transfer_share")],
                 levels=("national", "conference"), extra=["era"])
    return out.select("scope", F.col("name").alias("conference"), "era", "team_seasons", "transfer_share")


# ---- the same result stated in SQL (DuckDB, tables registered as views under their names) ----

ROSTER_CLASS_MIX_SQL = """
WITH r AS (
  SELECT team, season, player_id, loaded_at, lower(regexp_replace(trim(class_year), '[.\\s]', '', 'g')) AS raw
  FROM roster_entries WHERE player_id IS NOT NULL),
c AS (
  SELECT team, season, player_id, loaded_at,
         CASE regexp_replace(raw, '^(r-|rs-|rs|r)([a-z])', '\\2')
           WHEN 'fr' THEN 'FR' WHEN 'freshman' THEN 'FR'
           WHEN 'so' THEN 'SO' WHEN 'soph' THEN 'SO' WHEN 'sophomore' THEN 'SO'
           WHEN 'jr' THEN 'JR' WHEN 'junior' THEN 'JR'
           WHEN 'sr' THEN 'SR' WHEN 'senior' THEN 'SR'
           WHEN 'gr' THEN 'GR' WHEN 'grad' THEN 'GR' WHEN 'graduate' THEN 'GR' END AS code,
         coalesce(regexp_matches(raw, '^(r-|rs-|rs|r)(fr|so|jr|sr|gr|freshman|sophomore|junior|senior|graduate)'),
                  false) AS rs
  FROM r),
m AS (SELECT team, season, player_id, bool_or(rs) AS rs,
             arg_max(code, epoch_us(loaded_at) * 8 + list_position(['FR', 'SO', 'JR', 'SR', 'GR'], code)) AS code
      FROM c GROUP BY team, season, player_id)
SELECT team, season, count(*) AS members,
       count(*) FILTER (WHERE code = 'FR') AS fr, count(*) FILTER (WHERE code = 'SO') AS so,
       count(*) FILTER (WHERE code = 'JR') AS jr, count(*) FILTER (WHERE code = 'SR') AS sr,
       count(*) FILTER (WHERE code = 'GR') AS gr, count(*) FILTER (WHERE code IS NULL) AS unknown,
       count(*) FILTER (WHERE rs) AS redshirt, TRY_CAST(substr(season, 1, 4) AS INTEGER) AS season_start
FROM m GROUP BY team, season
"""
