"""The team-season fact table and the member-level jobs around it.

Fact rows: one per team-season with members (distinct known players):
roster_size, retention, experience, min_returning, pts_returning and the
team's win share. The fact is the base of every dashboard report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.columns import collapse_ws, is_season_label, normalize_name
from turnstile.operators.membership import (
    member_lists,
    members,
    player_seasons,
    player_tenures,
    previous_season_links as links_of,
    roster_measures,
)
from turnstile.operators.stats import current_stats, returning_shares
from turnstile.plans.directory import team_conferences
from turnstile.sources.tables import (
    SCHEMAS,
    new_folder,
    read_table,
    read_versioned,
    replace_table,
    written,
)

FACT_COLUMNS = ["team", "season", "season_start", "roster_size", "retention", "experience",
                "min_returning", "pts_returning", "win_pct"]


def team_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per team-season; repeated rows of a team-season are identical."""
    return outcomes.groupBy("team", "season").agg(F.max("win_pct").alias("win_pct"))


def team_season_fact(roster_entries: DataFrame, player_stats: DataFrame,
                     outcomes: DataFrame) -> DataFrame:
    """The fact table; joins meet at team-season grain except the stats-to-members join,
    which is keyed on the full (team, season, player_id).

    The distinct members are written once: the roster feed is read and shuffled a single
    time, and every measure starts from the much smaller member table.
    """
    m = written(members(roster_entries), "members")
    links = links_of(m)
    measures = roster_measures(m, links)
    shares = returning_shares(m, links, current_stats(player_stats))
    return (measures.join(shares, ["team", "season"], "left")
            .join(team_outcomes(outcomes), ["team", "season"], "left")
            .select(*FACT_COLUMNS))


def fact_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team-season fact built from the roster feed, the stats feed and the outcomes of ``tables_dir``."""
    return team_season_fact(read_table(spark, tables_dir, "roster_entries"),
                            read_table(spark, tables_dir, "player_stats"),
                            read_table(spark, tables_dir, "outcomes"))


def fact_source(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """A stored fact table when one is given, else the fact built from the input tables."""
    return fact.select(*FACT_COLUMNS) if fact is not None else fact_from_tables(spark, tables_dir)


def conference_source(spark: SparkSession, tables_dir: str, teams: DataFrame | None = None) -> DataFrame:
    """(team, conference) from a stored team dimension when given, else from the directory pages."""
    if teams is not None:
        return teams.select("team", "conference")
    return team_conferences(read_table(spark, tables_dir, "listing_pages"))


def fact_with_conference(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None,
                         teams: DataFrame | None = None) -> DataFrame:
    """Fact rows with the team's studied conference (null outside the team dimension)."""
    return fact_source(spark, tables_dir, fact).join(conference_source(spark, tables_dir, teams), "team", "left")


def write_fact(fact: DataFrame, table_dir: str) -> str:
    """Store the fact table as a new version; a repeated run replaces it without adding rows."""
    return replace_table(fact.select(*FACT_COLUMNS), table_dir)


def attach_retention(fact: DataFrame, roster_entries: DataFrame) -> DataFrame:
    """Replace the fact's retention by freshly computed retention, matched on (team, season).

    Every other column and every row stays; rows without members get null.
    """
    fresh = roster_measures(members(roster_entries)).select(
        "team", "season", F.col("retention").alias("fresh"))
    return (fact.drop("retention").join(fresh, ["team", "season"], "left")
            .withColumnRenamed("fresh", "retention").select(*FACT_COLUMNS))


# ---- jobs over a folder of tables ------------------------------------------------

def build_team_season_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per team-season: size, retention, experience, returning shares, win share."""
    return fact_from_tables(spark, tables_dir)


def attach_retention_to_fact(spark: SparkSession, tables_dir: str,
                             fact_dir: str | None = None) -> DataFrame:
    """Rewrite the stored fact table from itself with fresh retention.

    The new version is written beside the one being read and the table is
    repointed afterwards, so no file still being read is overwritten. Without a
    ``fact_dir`` the fact is first built and stored in a new folder of the work dir.
    """
    if fact_dir is None:
        fact_dir = new_folder(spark, "fact")
        write_fact(fact_from_tables(spark, tables_dir), fact_dir)
    stored = read_versioned(spark, fact_dir)
    roster_entries = read_table(spark, tables_dir, "roster_entries")
    replace_table(attach_retention(stored, roster_entries), fact_dir)
    return read_versioned(spark, fact_dir)


def merge_stat_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current season totals: one row per (team, season, player_id), latest report wins."""
    return current_stats(read_table(spark, tables_dir, "player_stats"))


def upsert_current_stats(spark: SparkSession, updates: DataFrame, table_dir: str) -> DataFrame:
    """Upsert stats rows into the current stats table kept at ``table_dir``.

    The merge keeps the latest report per (team, season, player_id), so
    applying the same updates again leaves the table unchanged. The new
    version is written beside the one being read.
    """
    current = read_versioned(spark, table_dir)
    merged = current_stats(updates if current is None else current.unionByName(updates))
    replace_table(merged, table_dir)
    return read_versioned(spark, table_dir)


def build_player_tenures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons each player spent with each team, with the team's conference."""
    m = members(read_table(spark, tables_dir, "roster_entries"))
    conf = team_conferences(read_table(spark, tables_dir, "listing_pages"))
    return (player_tenures(m).join(conf, "team", "left")
            .select("player_id", "team", "conference", "num_seasons"))


def player_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of seasons played per player on any team, for every season played."""
    return player_seasons(members(read_table(spark, tables_dir, "roster_entries")))


def team_member_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, a map from season to the name-ordered list of member ids."""
    return member_lists(read_table(spark, tables_dir, "roster_entries"))


def roster_churn_by_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning players, newcomers, other arrivals and departures per team-season."""
    r = roster_measures(members(read_table(spark, tables_dir, "roster_entries")))
    return r.select("team", "season", "season_start", "roster_size", "returning", "newcomers",
                    "other_arrivals", "departed")


def previous_season_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed team-season with its team's previous observed season and a gap flag."""
    links = links_of(members(read_table(spark, tables_dir, "roster_entries")))
    return links.select("team", "season", "season_start", "previous_season", "gap")


def shared_name_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised names carried by two or more registry ids (name keys would merge them)."""
    r = read_table(spark, tables_dir, "roster_entries").where(
        F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
    g = (r.withColumn("name_key", normalize_name("player_name"))
         .groupBy("name_key")
         .agg(F.sort_array(F.collect_set("player_id")).alias("player_ids"),
              F.size(F.collect_set("team")).cast("bigint").alias("teams"),
              F.count(F.lit(1)).alias("rows")))
    return g.where(F.size("player_ids") >= 2)


def validate_roster_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its first problem (null when clean)."""
    return tag_roster_problems(read_table(spark, tables_dir, "roster_entries"))


FEED_COLUMNS = [f.name for f in SCHEMAS["roster_entries"].fields]


#: Copies of a repeated row that one task expands at a time.
COPY_CHUNK = 4096


def expand_copies(counted: DataFrame, cols: list[str], copies: str = "copies",
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """Re-expand (row, copies) into one row per copy with its number ``copy`` from 1.

    Every group is cut into parts of at most ``chunk`` copies. Parts are dealt over the
    cluster by a hash of the row and the part number, and expand there, so no single
    task emits all copies of a row that is repeated a huge number of times.
    """
    parts = counted.select(*cols, copies, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(copies) - 1) / chunk))).alias("part"))
    n = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = F.least((F.col("part") + 1) * chunk, F.col(copies))
    return (parts.repartition(n, *cols, "part")
            .select(*cols, F.explode(F.sequence(F.col("part") * chunk + 1, end)).alias("copy")))


def tag_roster_problems(feed: DataFrame) -> DataFrame:
    """Tag each row: missing_player_id, missing_name, bad_season, repeat (copies beyond the first).

    Copies of a row are identical, so numbering them only needs a count per
    distinct row: a map-side combined aggregate keeps one row per distinct
    value with its multiplicity, which is then expanded back (in chunks for a
    hot group), never gathering a repeated row's copies in a window partition.
    """
    counted = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    expanded = expand_copies(counted, FEED_COLUMNS)
    problem = (F.when(F.col("player_id").isNull(), F.lit("missing_player_id"))
               .when(F.col("player_name").isNull() | (collapse_ws("player_name") == ""),
                     F.lit("missing_name"))
               .when(~is_season_label("season"), F.lit("bad_season"))
               .when(F.col("copy") > 1, F.lit("repeat")))
    return expanded.select(*FEED_COLUMNS, problem.alias("problem"))


def write_validated_feed(tagged: DataFrame, rosters_dir: str, quarantine_dir: str) -> tuple[str, str]:
    """Clean rows go to the roster table, problem rows to the quarantine table; returns both versions."""
    clean = replace_table(tagged.where(F.col("problem").isNull()).drop("problem"), rosters_dir,
                          partition_by=["season"])
    bad = replace_table(tagged.where(F.col("problem").isNotNull()), quarantine_dir)
    return clean, bad


def stats_roster_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team-season: members, members with stats, stats for non-members, stats rows without id."""
    m = members(read_table(spark, tables_dir, "roster_entries")).select(
        "team", "season", "player_id", F.lit(True).alias("member"))
    stats = read_table(spark, tables_dir, "player_stats")
    keys = (stats.where(F.col("player_id").isNotNull())
            .select("team", "season", "player_id").distinct()
            .withColumn("has_stats", F.lit(True)))
    both = m.join(keys, ["team", "season", "player_id"], "full")
    per = both.groupBy("team", "season").agg(
        F.count(F.when(F.col("member"), True)).alias("members"),
        F.count(F.when(F.col("member") & F.col("has_stats"), True)).alias("members_with_stats"),
        F.count(F.when(F.col("has_stats") & F.col("member").isNull(), True)).alias("stats_non_members"))
    null_ids = (stats.where(F.col("player_id").isNull()).groupBy("team", "season")
                .agg(F.count(F.lit(1)).alias("stats_null_id")))
    out = per.join(null_ids, ["team", "season"], "full")
    return out.select("team", "season",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["members", "members_with_stats", "stats_non_members", "stats_null_id"]])


def player_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One career line per registry player: span, seasons, teams, minutes and points."""
    m = members(read_table(spark, tables_dir, "roster_entries"))
    stats = current_stats(read_table(spark, tables_dir, "player_stats"))
    joined = m.join(stats.select("team", "season", "player_id", "minutes", "points"),
                    ["team", "season", "player_id"], "left")
    g = joined.groupBy("player_id").agg(
        F.min(F.struct("season_start", "season")).alias("first"),
        F.max(F.struct("season_start", "season")).alias("last"),
        # member rows are distinct, so these sets hold one player's seasons and teams only
        F.size(F.collect_set("season")).cast("bigint").alias("seasons"),
        F.size(F.collect_set("team")).cast("bigint").alias("teams"),
        F.sum("minutes").alias("minutes"),
        F.sum("points").alias("points"))
    return g.select("player_id", F.col("first.season").alias("first_season"),
                    F.col("last.season").alias("last_season"), "seasons", "teams", "minutes", "points")


# ---- the same results stated in SQL (DuckDB, tables registered as views under their names) ----

MEMBERS_SQL = """
SELECT DISTINCT team, season, player_id, TRY_CAST(substr(season, 1, 4) AS INTEGER) AS season_start
FROM roster_entries WHERE player_id IS NOT NULL
"""

CURRENT_STATS_SQL = """
SELECT team, season, player_id, minutes, points, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY team, season, player_id
                               ORDER BY reported_at DESC, minutes DESC NULLS LAST,
                                        points DESC NULLS LAST) AS rn
  FROM player_stats WHERE player_id IS NOT NULL) WHERE rn = 1
"""

# Previous observed season by self-join (not a window), retention by a join on the
# previous roster, experience by counting earlier seasons: a formulation independent
# of the Spark plan.
TEAM_SEASON_FACT_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
ts AS (SELECT team, season, season_start, count(*) AS roster_size FROM m GROUP BY ALL),
prev AS (SELECT a.team, a.season, max(b.season_start) AS prev_start
         FROM ts a LEFT JOIN ts b ON a.team = b.team AND b.season_start < a.season_start GROUP BY ALL),
prevs AS (SELECT p.team, p.season, p.prev_start, b.season AS prev_season
          FROM prev p LEFT JOIN ts b ON b.team = p.team AND b.season_start = p.prev_start),
ps AS (SELECT DISTINCT player_id, season_start FROM m),
exp AS (SELECT a.player_id, a.season_start, count(*) AS n
        FROM ps a JOIN ps b ON a.player_id = b.player_id AND b.season_start <= a.season_start GROUP BY ALL),
kept AS (SELECT c.team, c.season, count(*) AS back
         FROM m c JOIN prevs p ON p.team = c.team AND p.season = c.season
         JOIN m o ON o.team = c.team AND o.season_start = p.prev_start AND o.player_id = c.player_id
         GROUP BY ALL),
xp AS (SELECT c.team, c.season, avg(e.n) AS experience
       FROM m c JOIN exp e ON e.player_id = c.player_id AND e.season_start = c.season_start GROUP BY ALL),
st AS ({CURRENT_STATS_SQL}),
ret AS (SELECT p.team, p.season,
               sum(s.minutes) AS min_all, sum(CASE WHEN c.player_id IS NOT NULL THEN s.minutes END) AS min_back,
               sum(s.points) AS pts_all, sum(CASE WHEN c.player_id IS NOT NULL THEN s.points END) AS pts_back
        FROM prevs p JOIN st s ON s.team = p.team AND s.season = p.prev_season
        LEFT JOIN m c ON c.team = p.team AND c.season = p.season AND c.player_id = s.player_id
        GROUP BY ALL),
o AS (SELECT team, season, max(win_pct) AS win_pct FROM outcomes GROUP BY ALL)
SELECT ts.team, ts.season, ts.season_start, ts.roster_size,
       CASE WHEN p.prev_start IS NULL THEN NULL ELSE coalesce(k.back, 0) / ts.roster_size END AS retention,
       xp.experience,
       CASE WHEN r.min_all IS NULL OR r.min_all = 0 THEN NULL
            ELSE coalesce(r.min_back, 0) / r.min_all END AS min_returning,
       CASE WHEN r.pts_all IS NULL OR r.pts_all = 0 THEN NULL
            ELSE coalesce(r.pts_back, 0) / r.pts_all END AS pts_returning,
       o.win_pct
FROM ts JOIN prevs p USING (team, season) LEFT JOIN kept k USING (team, season)
LEFT JOIN xp USING (team, season) LEFT JOIN ret r USING (team, season) LEFT JOIN o USING (team, season)
"""

VALIDATE_ROSTER_FEED_SQL = """
SELECT team, season, player_id, player_name, jersey, height, weight, class_year, loaded_at,
  CASE WHEN player_id IS NULL THEN 'missing_player_id'
       WHEN player_name IS NULL OR trim(regexp_replace(player_name, '\\s+', ' ', 'g')) = '' THEN 'missing_name'
       WHEN NOT coalesce(regexp_matches(season, '^[0-9]{4}-[0-9]{2}$')
                         AND CAST(substr(season, 6, 2) AS INTEGER)
                             = (CAST(substr(season, 1, 4) AS INTEGER) + 1) % 100, false) THEN 'bad_season'
       WHEN row_number() OVER (PARTITION BY team, season, player_id, player_name, jersey, height, weight,
                                            class_year, loaded_at) > 1 THEN 'repeat'
  END AS problem
FROM roster_entries
"""

PLAYER_EXPERIENCE_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
s AS (SELECT player_id, season, season_start, count(*) AS teams FROM m GROUP BY ALL)
SELECT a.player_id, a.season, a.season_start,
       (SELECT count(*) FROM s b WHERE b.player_id = a.player_id AND b.season_start <= a.season_start) AS experience,
       a.teams
FROM s a
"""

PREVIOUS_SEASON_LINKS_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
ts AS (SELECT DISTINCT team, season, season_start FROM m),
p AS (SELECT a.team, a.season, a.season_start, max(b.season_start) AS ps
      FROM ts a LEFT JOIN ts b ON a.team = b.team AND b.season_start < a.season_start GROUP BY ALL)
SELECT p.team, p.season, p.season_start, b.season AS previous_season,
       CASE WHEN p.ps IS NULL THEN NULL ELSE p.ps <> p.season_start - 1 END AS gap
FROM p LEFT JOIN ts b ON b.team = p.team AND b.season_start = p.ps
"""

ROSTER_CHURN_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
ts AS (SELECT team, season, season_start, count(*) AS roster_size FROM m GROUP BY ALL),
p AS (SELECT a.team, a.season, max(b.season_start) AS ps
      FROM ts a LEFT JOIN ts b ON a.team = b.team AND b.season_start < a.season_start GROUP BY ALL),
flags AS (
  SELECT c.team, c.season,
         EXISTS (SELECT 1 FROM m o, p WHERE p.team = c.team AND p.season = c.season
                 AND o.team = c.team AND o.season_start = p.ps AND o.player_id = c.player_id) AS back,
         NOT EXISTS (SELECT 1 FROM m o WHERE o.player_id = c.player_id AND o.season_start < c.season_start) AS new
  FROM m c),
agg AS (SELECT team, season, count(*) FILTER (WHERE back) AS returning,
               count(*) FILTER (WHERE new) AS newcomers FROM flags GROUP BY ALL),
prevsize AS (SELECT p.team, p.season, t.roster_size AS prev_size
             FROM p LEFT JOIN ts t ON t.team = p.team AND t.season_start = p.ps)
SELECT ts.team, ts.season, ts.season_start, ts.roster_size, a.returning, a.newcomers,
       ts.roster_size - a.returning - a.newcomers AS other_arrivals,
       coalesce(ps.prev_size - a.returning, 0) AS departed
FROM ts JOIN agg a USING (team, season) JOIN prevsize ps USING (team, season)
"""

SHARED_NAME_PLAYERS_SQL = """
WITH r AS (SELECT trim(regexp_replace(lower(player_name), '\\s+', ' ', 'g')) AS name_key, player_id, team
           FROM roster_entries WHERE player_id IS NOT NULL AND player_name IS NOT NULL)
SELECT name_key, list_sort(list(DISTINCT player_id)) AS player_ids, count(DISTINCT team) AS teams,
       count(*) AS rows
FROM r GROUP BY name_key HAVING count(DISTINCT player_id) >= 2
"""

STATS_ROSTER_RECONCILIATION_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
k AS (SELECT DISTINCT team, season, player_id FROM player_stats WHERE player_id IS NOT NULL),
keys AS (SELECT team, season FROM m UNION SELECT team, season FROM player_stats)
SELECT keys.team, keys.season,
  (SELECT count(*) FROM m WHERE m.team = keys.team AND m.season = keys.season) AS members,
  (SELECT count(*) FROM m JOIN k USING (team, season, player_id)
    WHERE m.team = keys.team AND m.season = keys.season) AS members_with_stats,
  (SELECT count(*) FROM k WHERE k.team = keys.team AND k.season = keys.season
     AND NOT EXISTS (SELECT 1 FROM m WHERE m.team = k.team AND m.season = k.season
                     AND m.player_id = k.player_id)) AS stats_non_members,
  (SELECT count(*) FROM player_stats s WHERE s.team = keys.team AND s.season = keys.season
     AND s.player_id IS NULL) AS stats_null_id
FROM keys
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH m AS ({MEMBERS_SQL}), st AS ({CURRENT_STATS_SQL})
SELECT m.player_id, arg_min(m.season, m.season_start) AS first_season,
       arg_max(m.season, m.season_start) AS last_season, count(DISTINCT m.season) AS seasons,
       count(DISTINCT m.team) AS teams, CAST(sum(st.minutes) AS BIGINT) AS minutes,
       CAST(sum(st.points) AS BIGINT) AS points
FROM m LEFT JOIN st USING (team, season, player_id) GROUP BY m.player_id
"""

ROSTER_SIZES_SQL = f"""
SELECT team, season, count(*) AS roster_size FROM ({MEMBERS_SQL}) GROUP BY ALL
"""
