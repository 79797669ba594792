"""Each job against an independent SQL statement of its result, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from turnstile.plans import fact, movement, reports

TABLES = ["roster_entries", "player_stats", "outcomes"]

CASES = [
    ("build_team_season_fact", fact.build_team_season_fact, fact.TEAM_SEASON_FACT_SQL),
    ("merge_stat_corrections", fact.merge_stat_corrections, fact.CURRENT_STATS_SQL),
    ("validate_roster_feed", fact.validate_roster_feed, fact.VALIDATE_ROSTER_FEED_SQL),
    ("player_experience", fact.player_experience, fact.PLAYER_EXPERIENCE_SQL),
    ("previous_season_links", fact.previous_season_links, fact.PREVIOUS_SEASON_LINKS_SQL),
    ("roster_churn_by_team_season", fact.roster_churn_by_team_season, fact.ROSTER_CHURN_SQL),
    ("shared_name_players", fact.shared_name_players, fact.SHARED_NAME_PLAYERS_SQL),
    ("stats_roster_reconciliation", fact.stats_roster_reconciliation, fact.STATS_ROSTER_RECONCILIATION_SQL),
    ("player_career_summary", fact.player_career_summary, fact.PLAYER_CAREER_SUMMARY_SQL),
    ("roster_size_by_season", reports.roster_size_by_season, reports.ROSTER_SIZE_BY_SEASON_SQL),
    ("retention_by_season", reports.retention_by_season, reports.RETENTION_BY_SEASON_SQL),
    ("retention_season_team_grid", reports.retention_season_team_grid, reports.RETENTION_SEASON_TEAM_GRID_SQL),
    ("season_domain", reports.season_domain, reports.SEASON_DOMAIN_SQL),
    ("roster_class_mix", movement.roster_class_mix, movement.ROSTER_CLASS_MIX_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_its_sql(spark, data_root, name, job, sql, folder):
    tables_dir = os.path.join(data_root, folder)
    df = job(spark, tables_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in row) for row in res.fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert got == want
