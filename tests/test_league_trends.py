"""Player size, production by origin, the rule change, restated measures and recovered ids, against plain Python."""

import datetime as dt
import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from league import write_tables
from pyspark.sql import functions as F

from turnstile.plans import fact, feed_repair, league_trends, raw_rosters

CONFERENCE = {"Alpha": "Great Lakes", "Beta": "Great Lakes", "Gamma": "Sierra West", "Delta": None}
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def feeds(spark):
    """A folder with an invented league of ten seasons, and its feed rows."""
    r = random.Random(4)
    league, folder = tempfile.mkdtemp(prefix="league-"), tempfile.mkdtemp(prefix="trends-")
    write_tables(spark, league)
    spark.read.parquet(f"{league}/listing_pages.parquet").write.parquet(f"{folder}/listing_pages.parquet")
    heights, weights = ["6-5", "6'5\"", " 6 - 11 ", "7'0", "6-12", "six", None, "16-5"], ["205 lbs", "190LB", "188", "1900", "", None, "x"]
    roster, stats, outcomes = [], [], []
    for y in range(2015, 2025):
        season = f"{y}-{y - 1999}"
        for team in CONFERENCE:
            if r.random() < 0.1:
                continue
            outcomes.append((team, season, 30, 9, r.random()))
            for p in sorted(p for p in range(30) if (p * 7 + y // 3) % 4 == len(team) % 4 and r.random() < 0.8):
                for _ in range(r.choice([1, 1, 2])):
                    at = T0 + dt.timedelta(days=r.choice([0, 0, 0, 300]))
                    roster.append((team, season, p, f"Player {p}", "1", r.choice(heights), r.choice(weights), "Fr.", at))
                if r.random() < 0.9:
                    stats.append((team, season, p, r.choice([None, 0, r.randint(1, 900)]), r.randint(0, 400), T0 + dt.timedelta(days=r.choice([0, 0, 400]))))
    spark.createDataFrame(roster, "team string, season string, player_id long, player_name string, jersey string, height string, weight string, class_year string, "
                                  "loaded_at timestamp").write.parquet(f"{folder}/roster_entries.parquet")
    spark.createDataFrame(stats, "team string, season string, player_id long, minutes long, points long, reported_at timestamp").write.parquet(f"{folder}/player_stats.parquet")
    spark.createDataFrame(outcomes, "team string, season string, games int, wins int, win_pct double").write.parquet(f"{folder}/outcomes.parquet")
    return folder, roster, stats


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def same(a, b, tol=1e-9):
    return a is b or (a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol))


def scopes(team):
    return (("national", None), ("conference", CONFERENCE[team]))


def test_player_sizes(spark, feeds):
    folder, roster, _ = feeds
    inches = {"6-5": 77, "6'5\"": 77, " 6 - 11 ": 83, "7'0": 84}
    pounds = {"205 lbs": 205, "190LB": 190, "188": 188}
    best = defaultdict(lambda: [None, None])
    for team, season, p, _, _, h, w, _, at in roster:
        for i, v in enumerate((inches.get(h), pounds.get(w))):
            old = best[(team, season, p)]
            if v is not None and (old[i] is None or (at, v) > old[i]):
                old[i] = (at, v)
    want = defaultdict(list)
    for (team, season, _), (h, w) in best.items():
        for scope in scopes(team):
            want[(*scope, season)].append((h and h[1], w and w[1]))
    got = {(r.scope, r.conference, r.season): r for r in league_trends.player_size_trends(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].players == len(v) and same(got[k].avg_height_in, mean(h for h, _ in v)) and same(got[k].avg_weight_lb, mean(w for _, w in v))


def test_production_by_origin(spark, feeds):
    folder, roster, stats = feeds
    teams, latest = defaultdict(set), {}
    for team, season, p, *_ in roster:
        teams[(team, season)].add(p)
    for team, season, p, mins, pts, at in stats:
        latest[(team, season, p)] = (mins, pts)
    first, want = min(s for _, s in teams), defaultdict(list)
    for (team, season), players in teams.items():
        if season == first:
            continue
        before = max((s for t, s in teams if t == team and s < season), default=None)
        kinds = {p: "returning" if before and p in teams[(team, before)] else "other_arrival" if any(p in q for (_, s), q in teams.items() if s < season) else "newcomer"
                 for p in players}
        total = [sum(latest.get((team, season, p), (0, 0))[i] or 0 for p in players) for i in (0, 1)]
        for kind in league_trends.ORIGINS:
            own = [p for p in players if kinds[p] == kind]
            shares = [sum(latest.get((team, season, p), (0, 0))[i] or 0 for p in own) / total[i] if total[i] else None for i in (0, 1)]
            for scope in scopes(team):
                want[(*scope, season, kind)].append((len(own), *shares))
    got = {(r.scope, r.conference, r.season, r.origin): r for r in league_trends.production_by_player_origin(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].players == sum(n for n, _, _ in v) and same(got[k].minutes_share, mean(m for _, m, _ in v)) and same(got[k].points_share, mean(p for _, _, p in v))


def test_rule_change_equals_least_squares_with_team_intercepts(spark, feeds):
    rows = fact.fact_with_conference(spark, feeds[0]).collect()
    got = {(r.measure, r.scope, r.conference): r for r in league_trends.rule_change_effect(spark, feeds[0]).collect()}
    assert len(got) == 6 * 3
    for (measure, _, conf), r in got.items():
        use = [x for x in rows if x[measure] is not None and (conf is None or x.conference == conf)]
        teams = sorted({x.team for x in use})
        t = np.array([x.season_start - 2021.0 for x in use])
        x = np.column_stack((t, t >= 0, t * (t >= 0)))
        y, g = np.array([float(x[measure]) for x in use]), np.array([teams.index(x.team) for x in use])
        for k in range(len(teams)):
            x[g == k] -= x[g == k].mean(0)
            y[g == k] -= y[g == k].mean()
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        parts = np.array([x[g == k].T @ (y - x @ b)[g == k] for k in range(len(teams))])
        inverse = np.linalg.inv(x.T @ x)
        assert (r.n, r.teams) == (len(use), len(teams))
        assert all(same(a, c, 1e-6) for a, c in zip((r.trend, r.level_change, r.trend_change), b))
        want = math.sqrt((inverse @ parts.T @ parts @ inverse)[1, 1]) if len(teams) >= 2 else None
        assert same(r.level_se, want, 1e-6)
    late = fact.fact_from_tables(spark, feeds[0]).where("season_start > 2021")  # no season before the change
    assert {r.level_change for r in league_trends.rule_change_effect(spark, feeds[0], fact=late).collect()} == {None}


def test_restated_measures(spark, feeds):
    folder, out = feeds[0], tempfile.mkdtemp(prefix="fact-")
    job = lambda cutoff: feed_repair.restate_team_seasons(spark, folder, cutoff, out).collect()
    now = {(r.team, r.season): r for r in fact.build_team_season_fact(spark, folder).collect()}
    assert job("2030-01-01T00:00:00Z") == []
    added = job("2000-01-01T00:00:00Z")
    assert {r.status for r in added} == {"added"} and len(added) == sum(r[m] is not None for r in now.values() for m in feed_repair.RESTATED)
    changes = job("2024-01-01T00:00:00Z")
    assert {r.status for r in changes} == {"restated"} and all(same(r.new_value, now[(r.team, r.season)][r.measure]) and r.old_value != r.new_value for r in changes)
    stored = feed_repair.read_versioned(spark, out)
    assert stored.count() == len(now) and stored.exceptAll(fact.build_team_season_fact(spark, folder)).count() == 0


def test_recovered_ids(spark):
    rows = [("A", 1, "Al Bo"), ("A", None, " al  BO "), ("A", None, "al bo"), ("A", None, "al bo"), ("B", None, "Al Bo"), ("A", 2, "Cy"), ("A", 3, "CY"), ("A", None, "cy"),
            ("A", None, None), ("A", None, "  "), ("A", 4, None), ("A", None, "Ál Bo")]
    feed = spark.createDataFrame([(t, "2020-21", p, n, None, None, None, None, T0) for t, p, n in rows],
                                 "team string, season string, player_id long, player_name string, jersey string, height string, weight string, class_year string, loaded_at timestamp")
    out = feed_repair.with_recovered_ids(feed)
    got = sorted(((r.team, r.player_name, r.player_id, r.id_source) for r in out.collect()), key=str)
    want = [("A", "Al Bo", 1, "feed"), ("A", " al  BO ", 1, "name"), ("A", "al bo", 1, "name"), ("A", "al bo", 1, "name"), ("B", "Al Bo", None, "none"), ("A", "Cy", 2, "feed"),
            ("A", "CY", 3, "feed"), ("A", "cy", None, "ambiguous"), ("A", None, None, "none"), ("A", "  ", None, "none"), ("A", None, 4, "feed"), ("A", "Ál Bo", None, "none")]
    assert got == sorted(want, key=str)
    again = feed_repair.with_recovered_ids(out.drop("id_source")).drop("id_source")
    assert again.exceptAll(out.drop("id_source")).count() == 0


def test_home_states(spark):
    texts = {"Yordale, OK / Central High": "OK", "Berlin, Germany": None, "Yordale": None, "OK": None, "a, b, tx": "TX", "x, O1": None, "St. Paul, MN": "MN", None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("s", raw_rosters.home_state(F.col("t")))
    assert {r.t: r.s for r in df.collect()} == texts
    cells = [["Al", "Reno"], ["Al", "Reno, NV"], ["Bo", "Elko, NV"], ["Cy", "Provo, UT"], ["Di", None], [None, "X, NV"]]
    page = spark.createDataFrame([(t, "2020-21", (0, ["Name", "Hometown"], cells)) for t in ("A", "B")],
                                 "team string, season string, roster struct<table_idx int, headers array<string>, rows array<array<string>>>")
    states = spark.createDataFrame([("A", "NV")], "team string, team_state string")
    got = {r.team: tuple(r)[2:] for r in raw_rosters.home_states(page, states).collect()}
    assert got == {"A": ("NV", 4, 3, 2, 2, 2 / 3), "B": (None, 4, 3, 2, None, None)}
