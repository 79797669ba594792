"""Values of report and capture jobs on the invented league, worked out by hand from its rosters."""

import math
import tempfile

import pytest
from league import EXPECTED_FACT, SEASONS, write_tables

from turnstile.plans import directory, fact, reports, rosters, tables_job
from turnstile.sources.tables import read_versioned

CONFERENCE = {"Alpha": "Great Lakes", "Beta": "Great Lakes", "Gamma": "Sierra West"}


@pytest.fixture(scope="module")
def league_dir(spark):
    folder = tempfile.mkdtemp(prefix="league-")
    write_tables(spark, folder)
    return folder


def near(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, abs_tol=1e-6)


def test_size_and_retention_by_conference(spark, league_dir):
    size = {(r.conference, r.season): (r.avg_roster_size, r.teams) for r in reports.roster_size_by_conference(spark, league_dir).collect()}
    assert size[("Great Lakes", "2019-20")] == (2.5, 2) and size[("Great Lakes", "2020-21")] == (4.0, 1)
    assert size[("Sierra West", "2022-23")] == (4.0, 1) and size[(None, "2021-22")] == (1.0, 1) and len(size) == 9
    ret = {(r.conference, r.season): (r.avg_retention, r.teams) for r in reports.retention_by_conference_season(spark, league_dir).collect()}
    assert near(ret[("Great Lakes", "2021-22")][0], (1 / 2 + 1 / 3) / 2) and ret[("Great Lakes", "2021-22")][1] == 2
    assert near(ret[("Great Lakes", "2022-23")][0], 1 / 6) and ret[("Sierra West", "2020-21")] == (None, 0)


def test_team_series_and_matrix(spark, league_dir):
    want = {(team, season): kept for team, season, _, kept, *_ in EXPECTED_FACT}
    series = {(r.team, r.season): r for r in reports.retention_by_team_season(spark, league_dir).collect()}
    assert set(series) == set(want) and all(near(series[k].retention, v) for k, v in want.items())
    assert all(r.conference == CONFERENCE.get(r.team) for r in series.values())
    wide = {r.season: r.retention for r in reports.retention_matrix_wide(spark, league_dir).collect()}
    assert {(t, s) for s, cells in wide.items() for t in cells} == set(want)
    assert all(near(wide[s][t], v) for (t, s), v in want.items())


def test_rankings_of_teams(spark, league_dir):
    top = [tuple(r)[:3] for r in reports.top_retention_teams_by_conference(spark, league_dir, k=1).collect()]
    assert sorted(top) == [("Great Lakes", 1, "Alpha"), ("Sierra West", 1, "Gamma")]
    change = {r.team: r for r in reports.retention_change_by_team(spark, league_dir).collect()}
    assert near(change["Alpha"].pre, 0.5) and near(change["Alpha"].post, 5 / 12) and near(change["Alpha"].change, -1 / 12)
    assert change["Alpha"].rank == 1 and all(change[t].rank is None for t in ("Beta", "Gamma", "Delta"))


def test_eras_by_conference(spark, league_dir):
    got = {(r.scope, r.conference, r.era): r for r in reports.era_comparison_by_conference(spark, league_dir).collect()}
    pre, post = got[("national", None, "pre")], got[("national", None, "post")]
    assert (pre.team_seasons, post.team_seasons) == (4, 8)
    assert near(pre.roster_size, 11 / 4) and near(pre.win_pct, (0.5 + 0.75 + 0.5 + 0.375) / 4)
    assert near(post.retention, (1 / 2 + 1 / 3 + 1 / 3 + 0 + 1 + 1 / 4 + 1 / 2) / 7)
    assert got[("conference", "Sierra West", "post")].team_seasons == 2


def test_points_and_their_labels(spark, league_dir):
    points = {(r.team, r.season): r for r in reports.outcome_scatter_points(spark, league_dir).collect()}
    p = points[("Alpha", "2020-21")]
    assert (p.conference, p.hex_color, p.experience, p.win_pct) == ("Great Lakes", "#00bb00", 1.5, 0.75)
    assert near(p.min_returning, 0.9) and near(p.pts_returning, 0.8) and points[("Delta", "2022-23")].hex_color is None
    labels = {(r.team, r.season): r.label.split("\n") for r in reports.team_season_labels(spark, league_dir).collect()}
    assert len(labels) == 12
    assert labels[("Alpha", "2020-21")][:5] == ["Team: Alpha", "Conference: Great Lakes", "Season: 2020-21", "Roster size: 4", "Retention: 50%"]
    assert labels[("Delta", "2021-22")][1] == "Conference: NA" and labels[("Delta", "2021-22")][4] == "Retention: NA"


def test_seasons_can_be_chosen(spark, league_dir):
    one = {r.team: r.avg_roster_size for r in reports.roster_size_by_team(spark, league_dir, seasons=["2022-23"]).collect()}
    assert one == {"Alpha": 3.0, "Beta": 2.0, "Gamma": 4.0}
    seasons = ["2021-22", "2022-23"]
    n = lambda job: {r.scope: r.n for r in job(spark, league_dir, seasons=seasons).collect() if r.scope == "all"}["all"]
    assert (n(reports.experience_vs_win), n(reports.minutes_returning_vs_win), n(reports.points_returning_vs_win)) == (8, 6, 6)


def test_palette_and_picker(spark, league_dir):
    colors = {r.conference: (r["rank"], r.color) for r in directory.conference_palette(spark, league_dir).collect()}
    assert colors == {"Great Lakes": (1, "#013CA6"), "Sierra West": (2, "#C41230"), None: (None, "#000000")}
    assert sorted(tuple(r) for r in directory.team_picker_labels(spark, league_dir, width=4).collect()) == [
        ("Great Lakes", "Alpha", 1, "A..."), ("Great Lakes", "Beta", 2, "Beta"), ("Sierra West", "Gamma", 1, "G...")]
    listed = {r.team: (r.conference, r.state, r.relative_link) for r in directory.assemble_directory_job(spark, league_dir).collect()}
    assert listed["Zeta"] == ("Other Athletic Association", "WI", "orgDetail?id=4")
    assert listed["Alpha"] == ("Great Lakes Conference", "WI", "orgDetail?id=1")


def test_capture_reports(spark, league_dir):
    headers = {r.header: (r.tables, r.field) for r in rosters.roster_header_inventory(spark, league_dir).collect()}
    captured = [k % 2 for k, (team, _) in enumerate(SEASONS) if team != "Delta"]
    assert headers["Full Name"] == (captured.count(0), "player_name") and headers["HGT."] == (captured.count(1), "height")
    assert headers["POS"][1] is None
    cover = {r.team: r for r in rosters.capture_coverage_by_team(spark, league_dir).collect()}
    c = cover["Alpha"]
    assert (c.seasons, c.fetched, c.usable, c.with_roster, c.with_players, c.attempts) == (11, 4, 4, 4, 4, 12)
    keys = rosters.assign_name_player_ids(spark, league_dir).select("player_name", "player_key").distinct().collect()
    assert len(keys) == len({r.player_key for r in keys}) == len({r.player_name for r in keys}) == 15


def test_storing_jobs_return_what_they_wrote_and_can_be_repeated(spark, league_dir):
    out = tempfile.mkdtemp(prefix="stored-")
    for store, table in ((tables_job.store_win_model, "predictions"), (tables_job.store_current_stats, "current_stats"),
                         (tables_job.store_rosters, "rosters")):
        first = sorted(map(str, store(spark, league_dir, out).collect()))
        assert first == sorted(map(str, store(spark, league_dir, out).collect()))
        assert read_versioned(spark, f"{out}/{table}").count() == len(first)
    assert read_versioned(spark, f"{out}/coefficients").count() == 4 and read_versioned(spark, f"{out}/fit_statistics").count() == 1
    assert read_versioned(spark, f"{out}/failed_captures").count() == 33 - 10
    feed = tables_job.store_roster_feed(spark, league_dir)
    assert feed.count() == 31 and [r.problem for r in feed.where("problem is not null").collect()] == ["repeat"]
    assert feed.exceptAll(fact.validate_roster_feed(spark, league_dir)).count() == 0
