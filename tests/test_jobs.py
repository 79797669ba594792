"""Jobs run end to end on the invented league written as tables."""

import tempfile

import pytest
from conftest import rows_of
from league import write_tables

from turnstile.operators.regression import fit_ols
from turnstile.plans import curves, directory, fact, model, reports, rosters
from turnstile.plans.reports import line_fit


@pytest.fixture(scope="module")
def league_dir(spark):
    folder = tempfile.mkdtemp(prefix="league-")
    write_tables(spark, folder)
    return folder


def test_team_dimension_from_pages(spark, league_dir):
    dim = {r.team: r for r in directory.build_team_dimension(spark, league_dir).collect()}
    assert set(dim) == {"Alpha", "Beta", "Gamma"}
    assert dim["Alpha"].conference == "Great Lakes"  # the stale page 3 never counts
    assert dim["Alpha"].website == "https://athletics.alpha.example.edu/"
    assert dim["Beta"].website == "https://beta.example.edu/"
    assert dim["Gamma"].website is None
    assert [dim[t].hex_color for t in ("Alpha", "Beta", "Gamma")] == ["#00bb00", None, "#aa0000"]
    whole = directory.assemble_directory_job(spark, league_dir)
    assert whole.count() == 4


def test_manifest_and_failed_captures(spark, league_dir):
    man = {(r.team, r.season): r.url for r in rosters.build_roster_url_manifest(spark, league_dir).collect()}
    assert len(man) == 33
    assert man[("Beta", "2019-20")] == "https://beta.example.edu/roster/2019-2020"
    assert man[("Alpha", "2020-21")] == "https://athletics.alpha.example.edu/sports/mens-basketball/roster/2020-21"
    assert man[("Gamma", "2020-21")] is None
    failed = rosters.report_failed_captures(spark, league_dir)
    fetched = {(t, s) for t, s in [("Alpha", "2019-20"), ("Alpha", "2020-21"), ("Alpha", "2021-22"),
                                   ("Alpha", "2022-23"), ("Beta", "2019-20"), ("Beta", "2021-22"),
                                   ("Beta", "2022-23"), ("Gamma", "2020-21"), ("Gamma", "2021-22"),
                                   ("Gamma", "2022-23")]}
    got = {(r.team, r.season): r.attempts for r in failed.collect()}
    assert len(got) == 33 - len(fetched) and all(v == 0 for v in got.values())


def test_rosters_round_trip_from_pages(spark, league_dir):
    built = rosters.build_rosters(spark, league_dir)
    rows = built.collect()
    assert len(rows) == 28  # every row of attempt 2, the repeated row kept; Delta was never fetched
    one = [r for r in rows if r.team == "Alpha" and r.season == "2019-20" and r.player_name == "Player 1"][0]
    assert (one.jersey, one.height, one.weight, one.class_year) == ("1", "6-1", "181 lbs", "Fr.")
    two = [r for r in rows if r.team == "Alpha" and r.season == "2020-21" and r.player_name == "Player 4"][0]
    assert (two.jersey, two.height, two.weight, two.class_year) == ("04", "6'4\"", None, "So.")
    ret = {(r.team, r.season): r.retention for r in rosters.retention_from_captures(spark, league_dir).collect()}
    direct = {(r.team, r.season): r.retention for r in fact.build_team_season_fact(spark, league_dir).collect()}
    for k, v in ret.items():
        assert v == direct[k]


def test_size_retention_and_tenure_reports(spark, league_dir):
    size = {r.season_start: r.avg_roster_size for r in reports.roster_size_by_season(spark, league_dir).collect()}
    assert [round(size[y], 6) for y in (2019, 2020, 2021, 2022)] == [2.5, 3.0, 2.0, 2.75]
    by_team = {r.team: round(r.avg_roster_size, 6) for r in reports.roster_size_by_team(spark, league_dir).collect()}
    assert by_team["Alpha"] == 3.0 and by_team["Beta"] == 2.333333 and "Delta" not in by_team
    era = {(r.scope, r.name): (r.pre_retention, r.post_retention, r.pre_label, r.post_label)
           for r in reports.retention_by_era(spark, league_dir).collect()}
    assert round(era[("national", None)][0], 6) == 0.5 and round(era[("national", None)][1], 6) == 0.416667
    assert round(era[("conference", "Great Lakes")][1], 6) == 0.291667
    assert era[("conference", "Sierra West")][0] is None and era[("conference", "Sierra West")][1] == 0.625
    assert era[("conference", None)][:2] == (None, 0.5)
    assert era[("national", None)][2:] == ("50%", "41.67%")
    season = {r.season_start: r.avg_retention for r in reports.retention_by_season(spark, league_dir).collect()}
    assert [None if season[y] is None else round(season[y], 6) for y in (2019, 2020, 2021, 2022)] == \
        [None, 0.5, 0.611111, 0.270833]
    hist = {(r.scope, r.name, r.num_seasons): r.players for r in reports.tenure_histogram(spark, league_dir).collect()}
    assert [hist[("national", None, k)] for k in (1, 2, 3)] == [13, 4, 3]
    mean = {(r.scope, r.name): r.mean_tenure for r in reports.tenure_mean(spark, league_dir).collect()}
    med = {(r.scope, r.name): r.median_tenure for r in reports.tenure_median(spark, league_dir).collect()}
    assert mean[("national", None)] == 1.5 and med[("national", None)] == 1.0
    assert mean[("team", "Alpha")] == 1.714 and mean[("team", "Gamma")] == 1.6
    assert med[("team", "Delta")] == 1.5


def test_simple_and_multiple_regression(spark, league_dir):
    f = fact.fact_with_conference(spark, league_dir)
    fits = {r.scope: r for r in line_fit(f, "experience").collect()}
    assert fits["all"].n == 12
    assert round(fits["all"].slope, 6) == 0.215149 and round(fits["all"].intercept, 6) == 0.126603
    m = {r.scope: r for r in line_fit(f, "min_returning").collect()}
    assert m["all"].n == 7 and round(m["all"].slope, 6) == 0.607639
    coef = {r.term: r for r in model.coefficients_frame(spark, f).collect()}
    assert round(coef["intercept"].estimate, 6) == 0.219100
    assert round(coef["min_returning"].std_error, 6) == 0.083150
    assert round(coef["experience"].p_value, 6) == 0.583453
    assert round(coef["intercept"].p_value, 6) == 0.019850
    stats = model.fit_statistics_frame(spark, f).first()
    assert stats.n == 7 and stats.df == 3
    assert round(stats.r2, 6) == 0.989750 and round(stats.adj_r2, 6) == 0.979501
    assert round(stats.residual_se, 6) == 0.030751
    assert fit_ols(f, "win_pct", model.PREDICTORS).ok


def test_stratified_split_bins(spark, league_dir):
    f = fact.fact_from_tables(spark, league_dir)
    half = model.stratified_split(f, p=0.5).collect()
    sizes = {}
    for r in half:
        sizes[r.bin] = sizes.get(r.bin, 0) + 1
    assert sizes == {1: 3, 2: 6, 4: 3}
    assert sum(r.in_training for r in half) == 7
    again = {(r.team, r.season): r.in_training for r in model.stratified_split(f, p=0.5).collect()}
    assert again == {(r.team, r.season): r.in_training for r in half}
    assert all(r.in_training for r in model.stratified_split(f, p=0.9).collect())


def test_trend_curves_cover_every_series(spark, league_dir):
    c = curves.retention_trend_curves(spark, league_dir)
    kinds = {(r.series_kind, r.series) for r in c.select("series_kind", "series").distinct().collect()}
    assert ("national", None) in kinds and ("conference", "Great Lakes") in kinds
    assert c.where("series_kind = 'national'").count() == 80
    r = curves.roster_size_trend_curve(spark, league_dir).collect()
    assert len(r) == 80 and r[0].x == 2019.0 and r[-1].x == 2022.0 if r[0].idx == 0 else True


def test_building_the_league_twice_gives_the_same_tables(spark, league_dir):
    from turnstile.plans.tables_job import read_league, refresh_league_tables
    out = tempfile.mkdtemp(prefix="built-")
    report = rows_of(refresh_league_tables(spark, league_dir, out))
    first = {t: rows_of(df) for t, df in read_league(spark, out).items()}
    assert rows_of(refresh_league_tables(spark, league_dir, out)) == report
    league = read_league(spark, out)
    assert first == {t: rows_of(df) for t, df in league.items()}
    assert report == [("current_stats", 30, 4, 1), ("player_tenures", 20, 4, 1), ("roster_feed", 30, 4, 1), ("roster_quarantine", 1, 1, 0),
                      ("rosters", 28, 3, 0), ("team_season_fact", 12, 4, 1), ("teams", 3, 3, 0)]
    assert [r[-1] for r in first["roster_quarantine"]] == ["repeat"] and len(first["failed_captures"]) == 33 - 10
    assert league["roster_feed"].columns[:3] == ["team", "season", "player_id"]
    for name, job in (("teams", directory.build_team_dimension), ("rosters", rosters.build_rosters), ("team_season_fact", fact.build_team_season_fact),
                      ("current_stats", fact.merge_stat_corrections), ("player_tenures", fact.build_player_tenures)):
        assert first[name] == rows_of(job(spark, league_dir)), name


def test_empty_tables_count_zero(spark):
    from turnstile.plans.tables_job import LEAGUE_TABLES, table_counts
    empty = spark.createDataFrame([], "team string")
    some = spark.createDataFrame([("A",), ("a",), (None,), ("A",)], "team string")
    got = rows_of(table_counts({n: empty for n in LEAGUE_TABLES} | {"rosters": some}))
    assert ("rosters", 4, 2, 2) in got and got.count(("rosters", 4, 2, 2)) == 1 and {r[1:] for r in got if r[0] != "rosters"} == {(0, 0, 0)}


def test_reports_from_stored_tables_equal_direct_reports(spark, league_dir):
    from turnstile.plans.tables_job import REPORT_JOBS, TENURE_REPORT_JOBS, build_league, build_report_tables
    from turnstile.sources.tables import read_versioned
    out = tempfile.mkdtemp(prefix="built-")
    build_league(spark, league_dir, out)
    build_report_tables(spark, league_dir, out)
    for name in ("retention_by_era", "roster_size_by_team", "outcome_scatter_points", "experience_vs_win",
                 "conference_season_report", "retention_season_team_grid"):
        stored = read_versioned(spark, f"{out}/reports/{name}")
        direct = REPORT_JOBS[name](spark, league_dir)
        assert rows_of(stored, direct.columns) == rows_of(direct), name
    for name, job in TENURE_REPORT_JOBS.items():
        stored = read_versioned(spark, f"{out}/reports/{name}")
        direct = job(spark, league_dir)
        assert rows_of(stored, direct.columns) == rows_of(direct), name


def test_table_job_command_line(spark, league_dir, capsys):
    from turnstile.plans.tables_job import main, read_league
    out = tempfile.mkdtemp(prefix="cli-")
    main(["--tables", league_dir, "--out", out])
    printed = capsys.readouterr().out
    assert "team_season_fact: 12 rows" in printed and "report retention_by_era: written" in printed
    assert read_league(spark, out)["team_season_fact"].count() == 12
