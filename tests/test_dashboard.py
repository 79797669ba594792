"""Chart marks and chosen-season reports on the invented league, against plain computations."""

import tempfile
from collections import defaultdict

import numpy as np
import pytest
from league import EXPECTED_FACT, SEASONS, write_tables

from turnstile.functions.columns import trimmed_number
from turnstile.plans import dashboard, reports

CONFERENCE = {"Alpha": "Great Lakes", "Beta": "Great Lakes", "Gamma": "Sierra West"}


@pytest.fixture(scope="module")
def league_dir(spark):
    folder = tempfile.mkdtemp(prefix="league-")
    write_tables(spark, folder)
    return folder


def test_trimmed_numbers(spark):
    df = spark.createDataFrame([(13.0,), (12.5,), (0.125,), (0.375,), (100.0,), (0.001,), (-2.50,), (None,)], "v double")
    assert [r[0] for r in df.select(trimmed_number("v", 2)).collect()] == ["13", "12.5", "0.12", "0.38", "100", "0", "-2.5", None]


def test_marks_of_all_charts(spark, league_dir):
    rows = dashboard.build_dashboard_points(spark, league_dir).collect()
    got = {(r.chart, r.conference, r.team, r.season): (r.x, r.y, r.hover) for r in rows}
    assert len(got) == len(rows)
    assert got["size_national", None, None, "2019-20"] == (2019.0, 2.5, "Season: 2019-20\nAvg. Roster Size: 2.5")
    assert got["size_conference", None, None, "2021-22"] == (2021.0, 1.0, "Season: 2021-22\nConference: NA\nRoster Size: 1")
    assert got["size_team", "Great Lakes", "Beta", None] == (None, pytest.approx(7 / 3), "Team: Beta\nRoster Size (avg): 2.33")
    assert got["experience", "Great Lakes", "Alpha", "2022-23"][2] == "Team: Alpha\nSeason: 2022-23\nAvg. Experience: 2.333\nWin %: 37.50%"
    # the first and last season have no marks in the charts of returning shares
    for chart, column in (("experience", 4), ("minutes", 5), ("points", 6)):
        inner = ("2020-21", "2021-22")
        want = {(CONFERENCE.get(f[0]), f[0], f[1]): (pytest.approx(f[column], abs=1e-6), SEASONS[f[:2]][1]) for f in EXPECTED_FACT
                if f[column] is not None and (chart == "experience" or f[1] in inner)}
        assert {k[1:]: v[:2] for k, v in got.items() if k[0] == chart} == want


@pytest.mark.parametrize("seasons", [dashboard.SINCE_RULE_CHANGE, ("2020-21", "1901-02"), ("2019-20",)])
def test_reports_equal_plain_computation(spark, league_dir, seasons):
    rows = dashboard.reports_for_chosen_seasons(spark, league_dir, seasons).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    chosen = [f for f in EXPECTED_FACT if f[1] in seasons]
    want, sizes = {}, defaultdict(list)
    for f in chosen:
        if f[0] in CONFERENCE:
            sizes["roster_size", CONFERENCE[f[0]], f[0]].append(f[2])
    want |= {k: (len(v), np.mean(v), None, None) for k, v in sizes.items()}
    for column, report in ((4, "experience"), (5, "min_returning"), (6, "pts_returning")):
        for conference in {None} | {CONFERENCE[f[0]] for f in chosen if f[0] in CONFERENCE}:
            pairs = [(f[column], SEASONS[f[:2]][1]) for f in chosen
                     if f[column] is not None and conference in (None, CONFERENCE.get(f[0]))]
            x = [p[0] for p in pairs]
            slope, intercept = np.polyfit(x, [p[1] for p in pairs], 1) if len(set(x)) > 1 else (None, None)
            want[report, conference, None] = (len(pairs), np.mean(x) if x else None, slope, intercept)
    assert len(got) == len(rows) and set(got) == set(want)
    for key, values in want.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, abs=1e-4) for v in values), key


def test_seasons_that_select_nothing_or_everything(spark, league_dir):
    for none in ((), ("1901-02",)):
        assert dashboard.reports_for_chosen_seasons(spark, league_dir, none).count() == 0
    every = dashboard.reports_for_chosen_seasons(spark, league_dir, {season for _, season in SEASONS}).where("report = 'roster_size'")
    by_team = reports.roster_size_by_team(spark, league_dir)
    assert {r.team: r.average for r in every.collect()} == {r.team: r.avg_roster_size for r in by_team.collect()}
