"""Forecasts from earlier seasons against NumPy, survival and report cards against plain loops, sheets as round trips."""

import math
import random
import tempfile

import numpy as np
import pytest
from league import CONFERENCES, EXPECTED_FACT, SEASONS, write_tables

from turnstile.operators.ordinal import rank_within
from turnstile.plans import backtest, reports, season_sheets

STUDIED = {"Big East": "Great Lakes", "Mountain West": "Sierra West"}


@pytest.fixture(scope="module")
def league_dir(spark):
    folder = tempfile.mkdtemp(prefix="league-")
    write_tables(spark, folder)
    return folder


SCHEMA = "team string, season string, season_start int, win_pct double, pts_returning double, min_returning double, experience double"


def _rows(seasons=5, teams=30, seed=1):
    r = random.Random(seed)
    out = []
    for s in range(seasons):
        for t in range(teams if s else 3):  # too few rows in the first season to predict the second
            p, m, e = r.random(), r.random(), 1 + 2 * r.random()
            out.append((f"T{t}", str(s), 2015 + s, min(1.0, max(0.0, 0.5 * p + 0.2 * m + 0.1 * (e - 1) + r.gauss(0, 0.05))), p, m, e))
    return out


def test_backtest_equals_numpy_and_forest_learns(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.team, r.season): r for r in backtest.backtest(df).collect()}
    assert len(got) == 90 and {r.season for r in got.values()} == {"2", "3", "4"}
    for s in range(2, 5):
        train = np.array([r[3:] for r in rows if r[2] < 2015 + s])
        beta = np.linalg.lstsq(np.column_stack((np.ones(len(train)), train[:, 1:])), train[:, 0], rcond=None)[0]
        for r in (r for r in rows if r[2] == 2015 + s):
            g = got[(r[0], r[1])]
            assert g.trained == len(train) and math.isclose(g.predicted_mean, train[:, 0].mean(), abs_tol=1e-9)
            assert math.isclose(g.predicted_linear, beta @ [1, *r[4:]], abs_tol=1e-7)
            assert train[:, 0].min() <= g.predicted_forest <= train[:, 0].max()
    errors = {(e.season, e.model): e.rmse for e in backtest.forecast_errors(spark.createDataFrame(list(got.values()))).collect()}
    assert errors[(None, "forest")] < errors[(None, "mean")] and len(errors) == 12
    assert math.isclose(errors[(None, "mean")], math.sqrt(np.mean([(g.win_pct - g.predicted_mean) ** 2 for g in got.values()])))
    again = {(r.team, r.season): r.predicted_forest for r in backtest.backtest(df.repartition(7)).collect()}
    assert again == {k: g.predicted_forest for k, g in got.items()}


def test_collinear_measures_have_no_linear_forecast(spark):
    rows = [(t, s, y, w, p, 2 * p, e) for t, s, y, w, p, _, e in _rows(3)]
    got = backtest.backtest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert got and all(r.predicted_linear is None and r.predicted_forest is not None for r in got)
    assert backtest.backtest(spark.createDataFrame(rows[:3], SCHEMA)).count() == 0


def test_survival_equals_a_plain_count(spark, league_dir):
    r = random.Random(5)
    rosters = {(t, f"{y}-{y - 1999}"): {p for p in range(14) if r.random() < 0.7} | {99}
               for t in ("Alpha", "Beta", "Gamma", "Delta") for y in range(2015, 2025) if r.random() < 0.85}
    folder = tempfile.mkdtemp(prefix="stays-")
    spark.read.parquet(f"{league_dir}/listing_pages.parquet").write.parquet(f"{folder}/listing_pages.parquet")
    spark.createDataFrame([(t, s, p) for (t, s), players in rosters.items() for p in [*players, 99]], "team string, season string, player_id long") \
        .write.parquet(f"{folder}/roster_entries.parquet")
    risk = {}
    for team in {t for t, _ in rosters}:
        seasons = sorted(s for t, s in rosters if t == team)
        for player in set().union(*(rosters[(team, s)] for s in seasons)):
            year, late = 0, False
            for i, s in enumerate(seasons):
                if player not in rosters[(team, s)]:
                    year = 0
                    continue
                late = i > 0 if year == 0 else late
                year += 1
                if late and i + 1 < len(seasons):
                    nxt = seasons[i + 1]
                    conf = STUDIED.get(CONFERENCES.get(team))
                    for scope in (("national", None), ("conference", conf)):
                        cell = risk.setdefault((*scope, "pre" if int(nxt[:4]) < 2021 else "post", year), [0, 0])
                        cell[0] += 1
                        cell[1] += player not in rosters[(team, nxt)]
    want = {}
    for (scope, conf, era, year), (n, gone) in risk.items():
        before = [v for k, v in risk.items() if k[:3] == (scope, conf, era) and k[3] <= year]
        want[(scope, conf, era, year)] = (n, gone, round(math.prod(1 - g / m for m, g in before), 9))
    got = {(r.scope, r.conference, r.era, r.year): (r.at_risk, r.departed, round(r.survival, 9))
           for r in reports.tenure_survival_by_era(spark, folder).collect()}
    assert got == want and len(got) > 20


def test_report_cards_equal_a_plain_count(spark, league_dir):
    names = ["roster_size", "retention", "experience", "min_returning", "pts_returning"]
    cells = {(t, s, m): v for t, s, *values in EXPECTED_FACT for m, v in zip(names, values)}
    cells |= {(t, s, "win_pct"): v[1] for (t, s), v in SEASONS.items()}
    conf = {t: STUDIED.get(CONFERENCES.get(t)) for t, _ in SEASONS}
    mean = lambda v: sum(v) / len(v) if v else None
    same = lambda a, b: a is b or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-5))
    got = reports.team_report_cards(spark, league_dir).collect()
    assert len(got) == len(cells) == 72
    for r in got:
        values = {t: v for (t, s, m), v in cells.items() if (s, m) == (r.season, r.measure) and v is not None}
        value = cells[(r.team, r.season, r.measure)]
        assert same(r.value, value) and same(r.national_mean, mean(list(values.values()))) and r.teams == len(values)
        assert same(r.conference_mean, mean([v for t, v in values.items() if conf[t] == conf[r.team]])) and r.conference == conf[r.team]
        assert r["rank"] == (None if value is None else 1 + sum(v > value + 1e-5 for v in values.values()))


def test_ranks_in_one_large_group(spark):
    df = spark.range(100_000).selectExpr("id", "'2020-21' AS season", "if(id % 10 = 9, null, cast(id % 1000 AS double)) AS v")
    got = rank_within(df, ["season"], "v", ["id"])
    # 900 values remain, each 100 times
    wrong = got.where("not (rank <=> if(v is null, null, 1 + 100 * (999 - v - floor((999 - v + 0) / 10) - 1)))")
    assert got.count() == 100_000 and wrong.count() == 0


def test_sheets_give_every_cell_back(spark):
    # made up for the test: names that break careless CSV code
    names = ["A, B", 'the "Best"', "two\nlines", " outer ", "back\\slash", "case", "Case", "\r"]
    r = random.Random(3)
    rows = [(t, s, r.choice([None, r.random(), 1e-9, 12.0]), i) for i, t in enumerate(names) for s in ("2019-20", "2020-21", '20,"x"') if r.random() < 0.8]
    fact = spark.createDataFrame(rows, "team string, season string, retention double, roster_size long")
    path = tempfile.mkdtemp(prefix="sheets-") + "/s"
    season_sheets.write_sheets(fact, path, ["retention", "roster_size"])
    got = {(x.measure, x.season, x.team): x.value for x in season_sheets.read_sheets(spark, path).collect()}
    stored = {(s, t): (a, float(b)) for t, s, a, b in rows}
    assert got == {(m, s, t): stored.get((s, t), (None, None))[i] for i, m in enumerate(("retention", "roster_size"))
                   for s in {x[1] for x in rows} for t in {x[0] for x in rows}}


def test_sheets_and_cells_of_the_league(spark, league_dir):
    sheet = season_sheets.exchange_season_sheets(spark, league_dir)
    assert sheet.count() == 6 * 4 * 4
    grid = reports.retention_season_team_grid(spark, league_dir)
    kept = sheet.where("measure = 'retention'").select("season", "team", "value")
    assert kept.exceptAll(grid).count() == 0 and grid.exceptAll(kept).count() == 0
    cells = {(r.team, r.season): r.retention for r in reports.retention_matrix_cells(spark, league_dir).collect()}
    assert set(cells) == set(SEASONS) and cells[("Alpha", "2019-20")] is None and cells[("Alpha", "2020-21")] == 0.5
