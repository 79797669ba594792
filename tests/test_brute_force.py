"""Jobs without an SQL statement, checked against direct NumPy/pandas computations at sf0.01."""

import math
import os

import numpy as np
import pytest

from turnstile.operators.loess import loess
from turnstile.plans import curves, fact, model, reports


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _loess_point(xs, ys, x0, span=0.75):
    n = len(xs)
    q = math.floor(span * n)
    if q < 1:
        return None
    d = np.abs(xs - x0)
    h = np.sort(d)[q - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else np.zeros(n)
    pos = w > 0
    k = len(np.unique(xs[pos]))
    if k == 0:
        return None
    deg = 2 if k >= 3 else (1 if k == 2 else 0)
    u = xs - x0
    X = np.vander(u, deg + 1, increasing=True)
    W = np.diag(w)
    beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ ys)
    return beta[0]


def test_trend_curves_equal_direct_fit(spark, sf):
    pts = curves.retention_series(fact.fact_with_conference(spark, sf)).toPandas()
    got = curves.retention_trend_curves(spark, sf).toPandas()
    checked = 0
    for (kind, series), g in pts.groupby(["series_kind", "series"], dropna=False):
        g = g.dropna(subset=["y"])
        xs, ys = g.x.to_numpy(float), g.y.to_numpy(float)
        if series is None or (isinstance(series, float) and math.isnan(series)):
            mine = got[(got.series_kind == kind) & got.series.isna()]
        else:
            mine = got[(got.series_kind == kind) & (got.series == series)]
        mine = mine.sort_values("idx")
        if len(xs) == 0:
            assert len(mine) == 0
            continue
        grid = np.linspace(xs.min(), xs.max(), 80)
        assert len(mine) == 80
        for x0, (_, row) in zip(grid, mine.iterrows()):
            want = _loess_point(xs, ys, x0)
            assert abs(row.x - x0) < 1e-9
            if want is None:
                assert row.fitted is None or math.isnan(row.fitted)
            else:
                assert abs(row.fitted - want) < 1e-7 * max(1.0, abs(want))
        checked += 1
    assert checked > 10


def test_split_bins_and_training_counts(spark, sf):
    rows = model.model_rows(spark, sf)
    split = model.stratified_split(rows).toPandas()
    y = split.win_pct.dropna().to_numpy()
    breaks = np.unique(np.quantile(y, [0, 0.25, 0.5, 0.75, 1.0]))
    for _, r in split.iterrows():
        if r.win_pct is None or math.isnan(r.win_pct):
            assert math.isnan(r.bin) if isinstance(r.bin, float) else r.bin is None
            assert not r.in_training
        else:
            want = 1 + int(np.sum(breaks[1:-1] < r.win_pct)) if len(breaks) > 1 else 1
            assert r.bin == want
    for b, g in split.dropna(subset=["bin"]).groupby("bin"):
        assert g.in_training.sum() == math.ceil(0.9 * len(g))
    again = model.stratified_split(rows).toPandas().set_index(["team", "season"]).in_training
    assert again.sort_index().equals(split.set_index(["team", "season"]).in_training.sort_index())


def test_lines_equal_polyfit(spark, sf):
    f = fact.fact_with_conference(spark, sf).toPandas()
    f = f[(f.season_start >= 2018) & (f.season_start <= 2023)]
    got = {(r.scope, r.conference): r for r in reports.experience_vs_win(spark, sf).collect()}
    pairs = f.dropna(subset=["experience", "win_pct"])
    slope, icpt = np.polyfit(pairs.experience, pairs.win_pct, 1)
    assert got[("all", None)].n == len(pairs)
    assert abs(got[("all", None)].slope - slope) < 1e-9 and abs(got[("all", None)].intercept - icpt) < 1e-9
    for conf, g in pairs.dropna(subset=["conference"]).groupby("conference"):
        s, i = np.polyfit(g.experience, g.win_pct, 1)
        assert abs(got[("conference", conf)].slope - s) < 1e-9 and got[("conference", conf)].n == len(g)


def test_approximate_queries_within_their_bounds(spark, sf):
    exact = (fact.build_player_tenures(spark, sf).toPandas())
    got = {(r.scope, r.name): r for r in reports.approx_tenure_quantiles(spark, sf).collect()}
    groups = [("national", None, exact)] + [("conference", c, g) for c, g in exact.groupby("conference")]
    for scope, name, g in groups:
        vals = np.sort(g.num_seasons.to_numpy())
        n = len(vals)
        r = got[(scope, name)]
        assert r.n == n
        for q, v in zip([0.25, 0.5, 0.75, 0.9], [r.q25, r.q50, r.q75, r.q90]):
            target = math.ceil(q * n)
            positions = np.nonzero(vals == v)[0] + 1
            assert np.min(np.abs(positions - target)) <= math.ceil(0.01 * n)
    from turnstile.operators.membership import members
    from turnstile.plans.directory import team_conferences
    from turnstile.sources.tables import read_table
    m = members(read_table(spark, sf, "roster_entries")).join(
        team_conferences(read_table(spark, sf, "listing_pages")), "team", "left").toPandas()
    ex = m.fillna({"conference": "<none>"}).groupby(["conference", "season"]).player_id.nunique()
    for r in reports.approx_players_by_conference_season(spark, sf).collect():
        want = ex.loc[(r.conference if r.conference is not None else "<none>", r.season)]
        assert abs(r.players - want) <= 0.05 * want


def test_loess_reproduces_a_quadratic(spark):
    xs = np.arange(2010, 2025, dtype=float)
    ys = 3.0 + 0.5 * (xs - 2015) - 0.02 * (xs - 2015) ** 2
    df = spark.createDataFrame([(1, float(a), float(b)) for a, b in zip(xs, ys)], "s int, x double, y double")
    for r in loess(df, ["s"]).collect():
        assert abs(r.fitted - (3.0 + 0.5 * (r.x - 2015) - 0.02 * (r.x - 2015) ** 2)) < 1e-8


def test_fit_statistics_equal_numpy(spark, sf):
    rows = model.model_rows(spark, sf)
    stats = model.fit_statistics_frame(spark, rows).first()
    f = rows.toPandas().dropna(subset=["win_pct", "pts_returning", "min_returning", "experience"])
    X = np.column_stack([np.ones(len(f)), f.pts_returning, f.min_returning, f.experience])
    beta, *_ = np.linalg.lstsq(X, f.win_pct.to_numpy(), rcond=None)
    e = f.win_pct.to_numpy() - X @ beta
    q = np.quantile(e, [0, 0.25, 0.5, 0.75, 1])
    got = [stats.resid_min, stats.resid_q1, stats.resid_median, stats.resid_q3, stats.resid_max]
    assert np.allclose(got, q, atol=1e-9)
    sse, sst = float(e @ e), float(((f.win_pct - f.win_pct.mean()) ** 2).sum())
    assert stats.n == len(f) and abs(stats.r2 - (1 - sse / sst)) < 1e-9
    assert abs(stats.residual_se - math.sqrt(sse / (len(f) - 4))) < 1e-9


def test_member_lists_equal_python_ordering(spark, sf):
    import pyarrow.parquet as pq
    r = pq.read_table(os.path.join(sf, "roster_entries.parquet")).to_pandas()
    r = r[r.player_id.notna()]
    want = {}
    for (team, season), g in r.groupby(["team", "season"]):
        keyed = sorted((n is None, n or "", int(p)) for n, p in zip(g.player_name, g.player_id))
        want.setdefault(team, {})[season] = [k[2] for k in keyed]
    got = {row.team: {k: list(v) for k, v in row.members.items()}
           for row in fact.team_member_lists(spark, sf).collect()}
    assert got == want


def test_transfer_flows_equal_python(spark, sf):
    import pyarrow.parquet as pq

    from turnstile.plans import movement
    from turnstile.plans.directory import team_conferences
    from turnstile.sources.tables import read_table
    conf = {r.team: r.conference for r in team_conferences(read_table(spark, sf, "listing_pages")).collect()}
    r = pq.read_table(os.path.join(sf, "roster_entries.parquet")).to_pandas()
    r = r[r.player_id.notna()]
    teams_of = {}
    for pid, season, team in zip(r.player_id.astype("int64"), r.season, r.team):
        teams_of.setdefault(pid, {}).setdefault(season, set()).add(team)
    flows = {}
    for pid, by_season in teams_of.items():
        seasons = sorted(by_season, key=lambda s: int(s[:4]))
        for prev, cur in zip(seasons, seasons[1:]):
            for a in by_season[prev] - by_season[cur]:
                for b in by_season[cur] - by_season[prev]:
                    flows.setdefault((conf.get(a), conf.get(b), cur), set()).add(pid)
    want = {k: len(v) for k, v in flows.items()}
    got = {(x.from_conference, x.to_conference, x.season): x.players
           for x in movement.transfer_flows(spark, sf).collect()}
    assert got == want


def test_class_mix_equal_python(spark, sf):
    import re

    import pyarrow.parquet as pq

    from turnstile.plans import movement
    codes = movement.CLASS_CODES
    r = pq.read_table(os.path.join(sf, "roster_entries.parquet")).to_pandas()
    r = r[r.player_id.notna()]
    per = {}
    for team, season, pid, c, at in zip(r.team, r.season, r.player_id, r.class_year, r.loaded_at):
        raw = re.sub(r"[.\s]", "", c.strip()).lower() if c is not None else None
        base = re.sub(r"^(r-|rs-|rs|r)(?=[a-z])", "", raw) if raw is not None else None
        code = codes.get(base) if base is not None else None
        rs = bool(raw) and re.match(r"^(r-|rs-|rs|r)(fr|so|jr|sr|gr|freshman|sophomore|junior|senior|graduate)",
                                    raw) is not None
        old = per.get((team, season, pid), (None, False))
        new = (at, movement.CLASSES.index(code), code) if code is not None else None
        best = max([x for x in (old[0], new) if x is not None], default=None)
        per[(team, season, pid)] = (best, old[1] or rs)
    want = {}
    for (team, season, _), (code, rs) in per.items():
        w = want.setdefault((team, season), {"members": 0, "unknown": 0, "redshirt": 0,
                                             **{k.lower(): 0 for k in movement.CLASSES}})
        w["members"] += 1
        w["redshirt"] += rs
        if code is None:
            w["unknown"] += 1
        else:
            w[code[-1].lower()] += 1
    got = {(x.team, x.season): {k: x[k] for k in want[(x.team, x.season)]}
           for x in movement.roster_class_mix(spark, sf).collect()}
    assert got == want


def test_returning_lines_use_inner_seasons(spark, sf):
    f = fact.fact_with_conference(spark, sf).toPandas()
    inner = f[(f.season_start > f.season_start.min()) & (f.season_start < f.season_start.max())]
    for x, job in (("min_returning", reports.minutes_returning_vs_win), ("pts_returning", reports.points_returning_vs_win)):
        pairs = inner.dropna(subset=[x, "win_pct"])
        slope, icpt = np.polyfit(pairs[x], pairs.win_pct, 1)
        got = {(r.scope, r.conference): r for r in job(spark, sf).collect()}
        assert got[("all", None)].n == len(pairs)
        assert abs(got[("all", None)].slope - slope) < 1e-9 and abs(got[("all", None)].intercept - icpt) < 1e-9


def test_transfer_share_by_era_equals_python(spark, sf):
    import pyarrow.parquet as pq

    from turnstile.plans import movement
    from turnstile.plans.directory import team_conferences
    from turnstile.sources.tables import read_table
    conf = {r.team: r.conference for r in team_conferences(read_table(spark, sf, "listing_pages")).collect()}
    r = pq.read_table(os.path.join(sf, "roster_entries.parquet")).to_pandas()
    r = r[r.player_id.notna()]
    by_player, roster = {}, {}
    for pid, season, team in zip(r.player_id.astype("int64"), r.season, r.team):
        by_player.setdefault(pid, {}).setdefault(season, set()).add(team)
        roster.setdefault((team, season), set()).add(pid)
    incoming = {}
    for pid, seasons in by_player.items():
        order = sorted(seasons, key=lambda s: int(s[:4]))
        for prev, cur in zip(order, order[1:]):
            if seasons[prev] - seasons[cur]:
                for b in seasons[cur] - seasons[prev]:
                    incoming.setdefault((b, cur), set()).add(pid)
    first = min(int(s[:4]) for _, s in roster)
    groups = {}
    for (team, season), players in roster.items():
        y = int(season[:4])
        if y <= first:
            continue
        era = "pre" if y < 2021 else "post"
        share = len(incoming.get((team, season), ())) / len(players)
        for key in (("national", None, era), ("conference", conf.get(team), era)):
            groups.setdefault(key, []).append(share)
    got = {(x.scope, x.conference, x.era): (x.team_seasons, x.transfer_share)
           for x in movement.transfer_share_by_era(spark, sf).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        assert got[k][0] == len(v) and abs(got[k][1] - sum(v) / len(v)) < 1e-12
