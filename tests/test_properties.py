"""Properties of the membership measures on generated rosters."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from turnstile.operators.membership import members, player_tenures, roster_measures

T0 = dt.datetime(2020, 1, 1)

row = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(2014, 2019),
                st.one_of(st.none(), st.integers(1, 12)))


def _frame(spark, rows):
    data = [(t, f"{y}-{(y + 1) % 100:02d}", p, None, None, None, None, None, T0) for t, y, p in rows]
    return spark.createDataFrame(data, "team string, season string, player_id bigint, player_name string, "
                                       "jersey string, height string, weight string, class_year string, "
                                       "loaded_at timestamp")


def _brute(rows):
    mem = {}
    for t, y, p in rows:
        if p is not None:
            mem.setdefault((t, y), set()).add(p)
    out = {}
    for (t, y), cur in mem.items():
        earlier = [yy for (tt, yy) in mem if tt == t and yy < y]
        if not earlier:
            out[(t, y)] = None
        else:
            prev = mem[(t, max(earlier))]
            out[(t, y)] = len(cur & prev) / len(cur)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_retention_equals_brute_force_and_ignores_duplicates(spark, rows):
    want = _brute(rows)
    df = _frame(spark, rows)
    got = {(r.team, int(r.season[:4])): r.retention for r in roster_measures(members(df)).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-12
        assert got[k] is None or 0.0 <= got[k] <= 1.0
    doubled = {(r.team, int(r.season[:4])): r.retention
               for r in roster_measures(members(df.unionAll(df).repartition(5))).collect()}
    assert doubled == got


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_tenures_and_sizes_have_the_same_total(spark, rows):
    m = members(_frame(spark, rows))
    total = sum(r.num_seasons for r in player_tenures(m).collect())
    sizes = sum(r.roster_size for r in roster_measures(m).collect())
    assert total == sizes == len({(t, y, p) for t, y, p in rows if p is not None})
