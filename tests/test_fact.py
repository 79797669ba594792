from conftest import rows_of
from league import EXPECTED_FACT, SEASONS, tables

from pyspark.sql import functions as F

from turnstile.operators.membership import members, player_seasons, player_tenures, roster_measures
from turnstile.plans.fact import attach_retention, team_season_fact


def test_fact_matches_hand_computed_league(spark):
    r, s, o = tables(spark)
    fact = team_season_fact(r, s, o)
    got = rows_of(fact, ["team", "season", "roster_size", "retention", "experience",
                         "min_returning", "pts_returning"])
    want = sorted(EXPECTED_FACT, key=lambda t: tuple((v is None, str(v)) for v in t))
    assert got == want
    wins = {(row.team, row.season): row.win_pct for row in fact.collect()}
    assert wins == {k: v[1] for k, v in SEASONS.items()}


def test_fact_ignores_row_order_duplicates_and_partitioning(spark):
    r, s, o = tables(spark)
    base = rows_of(team_season_fact(r, s, o))
    shuffled = team_season_fact(r.unionAll(r).repartition(7, "player_id"), s.repartition(3), o.unionAll(o))
    assert rows_of(shuffled) == base


def test_churn_law_and_departures(spark):
    r, _, _ = tables(spark)
    m = roster_measures(members(r)).collect()
    for row in m:
        assert row.returning + row.newcomers + row.other_arrivals == row.roster_size
        assert row.retention is None or 0.0 <= row.retention <= 1.0
    by = {(x.team, x.season): x for x in m}
    # Beta 2022-23 replaces everyone: 3 leave, 2 newcomers
    assert by[("Beta", "2022-23")].departed == 3
    assert by[("Beta", "2022-23")].newcomers == 2
    # player 3 arrives at Gamma 2020-21 from Alpha: not new, not returning
    assert by[("Gamma", "2020-21")].other_arrivals == 1


def test_tenures_total_equals_memberships(spark):
    r, _, _ = tables(spark)
    m = members(r)
    t = player_tenures(m)
    assert t.agg(F.sum("num_seasons")).first()[0] == m.count()
    hist = {row.num_seasons: row["count"] for row in t.groupBy("num_seasons").count().collect()}
    assert hist == {1: 13, 2: 4, 3: 3}


def test_player_experience_running_count(spark):
    r, _, _ = tables(spark)
    e = {(row.player_id, row.season): row.experience for row in player_seasons(members(r)).collect()}
    assert e[(2, "2019-20")] == 1 and e[(2, "2021-22")] == 3 and e[(2, "2022-23")] == 4
    assert e[(4, "2022-23")] == 2  # a year out does not reset the count


def test_attach_retention_keeps_rows_and_columns(spark):
    r, s, o = tables(spark)
    fact = team_season_fact(r, s, o)
    extra = spark.createDataFrame([("Omega", "2020-21", 2020, 5, 0.9, 1.0, None, None, 0.5)], fact.schema)
    stale = fact.withColumn("retention", F.lit(0.123)).unionByName(extra)
    fixed = attach_retention(stale, r)
    assert fixed.columns == fact.columns and fixed.count() == stale.count()
    again = attach_retention(fixed, r)
    assert rows_of(again) == rows_of(fixed)
    omega = fixed.where("team = 'Omega'").first()
    assert omega.retention is None and omega.roster_size == 5
    assert rows_of(fixed.where("team != 'Omega'")) == rows_of(fact)


def test_pivot_then_unpivot_keeps_every_cell(spark):
    from turnstile.operators.reshape import pivot_metric, union_by_name, unpivot_metric
    r, s, o = tables(spark)
    fact = team_season_fact(r, s, o)
    wide = pivot_metric(fact, "season", "team", "retention")
    assert wide.count() == 4 and len(wide.columns) == 5
    long = unpivot_metric(wide, "season", "team", "retention")
    assert long.count() == 16 and long.where("retention IS NOT NULL").count() == 8
    got = {(x.season, x.team): x.retention for x in long.collect() if x.retention is not None}
    want = {(x.season, x.team): x.retention for x in fact.collect() if x.retention is not None}
    assert got == want
    u = union_by_name([fact.select("team", "season"), fact.select("season", "roster_size")])
    assert u.columns == ["team", "season", "roster_size"] and u.count() == 24


def test_expand_copies_splits_hot_groups(spark):
    from turnstile.plans.fact import expand_copies
    counted = spark.createDataFrame([("hot", 10_000), ("a", 1), ("b", 3)], "k string, copies bigint")
    out = expand_copies(counted, ["k"], chunk=1000)
    got = {r.k: sorted(x.copy for x in out.where(F.col("k") == r.k).collect()) for r in counted.collect()}
    assert got["hot"] == list(range(1, 10_001)) and got["a"] == [1] and got["b"] == [1, 2, 3]
    spread = out.where("k = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().count()
    assert spread > 1


def test_measures_for_any_membership_table(spark):
    # staff per department and quarter, invented for the test
    rows = [("ops", "2024Q1", "e1"), ("ops", "2024Q1", "e2"), ("ops", "2024Q2", "e1"), ("ops", "2024Q2", "e3"),
            ("ops", "2024Q4", "e3"), ("hr", "2024Q2", "e2"), ("hr", "2024Q2", None)]
    df = spark.createDataFrame(rows, "dept string, quarter string, employee string")
    order = (F.substring("quarter", 1, 4).cast("int") * 4 + F.substring("quarter", 6, 1).cast("int"))
    m = members(df, group="dept", period="quarter", member="employee", period_order=order)
    got = {(r.team, r.season): (r.roster_size, r.retention, r.experience)
           for r in roster_measures(m).collect()}
    assert got == {("ops", "2024Q1"): (2, None, 1.0), ("ops", "2024Q2"): (2, 0.5, 1.5),
                   ("ops", "2024Q4"): (1, 1.0, 2.0), ("hr", "2024Q2"): (1, None, 2.0)}


def test_loess_matches_hand_computed_series(spark):
    from turnstile.operators.loess import loess
    xs = list(range(2014, 2025))
    ys = [14, 14.5, 14.25, 15, 14.75, 15, 15.5, 16, 15.25, 15.5, 16.5]
    df = spark.createDataFrame([(1, float(a), float(b)) for a, b in zip(xs, ys)], "s int, x double, y double")
    got = {r.idx: r.fitted for r in loess(df, ["s"]).collect()}
    assert round(got[0], 6) == 14.057180 and round(got[79], 6) == 16.234050
