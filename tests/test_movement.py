"""Transfers and class mix on the invented league and on spelled-out class values."""

from league import tables

from turnstile.operators.membership import members
from turnstile.plans.movement import class_code, is_redshirt, transfers


def test_transfers_on_league(spark):
    r, _, _ = tables(spark)
    got = sorted((t.player_id, t.season, t.from_team, t.to_team) for t in transfers(members(r)).collect())
    assert got == [
        (2, "2021-22", "Alpha", "Beta"),    # leaves Alpha
        (2, "2022-23", "Beta", "Alpha"),    # and comes back
        (3, "2020-21", "Alpha", "Gamma"),   # transfers
        (4, "2022-23", "Alpha", "Gamma"),   # after a year out: the previous observed season counts
    ]


def test_class_codes(spark):
    vals = ["Fr.", "Freshman", "FR", "R-Fr.", "So.", "R-So.", "Sophomore", "Jr.", "JUNIOR", "Sr.", "Gr.",
            "Graduate", "RS Sr.", None, "5th"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [(r.k, r.rs) for r in df.select(class_code(df.c).alias("k"), is_redshirt(df.c).alias("rs")).collect()]
    assert got == [("FR", False), ("FR", False), ("FR", False), ("FR", True), ("SO", False), ("SO", True),
                   ("SO", False), ("JR", False), ("JR", False), ("SR", False), ("GR", False), ("GR", False),
                   ("SR", True), (None, False), (None, False)]


def test_class_loaded_last_counts(spark, tmp_path):
    import datetime as dt

    from turnstile.plans.movement import roster_class_mix
    day = [dt.datetime(2023, 1, d) for d in (1, 2, 3)]
    # invented feed: one player's class is corrected from graduate to junior, then listed without a class
    rows = [("A", "2022-23", 1, "Gr.", day[0]), ("A", "2022-23", 1, "Jr.", day[1]), ("A", "2022-23", 1, None, day[2]),
            ("A", "2022-23", 2, "Fr.", day[0])]
    cols = "team string, season string, player_id bigint, class_year string, loaded_at timestamp"
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "roster_entries.parquet"))
    r = roster_class_mix(spark, str(tmp_path)).first()
    assert (r.members, r.fr, r.jr, r.gr, r.unknown) == (2, 1, 1, 0, 0)
