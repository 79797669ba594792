"""Column expressions: seasons, text, URLs and display formats."""

from pyspark.sql import functions as F

from turnstile.functions.columns import (
    drop_last_word,
    fill_template,
    format_season,
    is_season_label,
    name_key,
    normalize_site,
    percent_fixed,
    percent_trimmed,
    season_start,
    truncate_label,
)


def _col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_drop_last_word(spark):
    assert _col(spark, [" Big  12 Conference ", "Southeastern", None], drop_last_word) == ["Big 12", "", None]


def test_season_functions(spark):
    assert _col(spark, ["2014-15", "2014", "2014-2015", "abcd"], season_start) == [2014, 2014, 2014, None]
    assert _col(spark, ["2014-15", "1999-00", "2014-16", "14-15", None], is_season_label) == \
        [True, True, False, False, False]
    assert _col(spark, ["1999-00", "1995-96"], lambda c: format_season(c, F.lit("long"))) == \
        ["1999-2000", "1995-1996"]
    assert _col(spark, ["2014-15"], lambda c: format_season(c, F.lit("start"))) == ["2014"]


def test_urls(spark):
    out = _col(spark, ["http://a.example", "https://a.example/", "HTTP://b.example", None], normalize_site)
    assert out == ["https://a.example/", "https://a.example/", "https://b.example/", None]
    twice = _col(spark, out[:3], normalize_site)
    assert twice == out[:3]
    df = spark.createDataFrame([("roster/seasonYEAR", "/"), ("?season=YEAR", "")], "t string, p string")
    got = [r[0] for r in df.select(fill_template("t", F.lit("2014-15"), "p")).collect()]
    assert got == ["roster/season/2014-15", "?season=2014-15"]


def test_percent_formats(spark):
    assert _col(spark, [0.5, 0.57, 0.5701, 1.0, 0.0, None], percent_trimmed, "double") == \
        ["50%", "57%", "57.01%", "100%", "0%", None]
    assert _col(spark, [0.5, 0.53125, None], percent_fixed, "double") == ["50.00%", "53.12%", None]


def test_truncate_label(spark):
    assert _col(spark, ["University of Northern Alpha", "Short", "Ñame with accents ñññññ"], truncate_label) == \
        ["University of Nor...", "Short", "Ñame with accents..."]


def test_name_key_ignores_case_and_spacing(spark):
    keys = _col(spark, ["Zödar  Osley", " zödar osley ", "ZÖDAR OSLEY", "Other Name", None], name_key)
    assert keys[0] == keys[1] == keys[2] and keys[3] != keys[0] and keys[4] is None


def test_row_label_and_era(spark):
    from turnstile.functions.columns import label_era, round_metric, row_label
    df = spark.createDataFrame([("Alpha", 2020, 14.125), ("Beta", 2021, None), (None, None, 1.0)],
                               "team string, y int, v double")
    out = df.select(row_label([("Team", "team"), ("Size", "v")]).alias("l"), label_era("y").alias("e"),
                    round_metric("v", 2).alias("r")).collect()
    assert [r.l for r in out] == ["Team: Alpha\nSize: 14.125", "Team: Beta\nSize: NA", "Team: NA\nSize: 1.0"]
    assert [r.e for r in out] == ["pre", "post", None]
    assert [r.r for r in out] == [14.12, None, 1.0]  # half to even
