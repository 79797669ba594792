"""Global positions on inputs too large for range partitioning to sample whole."""

from pyspark.sql import functions as F

from turnstile.operators.ordinal import add_ordinal, attach_by_position


def test_positions_of_many_rows_with_other_columns(spark):
    n = 300_000
    df = spark.range(n).select(F.xxhash64("id").alias("key"), "id", F.concat(F.lit("team "), "id").alias("name"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    got = add_ordinal(df, ["key", "id"]).withColumn("before", F.col("ordinal") - 1)
    assert got.agg(F.count("*"), F.countDistinct("ordinal"), F.min("ordinal"), F.max("ordinal")).first()[:] == (n, n, 1, n)
    pairs = got.select("before", F.col("key").alias("next")).join(got.select(F.col("ordinal").alias("before"), "key"), "before")
    assert pairs.where("key > next").count() == 0


def test_each_team_gets_its_own_colour(spark):
    n = 20_000
    teams = spark.range(n).select(F.format_string("team %06d", "id").alias("team"), F.col("id").alias("k"), F.lit("east").alias("conference"))
    colours = spark.range(n).select((F.col("id") * 3).alias("at"), F.format_string("#%06x", "id").alias("colour"))
    got = attach_by_position(teams, ["team"], colours.repartition(7), ["at"])
    assert got.count() == n and got.where(F.col("colour") != F.format_string("#%06x", "k")).count() == 0
