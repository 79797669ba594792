"""Sheets for spreadsheet users: one CSV file per measure with a line per season and a column per team, and back."""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.pages import ensure_workers_can_import
from turnstile.plans.fact import fact_from_tables
from turnstile.plans.reports import MEASURES
from turnstile.sources.tables import new_folder, written

#: Cells that one batch of the sheet reader returns at most.
_CELLS_PER_BATCH = 100_000


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_sheets(fact: DataFrame, path: str, measures: list[str] = MEASURES) -> None:
    """Write one sheet per measure into ``path``/measure=<name>: a line per season, a column per team, in order.

    A cell is empty if the team lacks that season or its value is null. A line holds one number per team, so it is
    the only thing that grows with their number; each is put together by its own task. ``fact`` is read several
    times, so write it first.
    """
    spark = fact.sparkSession
    seasons = fact.select(F.array_sort(F.collect_set("season"))).scalar()  # a few labels, set by the calendar
    grid = fact.select("team").distinct().withColumn("season", F.explode(seasons))
    cells = F.array_sort(F.collect_list(F.struct("team", *[F.col(m).cast("double").alias(m) for m in measures])))
    lines = grid.join(fact, ["team", "season"], "left").groupBy("season").agg(cells.alias("cells"))

    def line(first: Column, texts: Column) -> Column:
        return F.concat_ws(",", first, F.array_join(texts, ","))

    def numbers(measure: str) -> Column:
        return F.transform("cells", lambda c: F.coalesce(c[measure].cast("string"), F.lit("")))

    value = [F.struct(F.lit(m).alias("measure"), line(_quoted(F.col("season")), numbers(m)).alias("value")) for m in measures]
    body = lines.select("season", F.explode(F.array(*value)).alias("x")).select("x.measure", F.col("season").alias("place"), "x.value")
    names = fact.agg(F.array_sort(F.collect_set("team")).alias("teams"))
    head = names.select(F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"), F.lit(None).cast("string").alias("place"),
                        line(_quoted(F.lit("season")), F.transform("teams", _quoted)).alias("value"))
    (head.unionByName(body).repartition(len(measures), "measure").sortWithinPartitions("measure", F.asc_nulls_first("place"))
     .select("measure", "value").write.partitionBy("measure").text(path))


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Every cell of the sheets in ``path`` as a row (measure, season, team, value); empty cells are null.

    Sheets may have any number of columns. Quoted names may hold commas, quotes and line breaks. A task reads one
    sheet and returns its cells in batches.
    """
    ensure_workers_can_import(spark)
    schema = pa.schema([("measure", pa.string()), ("season", pa.string()), ("team", pa.string()), ("value", pa.float64())])

    def cells(batches):
        for batch in batches:
            for measure, text in zip(batch.column("measure").to_pylist(), batch.column("value").to_pylist()):
                lines = csv.reader(io.StringIO(text, newline=""))
                teams = next(lines, [""])[1:]
                for season, *values in lines:
                    for lo in range(0, len(teams), _CELLS_PER_BATCH):
                        some = [float(v) if v else None for v in values[lo:lo + _CELLS_PER_BATCH]]
                        names = teams[lo:lo + len(some)]
                        yield pa.RecordBatch.from_arrays([pa.array([measure] * len(some)), pa.array([season] * len(some)),
                                                          pa.array(names, pa.string()), pa.array(some, pa.float64())], schema=schema)

    sheets = spark.read.schema("value string, measure string").text(path, wholetext=True)
    return sheets.select("measure", "value").mapInArrow(cells, "measure string, season string, team string, value double")


def exchange_season_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six measures of the team-season fact as sheets and read every cell back."""
    out_dir = out_dir or new_folder(spark, "sheets")
    write_sheets(written(fact_from_tables(spark, tables_dir), "fact"), out_dir)
    return read_sheets(spark, out_dir)
