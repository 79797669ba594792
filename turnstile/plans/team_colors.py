"""Chart colours from a hand-kept colour sheet: one per team by position, repaired where the code allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.ordinal import attach_by_position
from turnstile.plans.directory import studied_teams
from turnstile.sources.tables import read_csv, read_table

SHEET_SCHEMA = T.StructType([T.StructField("ordinal", T.LongType()), T.StructField("Hex_Code", T.StringType())])


def repaired_color(code: Column) -> Column:
    """'0df672' -> '#0DF672', '#D52' -> '#DD5522'; null for anything that isn't three or six hexadecimal digits.

    Outer white space, letter case and the leading '#' don't matter. Repairing a repaired colour changes nothing.
    """
    digits = F.upper(F.regexp_replace(F.regexp_replace(code, r"^\s+|\s+$", ""), "^#", ""))
    six = F.when(F.char_length(digits) == 3, F.regexp_replace(digits, r"(?s)(.)", "$1$1")).otherwise(digits)
    return F.when(six.rlike(r"\A[0-9A-F]{6}\z"), F.concat(F.lit("#"), six))


def colors_from_sheet(spark: SparkSession, tables_dir: str, sheet_path: str) -> DataFrame:
    """Give the k-th studied team of the directory the k-th record, by ordinal, of the CSV sheet at ``sheet_path``.

    Columns: team, ordinal, raw_code (as the sheet has it), color (repaired). Teams beyond the sheet's end have nulls.
    """
    teams = studied_teams(read_table(spark, tables_dir, "listing_pages"))
    sheet = read_csv(spark, sheet_path, SHEET_SCHEMA).withColumnRenamed("Hex_Code", "raw_code")
    both = attach_by_position(teams, ["listing", "page_no", "row_idx", "page_id", "team"], sheet, ["ordinal"], "k")
    return both.select("team", "ordinal", "raw_code", repaired_color(F.col("raw_code")).alias("color"))
