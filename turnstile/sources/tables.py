"""Fixed schemas, table reads, and safe table replacement.

Input tables are read with an explicit schema so a drifting file fails fast
instead of changing types downstream. Writes never overwrite a path that a
running plan still reads: a replacement goes to a new version folder, and a
new empty marker file, whose name holds the version, makes it current.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile.sources import fs

SCHEMAS: dict[str, T.StructType] = {
    "listing_pages": T.StructType([
        T.StructField("page_id", T.LongType(), False),
        T.StructField("listing", T.StringType(), False),
        T.StructField("page_no", T.IntegerType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("html", T.StringType(), True),
    ]),
    "detail_pages": T.StructType([
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("html", T.StringType(), True),
    ]),
    "captures": T.StructType([
        T.StructField("page_id", T.LongType(), False),
        T.StructField("team", T.StringType(), False),
        T.StructField("season", T.StringType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("html", T.StringType(), True),
    ]),
    "url_overrides": T.StructType([
        T.StructField("team", T.StringType(), False),
        T.StructField("template", T.StringType(), False),
        T.StructField("prefix", T.StringType(), False),
        T.StructField("season_style", T.StringType(), False),
    ]),
    "roster_entries": T.StructType([
        T.StructField("team", T.StringType(), False),
        T.StructField("season", T.StringType(), False),
        T.StructField("player_id", T.LongType(), True),
        T.StructField("player_name", T.StringType(), True),
        T.StructField("jersey", T.StringType(), True),
        T.StructField("height", T.StringType(), True),
        T.StructField("weight", T.StringType(), True),
        T.StructField("class_year", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]),
    "player_stats": T.StructType([
        T.StructField("team", T.StringType(), False),
        T.StructField("season", T.StringType(), False),
        T.StructField("player_id", T.LongType(), True),
        T.StructField("minutes", T.LongType(), True),
        T.StructField("points", T.LongType(), True),
        T.StructField("reported_at", T.TimestampType(), False),
    ]),
    "outcomes": T.StructType([
        T.StructField("team", T.StringType(), False),
        T.StructField("season", T.StringType(), False),
        T.StructField("games", T.IntegerType(), True),
        T.StructField("wins", T.IntegerType(), False),
        T.StructField("win_pct", T.DoubleType(), True),
    ]),
    "team_colors": T.StructType([
        T.StructField("ordinal", T.LongType(), False),
        T.StructField("hex_code", T.StringType(), True),
    ]),
}


def nullable_schema(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as Parquet readers report it."""
    # Parquet readers report every column as nullable; keep the types fixed
    # and let the promises about nulls be checked by the jobs that rely on them.
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    """Path of a named table in a folder of tables: <folder>/<name>.parquet."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table of ``base_dir`` with its fixed schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(nullable_schema(schema))
    return reader.parquet(table_path(base_dir, name))


# Quotes are doubled inside quoted fields, and white space and line breaks belong to the value, so that every
# text comes back as it was written. Null and the empty text are both an empty field, read as null.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": "", "encoding": "UTF-8"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read a CSV file or folder; a fixed schema is used when given, else types are inferred.

    With a schema, a header with other names or a value of another type is an error.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", True).option("header", header)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with a header each; :func:`read_csv` gives every value back."""
    df.write.options(**CSV_OPTIONS).option("quoteAll", True).csv(path)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``. A local session without one
    (a laptop or a test) gets a fresh folder of its own, which also becomes
    Spark's checkpoint dir; a cluster session without one is an error.
    """
    for key in ("spark.checkpoint.dir", "turnstile.work.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="turnstile-")
    spark.conf.set("turnstile.work.dir", path)
    sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = work_dir(spark)
    sc.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the work dir for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to a new folder of the work dir, and read from there by every later step."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(nullable_schema(df.schema)).parquet(path)


# ---- versioned tables ------------------------------------------------------

# An empty file "_CURRENT.<number>.<version>" makes a version current; the highest number counts.
_MARKER = "_CURRENT."


def _last_marker(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    names = [n for n in fs.list_names(spark, table_dir) if n.startswith(_MARKER)]
    if not names:
        return 0, None
    number, version = names[-1][len(_MARKER):].split(".", 1)
    return int(number), version


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Name of the version a table currently points to, or None if it was never written."""
    return _last_marker(spark, table_dir)[1]


def make_current(spark: SparkSession, table_dir: str, version: str) -> None:
    """Point a table to one of its versions.

    One new file does it and none is removed, so a job that dies at any moment leaves
    either the earlier version current or the new one.
    """
    number = _last_marker(spark, table_dir)[0] + 1
    fs.create_marker(spark, f"{table_dir}/{_MARKER}{number:012d}.{version}")


def read_versioned(spark: SparkSession, table_dir: str,
                   schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a table written by :func:`replace_table`, or None."""
    v = current_version(spark, table_dir)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_dir}/{v}")


def new_version() -> str:
    """A version name that was never used."""
    return f"v-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Create or replace a table: write a new version, then repoint the table to it.

    Readers of the old version are never disturbed, so a table can be replaced
    by a query that reads it. Returns the version name.
    """
    spark = df.sparkSession
    version = new_version()
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/{version}")
    make_current(spark, table_dir, version)
    return version


def replace_table_set(spark: SparkSession, set_dir: str, tables: dict[str, DataFrame],
                      partition_by: dict[str, list[str]] | None = None) -> str:
    """Replace several tables together: all are written first, then one step makes the whole set current.

    A run that stops halfway leaves the earlier set as it was. Returns the version name.
    """
    version = new_version()
    for name, df in tables.items():
        df.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{set_dir}/{version}/{name}")
    make_current(spark, set_dir, version)
    return version


def read_table_set(spark: SparkSession, set_dir: str) -> dict[str, DataFrame]:
    """The tables of the current set, by name; empty if no set was ever completed."""
    version = current_version(spark, set_dir)
    if version is None:
        return {}
    names = fs.list_names(spark, f"{set_dir}/{version}")
    return {name: spark.read.parquet(f"{set_dir}/{version}/{name}") for name in names}


def rewrite_table(spark: SparkSession, table_dir: str, transform,
                  schema: T.StructType | None = None) -> DataFrame:
    """Replace a table with ``transform(current)``, reading the old version while writing the new."""
    current = read_versioned(spark, table_dir, schema)
    if current is None:
        raise FileNotFoundError(f"no table at {table_dir}")
    replace_table(transform(current), table_dir)
    return read_versioned(spark, table_dir, schema)
