"""Versioned tables and CSV reads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources import fs
from turnstile.sources.tables import (
    current_version,
    read_csv,
    read_table_set,
    read_versioned,
    replace_table,
    replace_table_set,
    rewrite_table,
    write_csv,
)


def test_replace_and_rewrite_from_itself(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tables-"), "fact")
    v1 = replace_table(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), folder)
    assert current_version(spark, folder) == v1
    out = rewrite_table(spark, folder, lambda df: df.withColumn("v", F.col("v") + 1))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 11), (2, 21)]
    v2 = current_version(spark, folder)
    assert v2 != v1
    # the old version is still readable: nothing being read was overwritten
    old = spark.read.parquet(f"{folder}/{v1}")
    assert sorted(tuple(r) for r in old.collect()) == [(1, 10), (2, 20)]
    assert read_versioned(spark, os.path.join(folder, "missing")) is None


def test_a_run_that_stops_before_the_last_step_leaves_the_old_version(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = lambda *v: spark.createDataFrame([(x,) for x in v], "k int")
    replace_table(rows(1), f"{folder}/t")
    replace_table_set(spark, f"{folder}/set", {"a": rows(1), "b": rows(2)})

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(fs, "create_marker", stop)
    for job in (lambda: replace_table(rows(5), f"{folder}/t"), lambda: replace_table_set(spark, f"{folder}/set", {"a": rows(5)})):
        with pytest.raises(RuntimeError):
            job()
    assert [r.k for r in read_versioned(spark, f"{folder}/t").collect()] == [1]
    assert {n: df.first().k for n, df in read_table_set(spark, f"{folder}/set").items()} == {"a": 1, "b": 2}
    monkeypatch.undo()
    for i in range(12):  # more than nine replacements: versions are ordered by number, not by text
        replace_table(rows(10 + i), f"{folder}/t")
    assert read_versioned(spark, f"{folder}/t").first().k == 21
    assert read_table_set(spark, f"{folder}/none") == {}


def test_csv_gives_every_text_back(spark):
    # made up for the test: texts that break careless CSV writers
    texts = ['a,b', '"', '""', 'say "x"', '\\', 'a\\"b', 'two\nlines', 'a\r\nb', '\r', '  outer  ', '\t', '#c', "é,ü\u2028", "null", "\\N", "", None]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_csv(spark.createDataFrame(list(enumerate(texts)), "k long, v string"), path)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    got = {r.k: r.v for r in read_csv(spark, path, schema).collect()}
    assert got == {i: t or None for i, t in enumerate(texts)}


def test_csv_with_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "colors.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ordinal,hex_code\n2,#aabbcc\n1,\n3,d52\n")
    schema = T.StructType([T.StructField("ordinal", T.LongType()), T.StructField("hex_code", T.StringType())])
    rows = sorted(tuple(r) for r in read_csv(spark, path, schema).collect())
    assert rows == [(1, None), (2, "#aabbcc"), (3, "d52")]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("ordinal,hex_code\nx,#aabbcc\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, schema).collect()
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["ordinal"] == "int"
