"""Every stage on odd rows, and all stages in a row on a small folder of tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"


def rows(texts):
    return [(i, t, "en", None, len(t or ""), "kept") for i, t in texts]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """Documents of the smallest folder, with odd rows and a made-up document that holds benchmark words and an address."""
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="corpus-")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("sequence_id", F.lit("kept"))
    first = docs.where("doc_id is not null and length(text) > 400").orderBy("doc_id").first()
    odd = rows([(-1, None), (-2, ""), (-2, ""), (None, None), (first.doc_id, first.text), (-3, first.text), (-4, " \n")])
    docs.unionByName(spark.createDataFrame(odd, SCHEMA).select([F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])) \
        .write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_on_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 100").first().text
    prose = " ".join(f"word{i}" for i in range(60))
    small = spark.createDataFrame(rows([(1, prose), (1, prose), (2, prose + " end"), (3, None), (4, ""), (None, None), (5, item),
                                        (6, "write to jo@mail.example.com")]), SCHEMA)
    stage = dict(corpus_pipeline.STAGES)
    count = lambda df: sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())
    ids = lambda *n: [(i is None, i or 0) for i in n]

    good = stage["quality"](spark, docs, tables)
    assert good.columns == docs.columns and 0 < good.count() < docs.count() and good.exceptAll(docs).count() == 0
    one = stage["near-duplicates"](spark, small, tables)
    assert one.columns == small.columns and count(one) == ids(1, 3, 4, 5, 6, None)
    clean = stage["benchmark passages"](spark, small, tables)
    assert clean.columns == small.columns and count(clean) == ids(1, 1, 2, 3, 4, 6, None)
    private = stage["private data"](spark, small, tables)
    assert private.columns == small.columns and private.count() == 8
    changed = private.exceptAll(small).collect()
    assert [r.doc_id for r in changed] == [6] and "jo@mail" not in changed[0].text and changed[0].n_chars == len(changed[0].text)
    empty = small.limit(0)
    for name in ("near-duplicates", "benchmark passages", "private data"):
        assert stage[name](spark, empty, tables).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages(spark, tables):
    packed = corpus_pipeline.run(spark, tables).cache()
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0 < packed.count() and packed.join(docs, packed.doc_id.eqNullSafe(docs.doc_id), "left_anti").count() == 0
    bins = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert bins.where("used <> end or used > 4096").count() == 0
    assert packed.groupBy("doc_id", "piece").count().where("doc_id >= 0 and count > 1").count() == 0
