"""From raw documents to packed training sequences, in stages that each write their result.

Every stage is a function of (spark, docs, tables folder). All but the last return documents with the columns that
they came with, so stages can be left out or run again on their own.

Documents with a null or empty text are scored like any other by the first stage; the next three keep them as they are, and
packing gives them one token. Of repeated rows with words, one passes the near-duplicates stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import decontamination, jaccard_join, packing, private_data, quality
from turnstile.sources.tables import new_folder, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold benchmark passages to a notable part."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With surrogates for personal data and secrets; text lengths are counted anew."""
    clean = private_data.replace_private_data(docs, spark.conf.get("turnstile.surrogates.key", "not a secret"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, keep=["doc_id"])


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_documents),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
