"""Tiny file-system calls through Spark's Hadoop configuration.

Marker files and folder listings must work on whatever file system the
cluster shares (HDFS, object stores, local disk), so they go through the
Hadoop ``FileSystem`` of the session rather than Python's ``open``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new small file; a path that exists already is an error."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step: readers either see it whole or not at all."""
    fs, p = _fs(spark, path)
    if not fs.createNewFile(p):
        raise FileExistsError(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the entries of a folder; empty if the folder does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
