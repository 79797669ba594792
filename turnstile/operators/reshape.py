"""Reshaping: wide matrices and back, and unions of frames with drifting columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_metric(df: DataFrame, index: str, column: str, value: str,
                 keys: list[str] | None = None) -> DataFrame:
    """One row per ``index`` value and one column per ``column`` value holding ``value``.

    Pass ``keys`` to fix the output columns (no extra job to find them); cells
    without a row are null.
    """
    g = df.groupBy(index)
    g = g.pivot(column, keys) if keys is not None else g.pivot(column)
    return g.agg(F.first(value))


def metric_maps(df: DataFrame, index: str, column: str, value: str) -> DataFrame:
    """A wide matrix of any width: one row per ``index`` value with a map from ``column`` values to ``value``.

    Keys are in ascending order; cells with a null value stay, rows without a key have no cell.
    """
    cells = F.sort_array(F.collect_list(F.struct(column, value)))
    return df.where(F.col(column).isNotNull()).groupBy(index).agg(F.map_from_entries(cells).alias(value))


def map_cells(wide: DataFrame, index: str, column: str, value: str) -> DataFrame:
    """Long form of a matrix from :func:`metric_maps`: one row per cell, nulls kept, however many columns it has."""
    return wide.select(index, F.explode(value).alias(column, "__cell")).withColumnRenamed("__cell", value)


def unpivot_metric(wide: DataFrame, index: str, key_name: str, value_name: str) -> DataFrame:
    """Long form of a wide matrix: one row per (index, column), nulls kept."""
    cols = [c for c in wide.columns if c != index]
    return wide.unpivot([index], cols, key_name, value_name)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned on column names; a column missing from a frame is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
