"""Counting operators. Each is a hash aggregation with a map-side partial step,
so a value holding a large share of the rows is folded before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``cnt``: the number of rows (0 for an empty frame)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per combination of ``keys``; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` once, NULL included once if present."""
    return df.select(column).distinct()


def total(df: DataFrame, column: str, alias: str = "cnt") -> DataFrame:
    """One row holding the sum of ``column`` as ``bigint``; 0 for an empty frame."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(alias))


def union_all(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Rows of all ``frames`` matched by column name (a plain UNION ALL, no shuffle)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), list(frames))
