"""Small table operators: lookups, whole-row distinct and batch unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_by_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; the value is a literal, never SQL text.

    On Parquet and JDBC sources the equality is pushed into the scan.
    """
    return df.where(F.col(column) == F.lit(value))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (duplicates collapse map-side before the shuffle)."""
    return df.distinct()


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), batches)
