"""Exact positions within groups of any size, without sending a group to one task.

Rows are dealt into ordered cells. Counting the cells gives every cell's first
position; only the rows of one cell are then sorted together. The caller picks
cells fine enough that even a group with a third of all rows has small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_key(column: str) -> Column:
    """A column's value as a text that is never null, so that nulls form one group."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def cell_starts(cells: DataFrame, group: str, cell: str, start: str, count: str = "_n") -> DataFrame:
    """Add ``start``: the rows in earlier cells of the group, from one row for each cell."""
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn(start, F.coalesce(F.sum(count).over(earlier), F.lit(0)))


def number_rows(df: DataFrame, starts: DataFrame, group: str, cell: str, order: list[Column],
                position: str, start: str) -> DataFrame:
    """Join ``starts`` on (group, cell) and add ``position``, counted from 0 in each group."""
    within = Window.partitionBy(group, cell).orderBy(*order)
    return df.join(starts, [group, cell]).withColumn(
        position, F.col(start) + F.row_number().over(within) - 1).drop(start)
