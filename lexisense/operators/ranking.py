"""Ranking within groups that stays balanced when one group is huge.

A plain ``row_number().over(Window.partitionBy(g))`` sends each group to one
task, so a group holding a third of the rows becomes a third of the work in a
single task. The helpers here split such groups:

- ``top_k_per_group`` keeps only the best ``k`` rows per group in every map
  task before the shuffle (Spark's partial window group limit), or, for
  large ``k``, first per (group, salt) and then per group; either way a hot
  group sends a bounded number of rows to its final task.
- ``rank_within_groups`` numbers every row (no limit). It range-partitions on
  (group, order), so a hot group spans several contiguous partitions, numbers
  rows inside each (partition, group) piece, and adds the number of rows the
  group has in earlier partitions. Only a group's first piece in a partition
  can continue from earlier partitions, so the offset table has at most one
  row per partition and is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexisense.session import cut_lineage


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    split_col: str, salts: int = 32, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group (add a unique tie-breaker).
    For k up to Spark's window group-limit threshold the optimizer already
    keeps only the best k rows per group in every map task before the
    shuffle, so a plain ranking is used; beyond it the salted two-level form
    (``salted_top_k_per_group``) bounds what a hot group sends.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if 0 < k <= threshold:
        ranking = Window.partitionBy(*group_cols).orderBy(*order)
        return (df.withColumn(rank_col, F.row_number().over(ranking))
                .where(F.col(rank_col) <= k)
                .withColumn(rank_col, F.col(rank_col).cast("int")))
    return salted_top_k_per_group(df, group_cols, order, k, split_col, salts, rank_col)


def salted_top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                           split_col: str, salts: int = 32, rank_col: str = "rank") -> DataFrame:
    """Top k per group in two levels: first per (group, salt), then per group.

    ``split_col`` spreads a group over ``salts`` sub-groups (use a column with
    many distinct values per group); exact, since a row in a group's top k is
    in the top k of its own salt.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(split_col)), F.lit(salts)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def rank_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                       rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... by ``order`` (a total order).

    Costs one range shuffle and one balanced hash shuffle, whatever the skew.
    The numbered pieces are checkpointed once, so the offsets and the final
    rows come from the same materialised data instead of two evaluations of
    the input.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    spread = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())

    piece = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    whole_piece = Window.partitionBy("_pid", *group_cols)
    numbered = cut_lineage(spread.withColumn("_local", F.row_number().over(piece))
                           .withColumn("_n", F.count(F.lit(1)).over(whole_piece)))

    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (numbered.where(F.col("_local") == 1)
               .withColumn("_off", F.sum("_n").over(earlier))
               .where(F.col("_off") > 0)
               .select(F.col("_pid").alias("_opid"),
                       *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_off"))

    # Null-safe on the group keys: a null group is a group like any other.
    cond = F.col("_pid") == F.col("_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    ranked = numbered.join(F.broadcast(offsets), cond, "left")
    rank = (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("int")
    return (ranked.withColumn(rank_col, rank)
            .drop("_pid", "_local", "_n", "_off", "_opid", *[f"_o_{c}" for c in group_cols]))


def previous_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                           value_col: str, prev_col: str = "previous",
                           num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_col``: ``value_col`` of the previous row of the same group by
    ``order`` (a total order), null for a group's first row. A skew-safe ``lag``.

    Rows are range-partitioned on (group, order) so a hot group spans several
    contiguous partitions; ``lag`` runs inside each (partition, group) piece,
    and the first row of a piece takes the last value of the group's previous
    piece from a table with at most one row per partition (broadcast).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    spread = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    piece = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    whole_piece = piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = cut_lineage(
        spread.withColumn(prev_col, F.lag(value_col).over(piece))
        .withColumn("_first", F.row_number().over(piece) == 1)
        .withColumn("_last_value", F.last(value_col).over(whole_piece)))

    earlier = Window.partitionBy(*group_cols).orderBy("_pid")
    boundary = (staged.where(F.col("_first"))
                .withColumn("_carry", F.lag("_last_value").over(earlier))
                .withColumn("_has_prev", F.lag("_pid").over(earlier).isNotNull())
                .where(F.col("_has_prev"))
                .select(F.col("_pid").alias("_bpid"),
                        *[F.col(c).alias(f"_b_{c}") for c in group_cols], "_carry"))

    cond = (F.col("_pid") == F.col("_bpid")) & F.col("_first")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    joined = staged.join(F.broadcast(boundary), cond, "left")
    filled = F.when(F.col("_first") & F.col("_bpid").isNotNull(), F.col("_carry")) \
        .otherwise(F.col(prev_col))
    return (joined.withColumn(prev_col, filled)
            .drop("_pid", "_first", "_last_value", "_bpid", "_carry",
                  *[f"_b_{c}" for c in group_cols]))


# Running values: the window aggregate, and how it continues a value from earlier rows.
_RUNNING = {
    "sum": (F.sum, lambda before, own: F.coalesce(before + own, before, own)),
    "max": (F.max, F.greatest),
    "last": (lambda c: F.last(c, ignorenulls=True), lambda before, own: F.coalesce(own, before)),
}


def running_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                          kinds: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Replace each column of ``kinds`` by its running ``sum``, ``max`` or ``last`` known value
    over the rows of its group up to this one by ``order`` (a total order). Skew-safe.

    A hot group spans several contiguous partitions, as in :func:`rank_within_groups`; each
    piece continues from the combined values of the group's earlier pieces, a table with
    at most one row for each partition.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order).withColumn("_pid", F.spark_partition_id())
    piece = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    so_far = piece.rowsBetween(Window.unboundedPreceding, 0)
    staged = cut_lineage(spread.withColumn("_last", F.lead(F.lit(False), 1, True).over(piece)).withColumns(
        {c: _RUNNING[kind][0](c).over(so_far) for c, kind in kinds.items()}))

    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (staged.where("_last").withColumns({f"_b_{c}": _RUNNING[kind][0](c).over(earlier) for c, kind in kinds.items()})
               .withColumn("_earlier", F.lag("_pid").over(Window.partitionBy(*group_cols).orderBy("_pid"))).where("_earlier IS NOT NULL")
               .select(F.col("_pid").alias("_bpid"), *[F.col(c).alias(f"_g_{c}") for c in group_cols], *[f"_b_{c}" for c in kinds]))
    same = F.col("_pid") == F.col("_bpid")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = staged.join(F.broadcast(carried), same, "left").withColumns(
        {c: _RUNNING[kind][1](F.col(f"_b_{c}"), F.col(c)) for c, kind in kinds.items()})
    return joined.select(*df.columns)
