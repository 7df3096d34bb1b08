"""Reply links between comments: top-level ancestors, depths and subtree sizes.

A comment's parent is the smallest ``parent_id`` among its copies: 't3_X'
means thread X (the comment is top-level), 't1_Y' means comment Y. Chains are
followed with pointer jumping: every round, each comment replaces its pointer
by its pointer's pointer, so a chain of length d is resolved in about log2(d)
rounds of joins instead of d. Rounds are checkpointed to the shared folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexisense.session import cut_lineage

THREAD_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"


def comment_nodes(comments: DataFrame) -> DataFrame:
    """One node per comment id: id, parent comment (if a reply), parent thread (if top-level).

    ``parent_present`` tells whether a parent comment exists in the table.
    """
    parents = comments.groupBy("comment_id").agg(F.min("parent_id").alias("parent_id"))
    p = F.col("parent_id")
    typed = parents.select(
        F.col("comment_id").alias("id"),
        F.when(p.startswith(COMMENT_PREFIX), F.substring(p, 4, 1 << 30)).alias("parent_comment"),
        F.when(p.startswith(THREAD_PREFIX), F.substring(p, 4, 1 << 30)).alias("parent_thread"))
    # Top-level comments have no parent comment to look up. Their own parent ids
    # stand in as join keys, which spreads them instead of meeting in one null key.
    looked_up = typed.withColumn("_key", F.coalesce("parent_comment",
                                                    F.concat(F.lit(THREAD_PREFIX), F.col("id"))))
    present = parents.select(F.col("comment_id").alias("_key"), F.lit(True).alias("_present"))
    return looked_up.join(present, "_key", "left").select(
        "id", "parent_comment", "parent_thread",
        (F.col("parent_comment").isNotNull() & F.col("_present").isNotNull()).alias("parent_present"))


def comment_tree_roots(comments: DataFrame) -> DataFrame:
    """Per comment: its top-level ancestor, that thread, hops to it, and orphan flag.

    A chain that reaches a missing comment ends at the last present one
    (``root_thread`` null, orphan). A chain that repeats an id never ends;
    its comments are orphans with null root and hops.
    """
    nodes = cut_lineage(comment_nodes(comments))
    succ = F.when(F.col("parent_present"), F.col("parent_comment"))
    state = nodes.select(
        "id",
        F.coalesce(succ, F.col("id")).alias("ptr"),
        F.when(succ.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        succ.isNull().alias("fin"))
    state = cut_lineage(state)

    rounds = 0
    limit = None
    while True:
        open_rows = state.where(~F.col("fin"))
        if open_rows.isEmpty():
            break
        if limit is None:
            limit = 2 + math.ceil(math.log2(max(2, state.count())))
        if rounds >= limit:
            break
        nxt = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("dist").alias("dist2"), F.col("fin").alias("fin2"))
        jumped = open_rows.join(nxt, "ptr").select(
            "id", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("dist2")).alias("dist"),
            F.col("fin2").alias("fin"))
        state = cut_lineage(state.where(F.col("fin")).unionByName(jumped))
        rounds += 1

    terminal = nodes.select(F.col("id").alias("ptr"), "parent_thread",
                            (~F.col("parent_thread").isNotNull()).alias("orphan_end"))
    done = state.join(terminal, "ptr", "left")
    resolved = F.col("fin")
    return done.select(
        F.col("id").alias("comment_id"),
        F.when(resolved, F.col("ptr")).alias("root_comment"),
        F.when(resolved, F.col("parent_thread")).alias("root_thread"),
        F.when(resolved, F.col("dist")).cast("int").alias("hops"),
        F.when(resolved, F.col("orphan_end")).otherwise(F.lit(True)).alias("orphan"))


def reply_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Per comment: direct replies, all descendants and the longest reply chain below.

    Doubling instead of level-by-level folding. Round k keeps, per comment c,
    ``D(c)`` = descendants within distance 2^k, ``H(c)`` = the longest chain
    below c within that distance, and ``A(v)`` = v's ancestor at distance
    exactly 2^k. Since the descendants of c at distance (2^k, 2^(k+1)] are
    those within 2^k of the comments whose ``A`` is c:

        D'(c) = D(c) + sum of D(v) over v with A(v) = c
        H'(c) = max(H(c), 2^k + max of H(v) over v with A(v) = c)
        A'(v) = A(A(v))

    so a chain of depth d takes about log2(d) rounds, each one aggregation and
    one join, checkpointed to the shared folder. Rounds stop when no comment
    has an ancestor that far up. Orphan chains count below the comments they
    do reach. Comments whose chain ends in a cycle never run out of ancestors;
    they get null descendants and depth.
    """
    nodes = cut_lineage(comment_nodes(comments))
    base = nodes.select("id", F.when(F.col("parent_present"), F.col("parent_comment")).alias("anc"))
    kids = (base.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("id"))
            .agg(F.count(F.lit(1)).alias("direct")))
    direct = F.coalesce(F.col("direct"), F.lit(0))
    state = cut_lineage(base.join(kids, "id", "left").select(
        "id", "anc", direct.alias("direct"), direct.alias("d"),
        F.when(direct > 0, F.lit(1)).otherwise(F.lit(0)).alias("h")))

    step, rounds, limit = 1, 0, None
    while not state.where(F.col("anc").isNotNull()).isEmpty():
        if limit is None:
            limit = 2 + math.ceil(math.log2(max(2, state.count())))
        if rounds >= limit:
            break
        open_rows = state.where(F.col("anc").isNotNull())
        passed_up = open_rows.groupBy(F.col("anc").alias("id")).agg(
            F.sum("d").alias("_d"), F.max("h").alias("_h"))
        ancestors = state.select(F.col("id").alias("anc"), F.col("anc").alias("_anc2"))
        jumped = open_rows.select("id", "anc").join(ancestors, "anc", "left").select("id", "_anc2")
        state = cut_lineage(
            state.join(passed_up, "id", "left").join(jumped, "id", "left").select(
                "id", F.col("_anc2").alias("anc"), "direct",
                (F.col("d") + F.coalesce(F.col("_d"), F.lit(0))).alias("d"),
                F.greatest(F.col("h"), F.when(F.col("_h").isNotNull(), F.lit(step) + F.col("_h"))
                           .otherwise(F.lit(0))).alias("h")))
        step *= 2
        rounds += 1

    on_cycle = F.col("anc").isNotNull()
    return state.select(
        F.col("id").alias("comment_id"),
        F.col("direct").cast("bigint").alias("direct_replies"),
        F.when(~on_cycle, F.col("d")).cast("bigint").alias("descendants"),
        F.when(~on_cycle, F.col("h")).cast("int").alias("subtree_depth"))
