"""Influence of authors: who is replied to, where replies from influential authors weigh more.

Influence is the stationary distribution of a walk that goes from an author to one they
reply to, and at times to any author. Rounds of a join and an aggregate refine it until it
stands still; several rounds run as one Spark job, then the values are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexisense.operators.comment_graph import COMMENT_PREFIX
from lexisense.operators.comments import DELETED_MARK
from lexisense.session import cut_lineage

DAMPING = 0.85
# Rounds end when the values change by less than this in total.
TOLERANCE = 1e-10
ROUNDS_AT_ONCE = 4


def author_replies(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All authors (author), and who replies to whom how often (source, target, n).

    Copies of a comment count once. Deleted authors and replies to oneself don't count.
    """
    real = F.when(F.col("author") != DELETED_MARK, F.col("author"))
    own = cut_lineage(comments.groupBy("comment_id").agg(F.min(real).alias("author"), F.min("parent_id").alias("parent_id"))
                      .where("author IS NOT NULL"))
    # Replies of one author to one comment are counted first, so a popular comment has few rows.
    to_comments = own.where(F.startswith("parent_id", F.lit(COMMENT_PREFIX))).groupBy(
        F.substring("parent_id", len(COMMENT_PREFIX) + 1, 1 << 30).alias("parent"), F.col("author").alias("source")).agg(
        F.count("*").alias("n"))
    targets = own.select(F.col("comment_id").alias("parent"), F.col("author").alias("target"))
    replies = to_comments.join(targets, "parent").where("source != target").groupBy("source", "target").agg(F.sum("n").alias("n"))
    return own.select("author").distinct(), replies


def author_influence(comments: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Per author: replies, repliers (distinct authors they come from) and influence, which sums to 1."""
    authors, replies = author_replies(comments)
    replies = cut_lineage(replies)
    received = replies.groupBy(F.col("target").alias("author")).agg(F.sum("n").alias("replies"), F.count("*").alias("repliers"))
    sent = replies.groupBy(F.col("source").alias("author")).agg(F.sum("n").alias("sent"))
    authors = cut_lineage(authors.join(received, "author", "left").join(sent, "author", "left"))
    shares = cut_lineage(replies.join(sent.withColumnRenamed("author", "source"), "source").select(
        "source", "target", (F.col("n") / F.col("sent")).alias("share")))

    count = max(authors.count(), 1)
    values = authors.select("author", F.col("sent").isNull().alias("silent"), F.lit(1.0 / count).alias("influence"))
    while True:
        after = values
        for _ in range(ROUNDS_AT_ONCE):
            before = after
            passed = before.join(shares, F.col("author") == F.col("source")).groupBy("target").agg(
                F.sum(F.col("influence") * F.col("share")).alias("passed"))
            silent = before.agg(F.coalesce(F.sum(F.when(F.col("silent"), F.col("influence"))), F.lit(0.0)).alias("spread"))
            value = (1 - damping) / count + damping * (F.col("spread") / count + F.coalesce("passed", F.lit(0.0)))
            after = before.join(passed, F.col("author") == F.col("target"), "left").join(F.broadcast(silent)).select(
                "author", "silent", value.alias("influence"), F.abs(value - F.col("influence")).alias("change"))
        after = cut_lineage(after)
        change = after.agg(F.sum("change")).first()[0] or 0.0
        values = after.drop("change")
        if change < tolerance:
            break
    return authors.join(values, "author").select(
        "author", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("replies", "repliers")], "influence")
