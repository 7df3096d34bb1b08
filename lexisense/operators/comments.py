"""Comment tables: filtering, de-duplication, ranking, per-thread summaries and
flattening of nested listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexisense.operators.ranking import rank_within_groups

# Comment fields carried by nested listings, in listing order.
TREE_FIELDS = ("comment_id", "author", "body", "score", "ups", "downs", "gilded",
               "total_awards_received", "created_utc", "permalink", "subreddit_name_prefixed")

# Deepest level of a nested listing (0 is a top-level comment).
MAX_TREE_LEVEL = 3

REMOVED_BODY = "[removed]"
DELETED_MARK = "[deleted]"


def is_scoreable(score: Column, author: Column, body: Column) -> Column:
    """A comment worth scoring: positive score, known author, body present and not removed.

    A '[deleted]' body or author still counts as present; a null score fails.
    """
    return ((score > 0) & author.isNotNull() & body.isNotNull() & (body != REMOVED_BODY)) \
        .eqNullSafe(F.lit(True))


def filter_comments(comments: DataFrame) -> DataFrame:
    """Comments worth scoring, repeated rows included."""
    kept = comments.where(is_scoreable(F.col("score"), F.col("author"), F.col("body")))
    return kept.select("thread_id", "comment_id", "depth", "author", "body", "score")


def dedupe_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id: smallest thread and parent, copies, best score, a body."""
    return comments.groupBy("comment_id").agg(
        F.min("thread_id").alias("thread_id"),
        F.min("parent_id").alias("parent_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max("score").alias("score"),
        F.max("body").alias("body"))


def order_comments_top(comments: DataFrame) -> DataFrame:
    """Every thread's distinct comments ranked by best score (nulls last), then id.

    Ranked with the skew-safe numbering, so a megathread is spread over many
    tasks instead of one.
    """
    best = comments.groupBy("thread_id", "comment_id").agg(F.max("score").alias("score"))
    ranked = rank_within_groups(best, ["thread_id"],
                                [F.col("score").desc_nulls_last(), F.col("comment_id").asc()])
    return ranked.select("thread_id", "comment_id", "score", "rank")


def thread_engagement(comments: DataFrame) -> DataFrame:
    """Per thread: distinct comments, deepest level, distinct authors, removals and time span."""
    real_author = F.when((F.col("author").isNotNull()) & (F.col("author") != DELETED_MARK),
                         F.col("author"))
    removed = F.when(F.col("body").isin(REMOVED_BODY, DELETED_MARK), F.col("comment_id"))
    return comments.groupBy("thread_id").agg(
        F.countDistinct("comment_id").alias("comments"),
        F.max("depth").alias("max_depth"),
        F.countDistinct(real_author).alias("authors"),
        F.countDistinct(removed).alias("removed"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"))


def _node(c: Column, level: int) -> Column:
    return F.struct(F.lit(level).alias("level"), *[c[f].alias(f) for f in TREE_FIELDS])


def _at_level(level: int):
    """A one-argument lambda for ``transform`` (two arguments would mean element, index)."""
    return lambda c: _node(c, level)


def _replies(c: Column) -> Column:
    return F.coalesce(c["replies"], F.array())


def tree_nodes(trees: DataFrame, column: str = "comments") -> DataFrame:
    """Every node of the nested listings at levels 0..3, one row each, in one pass.

    Higher-order functions collect all levels of a row into one array that is
    exploded once, so the listing is scanned and exploded a single time.
    Replies of every node are visited, whatever the node itself holds.
    """
    top = F.coalesce(F.col(column), F.array())
    levels = [F.transform(top, _at_level(0))]
    frontier = top
    for level in range(1, MAX_TREE_LEVEL + 1):
        frontier = F.flatten(F.transform(frontier, _replies))
        levels.append(F.transform(frontier, _at_level(level)))
    nodes = trees.select("thread_id", F.explode(F.concat(*levels)).alias("n"))
    return nodes.select("thread_id", F.col("n.comment_id").alias("comment_id"),
                        F.col("n.level").alias("level"),
                        *[F.col(f"n.{f}").alias(f) for f in TREE_FIELDS if f != "comment_id"])


def flatten_comment_tree(trees: DataFrame) -> DataFrame:
    """One row per kept node of the nested listings, with its level."""
    nodes = tree_nodes(trees)
    return nodes.where(is_scoreable(F.col("score"), F.col("author"), F.col("body")))
