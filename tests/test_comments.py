"""Comments, threads, collection to quota, nested listings and reply chains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, rows_of
from lexisense.operators import comment_graph as graph
from lexisense.operators import comments as ops
from lexisense.operators.ranking import rank_within_groups, salted_top_k_per_group, top_k_per_group
from lexisense.plans import comments as pc
from lexisense.sources.tables import read_table

PLANS = [
    (pc.filter_comments, pc.FILTER_COMMENTS_SQL),
    (pc.search_threads, pc.SEARCH_THREADS_SQL),
    (pc.paginate_threads, pc.PAGINATE_THREADS_SQL),
    (pc.thread_comments, pc.THREAD_COMMENTS_SQL),
    (pc.collect_until_quota, pc.COLLECT_UNTIL_QUOTA_SQL),
    (pc.collect_until_quota_loop, pc.COLLECT_UNTIL_QUOTA_LOOP_SQL),
    (pc.job_progress, pc.JOB_PROGRESS_SQL),
    (pc.failed_job_report, pc.FAILED_JOB_REPORT_SQL),
    (pc.collect_job_messages, pc.COLLECT_JOB_MESSAGES_SQL),
    (pc.flatten_comment_tree, pc.FLATTEN_COMMENT_TREE_SQL),
    (pc.order_comments_top, pc.ORDER_COMMENTS_TOP_SQL),
    (pc.dedupe_comments, pc.DEDUPE_COMMENTS_SQL),
    (pc.thread_engagement, pc.THREAD_ENGAGEMENT_SQL),
    (pc.comment_tree_roots, pc.COMMENT_TREE_ROOTS_SQL),
    (pc.reply_subtree_sizes, pc.REPLY_SUBTREE_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", PLANS, ids=[p[0].__name__ for p in PLANS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_rank_within_groups_splits_a_hot_group(spark):
    # One group holds most rows; ranks must equal a plain window's.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"))
    df = df.unionByName(spark.createDataFrame([(None, 1, 10_000)], "g string, v long, k long"))
    from pyspark.sql import Window
    order = [F.col("v").desc(), F.col("k").asc()]
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = rank_within_groups(df, ["g"], order, num_partitions=16)
    assert rows_of(got.select("g", "v", "k", "rank")) == rows_of(expected.select("g", "v", "k", F.col("rank").cast("int")))


def test_top_k_per_group_is_exact(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 31 % 97).alias("n"),
                                  F.col("id").cast("string").alias("w"))
    from pyspark.sql import Window
    order = [F.col("n").desc(), F.col("w").asc()]
    expected = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
                .where("rank <= 5").withColumn("rank", F.col("rank").cast("int")))
    assert rows_of(top_k_per_group(df, ["g"], order, 5, "w", salts=7)) == rows_of(expected)
    assert rows_of(salted_top_k_per_group(df, ["g"], order, 5, "w", salts=7)) == rows_of(expected)


def test_reply_chains_with_orphans_and_a_cycle(spark):
    rows = [("a", "t3_T"), ("b", "t1_a"), ("c", "t1_b"), ("c", "t1_zz_later"),
            ("d", "t1_missing"), ("e", "t1_d"),
            ("x", "t1_y"), ("y", "t1_x")]
    comments = spark.createDataFrame(rows, "comment_id string, parent_id string")
    roots = {r.comment_id: (r.root_comment, r.root_thread, r.hops, r.orphan)
             for r in graph.comment_tree_roots(comments).collect()}
    assert roots["a"] == ("a", "T", 0, False)
    assert roots["c"] == ("a", "T", 2, False)
    assert roots["e"] == ("d", None, 1, True)
    assert roots["x"] == (None, None, None, True)
    sizes = {r.comment_id: (r.direct_replies, r.descendants, r.subtree_depth)
             for r in graph.reply_subtree_sizes(comments).collect()}
    assert sizes["a"] == (1, 2, 2)
    assert sizes["c"] == (0, 0, 0)
    assert sizes["d"] == (1, 1, 1)


def test_flatten_visits_replies_of_filtered_nodes(spark, sf001):
    trees = spark.read.parquet(f"{sf001}/comment_trees.parquet")
    nodes = ops.tree_nodes(trees)
    levels = {r.level for r in nodes.select("level").distinct().collect()}
    assert levels <= {0, 1, 2, 3}
    kept = ops.flatten_comment_tree(trees)
    assert kept.where("score <= 0 OR author IS NULL OR body IS NULL OR body = '[removed]'").isEmpty()


def test_previous_within_groups_matches_lag(spark):
    from pyspark.sql import Window
    from lexisense.operators.ranking import previous_within_groups
    # One hot group spread over many partitions, plus small and null groups.
    df = spark.range(4000).select(
        F.when(F.col("id") % 5 < 4, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        F.col("id").alias("k"), (F.col("id") * 7 % 3).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, 9000, 1), (None, 9001, 2)], "g string, k long, v long"))
    expected = df.withColumn("previous", F.lag("v").over(Window.partitionBy("g").orderBy("k")))
    got = previous_within_groups(df, ["g"], [F.col("k").asc()], "v", num_partitions=16)
    assert rows_of(got.select("g", "k", "v", "previous")) == rows_of(expected)


def test_chains_into_a_cycle_have_no_subtree_figures(spark):
    # Reply links made up for the test: x <-> y form a cycle, z replies to x,
    # and a separate tree r <- s <- t is well formed.
    rows = [("x", "t1_y"), ("y", "t1_x"), ("z", "t1_x"), ("r", "t3_T"), ("s", "t1_r"), ("t", "t1_s")]
    comments = spark.createDataFrame(rows, "comment_id string, parent_id string")
    sizes = {r.comment_id: (r.direct_replies, r.descendants, r.subtree_depth)
             for r in graph.reply_subtree_sizes(comments).collect()}
    assert sizes["x"] == (2, None, None) and sizes["z"] == (0, None, None)
    assert sizes["r"] == (1, 2, 2) and sizes["t"] == (0, 0, 0)
    roots = {r.comment_id: (r.root_comment, r.orphan) for r in graph.comment_tree_roots(comments).collect()}
    assert roots["z"] == (None, True) and roots["t"] == ("r", False)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_influence_equals_the_dense_solution(spark, request, tables):
    import numpy as np
    rows = read_table(spark, request.getfixturevalue(tables), "comments").select("comment_id", "author", "parent_id").collect()
    authors, parents = {}, {}
    for row in rows:
        parents[row.comment_id] = min(parents.get(row.comment_id, row.parent_id), row.parent_id)
        if row.author not in (None, "[deleted]"):
            authors[row.comment_id] = min(authors.get(row.comment_id, row.author), row.author)
    names = sorted(set(authors.values()))
    place = {name: i for i, name in enumerate(names)}
    replies = np.zeros((len(names), len(names)))
    for comment, author in authors.items():
        other = authors.get(parents[comment][3:]) if parents[comment].startswith("t1_") else None
        if other not in (None, author):
            replies[place[author], place[other]] += 1
    sent = replies.sum(axis=1, keepdims=True)
    walk = np.where(sent > 0, replies / np.maximum(sent, 1), 1 / len(names))
    value = np.linalg.solve(np.eye(len(names)) - 0.85 * walk.T, np.full(len(names), 0.15 / len(names)))
    found = {r.author: r for r in pc.author_influence(spark, request.getfixturevalue(tables)).collect()}
    assert sorted(found) == names and sum(r.influence for r in found.values()) == pytest.approx(1)
    for name, i in place.items():
        assert (found[name].replies, found[name].repliers) == (replies[:, i].sum(), (replies[:, i] > 0).sum())
        assert found[name].influence == pytest.approx(value[i], rel=1e-7)
