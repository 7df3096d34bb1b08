"""Comment and thread jobs: filtering, search, paging, collection to quota,
per-thread summaries, nested listings and reply chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators import comment_graph as graph
from lexisense.operators import comments as ops
from lexisense.operators import influence
from lexisense.operators import threads as th
from lexisense.operators.influence import DAMPING
from lexisense.session import cut_lineage
from lexisense.sources.tables import read_table

_SCOREABLE_SQL = ("score > 0 AND author IS NOT NULL AND body IS NOT NULL "
                  "AND body <> '[removed]'")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def filter_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments worth scoring: positive score, known author, body not removed."""
    return ops.filter_comments(_t(spark, data_dir, "comments"))


FILTER_COMMENTS_SQL = f"""
SELECT thread_id, comment_id, depth, author, body, score FROM comments WHERE {_SCOREABLE_SQL}"""


def search_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the threads of its community whose title mentions its topic in the past year."""
    return th.search_threads(_t(spark, data_dir, "jobs"), _t(spark, data_dir, "threads"))


SEARCH_THREADS_SQL = """
SELECT DISTINCT j.id AS job_id, t.thread_id
FROM jobs j JOIN threads t ON lower(t.subreddit) = lower(j.subreddit)
WHERE contains(lower(t.title), lower(j.topic))
  AND t.created_utc >= epoch_us(j.created_datetime) / 1000000.0 - 31536000
  AND t.created_utc <= epoch_us(j.created_datetime) / 1000000.0"""


def _pages(spark: SparkSession, data_dir: str, page_size: int = th.PAGE_SIZE) -> DataFrame:
    return th.paginate(search_threads(spark, data_dir), page_size)


def paginate_threads(spark: SparkSession, data_dir: str, page_size: int = th.PAGE_SIZE) -> DataFrame:
    """Each job's matched threads numbered in thread-id order and cut into pages."""
    return _pages(spark, data_dir, page_size)


PAGINATE_THREADS_SQL = f"""
SELECT job_id, thread_id, CAST(rank AS INTEGER) AS rank, CAST((rank - 1) // 100 AS INTEGER) AS page
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY thread_id) AS rank
      FROM ({SEARCH_THREADS_SQL}))"""


def thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the comments of its matched threads down to depth 3."""
    return th.thread_comments(search_threads(spark, data_dir), _t(spark, data_dir, "comments"))


THREAD_COMMENTS_SQL = f"""
SELECT s.job_id, c.thread_id, c.comment_id, c.depth
FROM ({SEARCH_THREADS_SQL}) s JOIN comments c USING (thread_id)
WHERE c.depth BETWEEN 0 AND 3"""


def _collected_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, th.ListedThreads, DataFrame]:
    """Jobs, their listed threads and the per-page collection; the small per-page table
    is materialised once because several steps read it."""
    jobs = _t(spark, data_dir, "jobs")
    listed = th.list_threads(jobs, _t(spark, data_dir, "threads"), _t(spark, data_dir, "comments"))
    return jobs, listed, cut_lineage(th.take_pages(jobs, th.paged_threads(listed)))


def collect_until_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and page: kept comments, whether the page is taken, whether the quota is met."""
    _, _, collected = _collected_pages(spark, data_dir)
    return collected.select("job_id", "page", "threads", "kept", "kept_before", "selected",
                            "quota_met")


COLLECT_UNTIL_QUOTA_SQL = f"""
WITH p AS ({PAGINATE_THREADS_SQL}),
k AS (SELECT thread_id, count(*) AS kept FROM comments
      WHERE depth BETWEEN 0 AND 3 AND {_SCOREABLE_SQL} GROUP BY thread_id),
pp AS (SELECT p.job_id, p.page, count(*) AS threads, CAST(coalesce(sum(k.kept), 0) AS BIGINT) AS kept
       FROM p LEFT JOIN k USING (thread_id) GROUP BY p.job_id, p.page),
q AS (SELECT pp.*, j.min_messages,
             CAST(coalesce(sum(kept) OVER (PARTITION BY pp.job_id ORDER BY page
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS kept_before
      FROM pp JOIN jobs j ON j.id = pp.job_id)
SELECT job_id, page, threads, kept, kept_before, kept_before < min_messages AS selected,
       sum(CASE WHEN kept_before < min_messages THEN kept ELSE 0 END) OVER (PARTITION BY job_id)
         >= min_messages AS quota_met
FROM q"""

# Per job of the registry: its collection totals (no pages: zeros).
JOB_COLLECTION_SQL = f"""
SELECT j.id AS job_id, j.subreddit, j.topic, j.min_messages,
       count(c.page) AS pages,
       CAST(coalesce(sum(c.threads), 0) AS BIGINT) AS matched_threads,
       CAST(coalesce(sum(c.kept), 0) AS BIGINT) AS all_kept,
       count(c.page) FILTER (WHERE c.selected) AS rounds,
       CAST(coalesce(sum(c.threads) FILTER (WHERE c.selected), 0) AS BIGINT) AS threads,
       CAST(coalesce(sum(c.kept) FILTER (WHERE c.selected), 0) AS BIGINT) AS messages,
       coalesce(bool_or(c.quota_met), j.min_messages <= 0) AS quota_met
FROM jobs j LEFT JOIN ({COLLECT_UNTIL_QUOTA_SQL}) c ON c.job_id = j.id
GROUP BY j.id, j.subreddit, j.topic, j.min_messages"""


def collect_until_quota_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection run round by round: each round takes every unfinished job's next page."""
    jobs, _, collected = _collected_pages(spark, data_dir)
    return th.collect_in_rounds(jobs, collected)


COLLECT_UNTIL_QUOTA_LOOP_SQL = f"""
SELECT job_id, CAST(rounds AS INTEGER) AS rounds, messages, quota_met FROM ({JOB_COLLECTION_SQL})"""


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: threads and kept messages its collection reached, as 'n / target'."""
    jobs, _, collected = _collected_pages(spark, data_dir)
    per_job = th.job_collection(jobs, collected)
    return per_job.select(
        "job_id", "threads", "messages", F.col("min_messages").alias("target"),
        F.concat_ws(" / ", F.col("messages").cast("string"),
                    F.col("min_messages").cast("string")).alias("progress"))


JOB_PROGRESS_SQL = f"""
SELECT job_id, threads, messages, min_messages AS target,
       CAST(messages AS VARCHAR) || ' / ' || CAST(min_messages AS VARCHAR) AS progress
FROM ({JOB_COLLECTION_SQL})"""


def failed_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that miss their quota, and why: no matching thread, or too few kept comments."""
    jobs, _, collected = _collected_pages(spark, data_dir)
    per_job = th.job_collection(jobs, collected).where(~F.col("quota_met"))
    report = jobs.select("id", "subreddit", "topic").join(
        per_job.withColumnRenamed("job_id", "id"), "id")
    return report.select(
        "id", "subreddit", "topic", "min_messages",
        F.col("matched_threads").alias("threads"), F.col("all_kept").alias("kept"),
        F.when(F.col("matched_threads") == 0, F.lit("no_threads")).otherwise(F.lit("short"))
        .alias("reason"))


FAILED_JOB_REPORT_SQL = f"""
SELECT job_id AS id, subreddit, topic, min_messages, matched_threads AS threads, all_kept AS kept,
       CASE WHEN pages = 0 THEN 'no_threads' ELSE 'short' END AS reason
FROM ({JOB_COLLECTION_SQL}) WHERE NOT quota_met"""


def collect_job_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For jobs that met their quota, the kept comments of their selected pages as messages."""
    jobs, listed, collected = _collected_pages(spark, data_dir)
    chosen = cut_lineage(th.collected_threads(jobs, collected, listed))
    return th.collected_messages(chosen, _t(spark, data_dir, "comments"))


COLLECT_JOB_MESSAGES_SQL = f"""
WITH c AS ({COLLECT_UNTIL_QUOTA_SQL}), p AS ({PAGINATE_THREADS_SQL})
SELECT j.guid AS job_guid, m.total_awards_received, m.ups, m.downs, m.score, m.gilded,
       make_timestamp(CAST(trunc(m.created_utc * 1000) AS BIGINT) * 1000) AS created,
       m.body, m.permalink, m.subreddit_name_prefixed
FROM c JOIN p ON p.job_id = c.job_id AND p.page = c.page
JOIN jobs j ON j.id = c.job_id
JOIN comments m ON m.thread_id = p.thread_id
WHERE c.selected AND c.quota_met AND m.depth BETWEEN 0 AND 3
  AND m.score > 0 AND m.author IS NOT NULL AND m.body IS NOT NULL AND m.body <> '[removed]'"""


def flatten_comment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept comment at any of the four levels of the nested listings."""
    return ops.flatten_comment_tree(_t(spark, data_dir, "comment_trees"))


_TREE_COLS = ("c.comment_id, c.author, c.body, c.score, c.ups, c.downs, c.gilded, "
              "c.total_awards_received, c.created_utc, c.permalink, c.subreddit_name_prefixed")

FLATTEN_COMMENT_TREE_SQL = f"""
WITH l0 AS (SELECT thread_id, unnest(comments) AS c FROM comment_trees),
l1 AS (SELECT thread_id, unnest(c.replies) AS c FROM l0),
l2 AS (SELECT thread_id, unnest(c.replies) AS c FROM l1),
l3 AS (SELECT thread_id, unnest(c.replies) AS c FROM l2),
n AS (SELECT thread_id, 0 AS level, {_TREE_COLS} FROM l0
      UNION ALL SELECT thread_id, 1, {_TREE_COLS} FROM l1
      UNION ALL SELECT thread_id, 2, {_TREE_COLS} FROM l2
      UNION ALL SELECT thread_id, 3, {_TREE_COLS} FROM l3)
SELECT thread_id, comment_id, level, author, body, score, ups, downs, gilded, total_awards_received,
       created_utc, permalink, subreddit_name_prefixed
FROM n WHERE {_SCOREABLE_SQL}"""


def order_comments_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every thread's comments ranked top first by score."""
    return ops.order_comments_top(_t(spark, data_dir, "comments"))


ORDER_COMMENTS_TOP_SQL = """
SELECT thread_id, comment_id, score,
       CAST(row_number() OVER (PARTITION BY thread_id ORDER BY score DESC NULLS LAST, comment_id)
            AS INTEGER) AS rank
FROM (SELECT thread_id, comment_id, max(score) AS score FROM comments GROUP BY thread_id, comment_id)"""


def dedupe_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-fetched comments collapsed to one row per comment id."""
    return ops.dedupe_comments(_t(spark, data_dir, "comments"))


DEDUPE_COMMENTS_SQL = """
SELECT comment_id, min(thread_id) AS thread_id, min(parent_id) AS parent_id, count(*) AS copies,
       max(score) AS score, max(body) AS body
FROM comments GROUP BY comment_id"""


def thread_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread: comments, deepest level, authors, removals and time span."""
    return ops.thread_engagement(_t(spark, data_dir, "comments"))


THREAD_ENGAGEMENT_SQL = """
SELECT thread_id, count(DISTINCT comment_id) AS comments, max(depth) AS max_depth,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS authors,
       count(DISTINCT comment_id) FILTER (WHERE body IN ('[removed]', '[deleted]')) AS removed,
       min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM comments GROUP BY thread_id"""


def comment_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment's top-level ancestor, thread and hops, flagging broken chains."""
    return graph.comment_tree_roots(_t(spark, data_dir, "comments"))


# Walks every comment's chain upward; each row is (start, a present ancestor, hops).
_WALK_SQL = """
WITH RECURSIVE n AS (SELECT comment_id AS id, min(parent_id) AS parent_id FROM comments GROUP BY comment_id),
walk(start, cur, hops, parent_id) AS (
  SELECT id, id, 0, parent_id FROM n
  UNION ALL
  SELECT w.start, n.id, w.hops + 1, n.parent_id
  FROM walk w JOIN n ON w.parent_id = 't1_' || n.id)"""

COMMENT_TREE_ROOTS_SQL = f"""
{_WALK_SQL}
SELECT start AS comment_id, arg_max(cur, hops) AS root_comment,
       CASE WHEN arg_max(parent_id, hops) LIKE 't3\\_%' ESCAPE '\\'
            THEN substr(arg_max(parent_id, hops), 4) END AS root_thread,
       CAST(max(hops) AS INTEGER) AS hops,
       NOT coalesce(arg_max(parent_id, hops) LIKE 't3\\_%' ESCAPE '\\', false) AS orphan
FROM walk GROUP BY start"""


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every comment, its direct replies, all replies beneath it and the deepest chain."""
    return graph.reply_subtree_sizes(_t(spark, data_dir, "comments"))


REPLY_SUBTREE_SIZES_SQL = f"""
{_WALK_SQL}
SELECT cur AS comment_id, count(*) FILTER (WHERE hops = 1) AS direct_replies,
       count(*) FILTER (WHERE hops > 0) AS descendants, CAST(max(hops) AS INTEGER) AS subtree_depth
FROM walk GROUP BY cur"""


def author_influence(spark: SparkSession, data_dir: str, damping: float = DAMPING) -> DataFrame:
    """Authors with the replies they receive and their influence, to which influential repliers add more."""
    return influence.author_influence(_t(spark, data_dir, "comments"), damping)
