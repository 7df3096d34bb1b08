"""Following the topics of jobs: comments are gathered as they arrive, until each job has enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexisense.functions.scalars import epoch_seconds, epoch_to_timestamp
from lexisense.functions.text import tokens_sql
from lexisense.operators import scoring
from lexisense.operators.comments import is_scoreable
from lexisense.operators.ranking import rank_within_groups, running_within_groups
from lexisense.operators.threads import SEARCH, fetchable, found_threads, with_search
from lexisense.plans.lexicon import TRAINING_LEXICON_SQL, training_lexicon
from lexisense.session import cut_lineage
from lexisense.sources.stored import StoredTable
from lexisense.sources.tables import read_table
from lexisense.streaming.io import run_until_caught_up
from lexisense.streaming.jobs import job_paths, table_source

# The fields of a stored message besides its job.
_MESSAGE_FIELDS = ["total_awards_received", "ups", "downs", "score", "gilded", "created", "body",
                   "permalink", "subreddit_name_prefixed"]


# Comments that a job reads together when it looks for its first ones.
_BLOCK = 1000


class FollowedTopics:
    """The stored messages of every job: its first ``min_messages`` comments by time, then id.

    Jobs with the same community and topic share one list of comments in order of time, and
    each takes what follows its own creation, so a batch costs as much as its comments and
    what the jobs take of them, not every comment for every job.

    A comment can only displace later ones, so a job's messages and the first comments of a
    micro-batch hold all that can count, and adding a batch again changes nothing. A job
    that has enough takes no more than what came before its last comment. Only jobs with
    such news are written, as rows that replace their earlier ones.
    """

    def __init__(self, path: str, jobs: DataFrame, threads: DataFrame, lexicon: DataFrame) -> None:
        self.spark = jobs.sparkSession
        self.table = StoredTable(self.spark, path)
        self.lexicon = lexicon
        self.jobs = with_search(jobs).select(
            F.col("id").alias("job_id"), F.col("guid").alias("job_guid"), "min_messages", *SEARCH,
            epoch_seconds(F.col("created_datetime")).alias("since"))
        # Jobs without a quota take nothing.
        self.followed = cut_lineage(found_threads(jobs.where("min_messages > 0"), threads).drop("times"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        news = self._first_of_batch(batch)
        if not self.table.exists():
            # The rows of a job lie together, so that its words are counted in one place.
            self.table.add(news.drop("min_messages").hint("rebalance", F.col("job_id")).sortWithinPartitions("job_id"))
            return
        known = self.table.read()
        place = F.struct("created_utc", "comment_id")
        full = known.groupBy("job_id").agg(F.count("*").alias("taken"), F.max(place).alias("last"))
        open_to = F.col("last").isNull() | (F.col("taken") < F.col("min_messages")) | (place < F.col("last"))
        news = cut_lineage(news.join(full, "job_id", "left").where(open_to).drop("taken", "last"))
        known = known.join(news.select("job_id").distinct(), "job_id", "left_semi")
        news = news.unionByName(known.join(self.jobs.select("job_id", "min_messages"), "job_id"))
        taken = cut_lineage(self._first(news))
        if not taken.isEmpty():
            self.table.add(taken, replaced=taken.select("job_id"))

    def _first_of_batch(self, batch: DataFrame) -> DataFrame:
        """Each job's first comments of the batch up to its quota, one row per comment id."""
        kept = fetchable(batch).where(is_scoreable(F.col("score"), F.col("author"), F.col("body")))
        kept = kept.where("created_utc IS NOT NULL").withColumn("created", epoch_to_timestamp(F.col("created_utc")))
        found = kept.join(self.followed, "thread_id").select(*SEARCH, "comment_id", "created_utc", *_MESSAGE_FIELDS)
        # A copy with a later time counts only for jobs that were created between the two.
        rest = [c for c in _MESSAGE_FIELDS if c != "body"]
        copies = Window.partitionBy(*SEARCH, "comment_id").orderBy("created_utc", "body", *rest)
        found = found.withColumn("earlier", F.lag("created_utc").over(copies)).where("earlier IS NULL OR earlier < created_utc")

        # Number each list without its later copies. A job stands behind the comments of its own second.
        jobs = self.jobs.where("min_messages > 0").withColumn("created_utc", F.col("since"))
        rows = found.withColumn("place", F.col("earlier").isNull().cast("bigint")).unionByName(
            jobs.withColumn("place", F.lit(0).cast("bigint")), allowMissingColumns=True)
        order = [F.col("created_utc").asc(), F.col("job_id").isNotNull().asc(), F.col("comment_id").asc()]
        rows = running_within_groups(rows, SEARCH, order, {"place": "sum"})
        comments = rows.where("job_id IS NULL").select(
            *found.columns, "place", F.floor(F.col("place") / _BLOCK).alias("block"))
        ends = comments.groupBy(*SEARCH).agg(F.max("place").alias("end"))
        last = F.least(F.col("place") + F.col("min_messages"), F.col("end"))
        jobs = cut_lineage(rows.where("job_id IS NOT NULL").join(ends, SEARCH).select(
            *jobs.drop("created_utc").columns, F.col("place").alias("start"),
            F.explode(F.sequence(F.floor(F.col("place") / _BLOCK), F.floor(last / _BLOCK))).alias("block")))

        def fitting(comments: DataFrame, jobs: DataFrame) -> DataFrame:
            return comments.join(jobs, [*SEARCH, "block"]).where(
                (F.col("created_utc") > F.col("since")) & (F.col("earlier").isNull() | (F.col("earlier") <= F.col("since")))
                & (F.col("place") - F.col("start") <= F.col("min_messages")))

        at = F.struct("created_utc", "comment_id")
        again = fitting(comments.where("earlier IS NOT NULL"), jobs).groupBy("job_id").agg(F.collect_list(at).alias("again"))
        before = F.when(F.col("again").isNotNull(), F.size(F.filter("again", lambda other: other <= at))).otherwise(0)
        return fitting(comments, jobs.join(again, "job_id", "left")).where(
            F.col("place") - F.col("start") + before <= F.col("min_messages")).select(
            "job_id", "job_guid", "min_messages", "comment_id", "created_utc", *_MESSAGE_FIELDS)

    @staticmethod
    def _first(comments: DataFrame) -> DataFrame:
        """Each job's first comments up to its quota, one row per comment id: the earliest."""
        rest = [c for c in _MESSAGE_FIELDS if c != "body"]
        single = comments.groupBy("job_id", "job_guid", "min_messages", "comment_id").agg(
            F.min(F.struct("created_utc", "body", *rest)).alias("row")).select(
            "job_id", "job_guid", "min_messages", "comment_id", "row.*")
        ranked = rank_within_groups(single, ["job_id"], [F.col("created_utc").asc(), F.col("comment_id").asc()])
        return ranked.where(F.col("rank") <= F.col("min_messages")).select(
            "job_id", "job_guid", "comment_id", "created_utc", *_MESSAGE_FIELDS)

    def current(self) -> DataFrame:
        """Every job's number of messages, whether that fills its quota, and its verdict."""
        base = self.jobs.select("job_id", "min_messages")
        if not self.table.exists():
            return base.select("job_id", F.lit(0).cast("bigint").alias("comments"), (F.col("min_messages") <= 0).alias("filled"),
                               F.lit(None).cast("double").alias("last_utc"), F.lit(None).cast("bigint").alias("score"),
                               F.lit(None).cast("int").alias("result"))
        messages = self.table.read()
        taken = messages.groupBy("job_id").agg(F.count("*").alias("comments"), F.max("created_utc").alias("last_utc"))
        scores = scoring.score_groups(scoring.word_counts(messages, ["job_id"], "body"), self.lexicon, ["job_id"])
        number = F.coalesce("comments", F.lit(0))
        return base.join(taken, "job_id", "left").join(scores, "job_id", "left").select(
            "job_id", number.alias("comments"), (number >= F.col("min_messages")).alias("filled"), "last_utc",
            "score", scoring.verdict(F.col("score")).alias("result"))


def stream_follow_topics(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow every job's topic from its creation on: gather comments until its quota is full.

    The gathered comments are a stored table in ``out_dir``, shaped as messages.
    """
    path, checkpoint = job_paths(spark, "stream_follow_topics", out_dir)
    topics = FollowedTopics(path, read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "threads"),
                            cut_lineage(training_lexicon(spark, data_dir)))
    run_until_caught_up(table_source(spark, data_dir, "comments", source_dir, max_files_per_trigger), topics, checkpoint)
    return topics.current()


STREAM_FOLLOW_TOPICS_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}),
m AS (SELECT DISTINCT j.id AS job_id, thread_id, min_messages, epoch_us(created_datetime) / 1000000.0 AS since
      FROM jobs j JOIN threads t ON lower(t.subreddit) = lower(j.subreddit) AND contains(lower(title), lower(topic))),
f AS (SELECT job_id, min_messages, comment_id, created_utc, body,
             row_number() OVER (PARTITION BY job_id, comment_id ORDER BY created_utc, body) AS copy
      FROM comments JOIN m USING (thread_id)
      WHERE created_utc > since AND depth BETWEEN 0 AND 3
        AND score > 0 AND author IS NOT NULL AND body IS NOT NULL AND body <> '[removed]'),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY created_utc, comment_id) AS place FROM f WHERE copy = 1),
k AS (SELECT * FROM r WHERE place <= min_messages),
n AS (SELECT job_id, count(*) AS comments, max(created_utc) AS last_utc FROM k GROUP BY job_id),
s AS (SELECT job_id, CAST(sum("posCount" - "negCount") AS BIGINT) AS score
      FROM (SELECT job_id, unnest({tokens_sql("body")}) AS word FROM k) JOIN lex USING (word) GROUP BY job_id)
SELECT id AS job_id, coalesce(comments, 0) AS comments, coalesce(comments, 0) >= min_messages AS filled, last_utc, score,
       CAST(CASE WHEN score >= 0 THEN 1 WHEN score < 0 THEN 0 END AS INTEGER) AS result
FROM jobs LEFT JOIN n ON n.job_id = id LEFT JOIN s ON s.job_id = id"""
