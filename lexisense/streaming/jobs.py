"""Incremental versions of the service's jobs on Structured Streaming.

Each ``stream_*`` job reads the Parquet files of a folder until it has caught up
and returns the current result table. Keyed results are stored as one partial
aggregate per micro-batch (``PartialResults``) and merged by key on reading, so a
row counts however late it arrives and no watermark drops data. Each ``*_results``
function describes such a stored result; its ``compact`` keeps reading cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexisense.operators import jobs as job_ops
from lexisense.operators import lexicon as lex
from lexisense.operators import scoring
from lexisense.operators.comments import DELETED_MARK, is_scoreable
from lexisense.operators.scoring import verdict
from lexisense.plans import jobs as _job_plans
from lexisense.plans import lexicon as _lexicon_plans
from lexisense.plans import reviews as _review_plans
from lexisense.plans import scoring as _scoring_plans
from lexisense.plans import trends as _trend_plans
from lexisense.plans.lexicon import training_lexicon
from lexisense.functions.text import tokens_sql
from lexisense.session import cut_lineage, scratch_path
from lexisense.sources import reviews as review_src
from lexisense.sources.sinks import is_directory
from lexisense.sources.stored import StoredTable
from lexisense.sources.tables import read_table, table_path
from lexisense.streaming.io import (BatchLog, PartialResults, all_batches, run_until_caught_up,
                                    table_stream)


def job_paths(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, name)
    return f"{base}/result", f"{base}/checkpoint"


def table_source(spark: SparkSession, data_dir: str, name: str, source_dir: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    """Stream ``source_dir`` if given, else table ``name`` of ``data_dir``: its folder
    of part files, or its single file picked out of the shared folder."""
    if source_dir:
        return table_stream(spark, source_dir, name, max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return table_stream(spark, path, name, max_files_per_trigger)
    return table_stream(spark, data_dir, name, max_files_per_trigger, file_pattern=f"{name}.parquet")


def _fixed_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon as a fixed table, materialised once instead of once per batch."""
    return cut_lineage(training_lexicon(spark, data_dir))


# Messages: per-job scores -------------------------------------------------------

def score_results(path: str, lexicon: DataFrame) -> PartialResults:
    """Per job, the lexicon score of its messages."""
    return PartialResults(
        path, "jobid string, score bigint", ["jobid"], [F.sum("score").alias("score")],
        lambda batch: scoring.score_groups(scoring.job_word_counts(batch), lexicon, ["jobid"]))


def stream_score_messages(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                          out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every job's lexicon score current while messages stream in."""
    path, checkpoint = job_paths(spark, "stream_score_messages", out_dir)
    results = score_results(path, _fixed_lexicon(spark, data_dir))
    run_until_caught_up(table_source(spark, data_dir, "messages", source_dir, max_files_per_trigger),
                        results, checkpoint)
    return results.current(spark).select("jobid", "score", verdict(F.col("score")).alias("results"))


# Status updates: current status per job ------------------------------------------

def status_results(path: str) -> PartialResults:
    """Per upper-cased guid, the status with the largest seq."""
    return PartialResults(
        path, "key string, latest_status string, last_seq bigint", ["key"],
        [F.max(F.struct("last_seq", "latest_status"))["latest_status"].alias("latest_status"),
         F.max("last_seq").alias("last_seq")],
        job_ops.latest_status)


def stream_job_status(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                      out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain each job's current status from a stream of status updates.

    A late update with a smaller seq never wins, whatever the arrival order.
    """
    path, checkpoint = job_paths(spark, "stream_job_status", out_dir)
    results = status_results(path)
    run_until_caught_up(table_source(spark, data_dir, "job_status_log", source_dir, max_files_per_trigger),
                        results, checkpoint)
    latest = results.current(spark)
    jobs = read_table(spark, data_dir, "jobs")
    joined = jobs.join(latest, F.upper(jobs["guid"]) == latest["key"], "left")
    return joined.select("id", "guid",
                         F.coalesce("latest_status", "job_status").alias("job_status"), "last_seq")


# Comments: clean, de-duplicated scoreable comments ----------------------------------

def _summarise_comments(comments: DataFrame) -> DataFrame:
    kept = comments.where(is_scoreable(F.col("score"), F.col("author"), F.col("body")))
    return kept.groupBy("comment_id").agg(
        F.min("thread_id").alias("thread_id"),
        F.min("created_utc").alias("created_utc"),
        F.max("score").alias("score"),
        F.count(F.lit(1)).alias("copies"))


def comment_results(path: str) -> PartialResults:
    """Per comment id, a summary of its copies that are worth scoring."""
    return PartialResults(
        path, "comment_id string, thread_id string, created_utc double, score int, copies bigint",
        ["comment_id"],
        [F.min("thread_id").alias("thread_id"), F.min("created_utc").alias("created_utc"),
         F.max("score").alias("score"), F.sum("copies").alias("copies")],
        _summarise_comments)


def stream_ingest_comments(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                           out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest a comment stream into one row per scoreable comment id."""
    path, checkpoint = job_paths(spark, "stream_ingest_comments", out_dir)
    results = comment_results(path)
    run_until_caught_up(table_source(spark, data_dir, "comments", source_dir, max_files_per_trigger),
                        results, checkpoint)
    return results.current(spark)


# Messages: hourly community sentiment ------------------------------------------------

_HOUR_KEYS = ["subreddit_name_prefixed", "window_start"]


def hourly_results(path: str, lexicon: DataFrame) -> PartialResults:
    """Per community and UTC hour, its messages and their summed score."""

    def summarise(batch: DataFrame) -> DataFrame:
        messages = batch.where(F.col("created").isNotNull()).select(
            "subreddit_name_prefixed", F.window("created", "1 hour")["start"].alias("window_start"), "body")
        hours = messages.groupBy(*_HOUR_KEYS).agg(F.count(F.lit(1)).alias("messages"))
        return scoring.attach_group_scores(hours, messages, lexicon, "body", _HOUR_KEYS)

    return PartialResults(
        path, "subreddit_name_prefixed string, window_start timestamp, messages bigint, score bigint",
        _HOUR_KEYS, [F.sum("messages").alias("messages"), F.sum("score").alias("score")], summarise)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                            out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each community's messages in hourly event-time windows as they stream in."""
    path, checkpoint = job_paths(spark, "stream_hourly_sentiment", out_dir)
    results = hourly_results(path, _fixed_lexicon(spark, data_dir))
    run_until_caught_up(table_source(spark, data_dir, "messages", source_dir, max_files_per_trigger),
                        results, checkpoint)
    return results.current(spark).withColumn("verdict", verdict(F.col("score")))


# Review lines: exactly-once load with quarantine -------------------------------------

class _ReviewBatches:
    """Writes a micro-batch's loaded rows and rejects to their own batch folders."""

    def __init__(self, base: str):
        self.loaded = BatchLog(f"{base}/reviews")
        self.rejected = BatchLog(f"{base}/rejects")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.loaded(review_src.loaded_rows(batch).select(
            "line_no", "overall", "review_text", "review_source"), batch_id)
        self.rejected(review_src.rejected_rows(batch), batch_id)
        batch.unpersist()


def stream_load_reviews(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                        out_dir: str | None = None, max_files_per_trigger: int | None = None,
                        review_source: str | None = None) -> DataFrame:
    """Load review lines arriving as a stream into the clean review table, once each."""
    result, checkpoint = job_paths(spark, "stream_load_reviews", out_dir)
    lines = table_source(spark, data_dir, "review_lines", source_dir, max_files_per_trigger)
    run_until_caught_up(review_src.tag_loadable(lines, review_source), _ReviewBatches(result),
                        checkpoint, output_mode="append")
    schema = StructType().add("line_no", "long").add("overall", "double") \
        .add("review_text", "string").add("review_source", "string")
    return all_batches(spark, f"{result}/reviews", schema)


# Requests: jobs, once per request id --------------------------------------------------

class _RequestBatches:
    def __init__(self, base: str):
        self.jobs = BatchLog(f"{base}/jobs")
        self.rejected = BatchLog(f"{base}/rejects")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.jobs(job_ops.register_jobs(batch.where(F.col("reason").isNull())), batch_id)
        self.rejected(batch.where(F.col("reason").isNotNull()), batch_id)
        batch.unpersist()


def first_requests(requests: DataFrame) -> DataFrame:
    """Each request id once across all batches (later resends are dropped), with its
    rejection reason if any."""
    reason = job_ops.request_problem(F.col("subreddit"), F.col("topic"))
    return requests.withColumn("reason", reason).dropDuplicates(["request_id"])


def stream_register_jobs(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                         out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn a stream of submitted requests into job rows, ignoring client resends."""
    result, checkpoint = job_paths(spark, "stream_register_jobs", out_dir)
    requests = first_requests(table_source(spark, data_dir, "job_requests", source_dir,
                                      max_files_per_trigger))
    run_until_caught_up(requests, _RequestBatches(result), checkpoint, output_mode="append")
    schema = job_ops.register_jobs(read_table(spark, data_dir, "job_requests")).schema
    return all_batches(spark, f"{result}/jobs", schema)


# Labelled texts: a growing lexicon ---------------------------------------------------

def lexicon_results(path: str) -> PartialResults:
    """Per word, its occurrences in positive and in negative texts."""
    return PartialResults(
        path, "word string, posCount bigint, negCount bigint", ["word"],
        [F.sum("posCount").alias("posCount"), F.sum("negCount").alias("negCount")], lex.train_lexicon)


def stream_train_lexicon(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                         out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Grow the lexicon continuously as labelled texts arrive."""
    path, checkpoint = job_paths(spark, "stream_train_lexicon", out_dir)
    results = lexicon_results(path)
    run_until_caught_up(table_source(spark, data_dir, "training_texts", source_dir, max_files_per_trigger),
                        results, checkpoint)
    return results.current(spark)


# Job list: status updates and messages in one stored table ----------------------------

class JobList:
    """The stored job list, merged with one micro-batch of status updates and messages at a time.

    Each batch makes a new version of the list under its own number from the last one with a
    lower number, so a batch delivered again has the same outcome, and readers find a
    complete list at any time.
    """

    def __init__(self, path: str, jobs: DataFrame, lexicon: DataFrame) -> None:
        self.table = StoredTable(jobs.sparkSession, path)
        self.lexicon = lexicon
        self.empty = jobs.select(
            "id", "guid", "subreddit", "topic", "job_status", F.lit(0).cast("bigint").alias("messages"),
            F.lit(None).cast("bigint").alias("score"), F.lit(None).cast("bigint").alias("last_seq"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        news = batch.groupBy("key").agg(
            F.max(F.struct("seq", "job_status")).alias("update"), F.count_if("is_message").alias("new_messages"))
        words = scoring.word_counts(batch.where("is_message"), ["key"], "body")
        scores = scoring.score_groups(words, self.lexicon, ["key"]).withColumnsRenamed({"key": "scored", "score": "new_score"})
        known = self.table.read(before=batch_id) if self.table.exists(before=batch_id) else self.empty
        later = F.col("update.seq") > F.coalesce("last_seq", F.lit(-1 << 63))
        both = F.coalesce(F.col("score") + F.col("new_score"), "score", "new_score")
        merged = known.join(news, F.upper("guid") == F.col("key"), "left").join(
            scores, F.upper("guid") == F.col("scored"), "left")
        self.table.replace(merged.select(
            "id", "guid", "subreddit", "topic", F.when(later, F.col("update.job_status")).otherwise(F.col("job_status")).alias("job_status"),
            (F.col("messages") + F.coalesce("new_messages", F.lit(0))).alias("messages"), both.alias("score"),
            F.greatest("last_seq", "update.seq").alias("last_seq")), number=batch_id)
        batch.unpersist()

    def current(self) -> DataFrame:
        """Every job's status, message count and verdict over all that has arrived."""
        known = self.table.read() if self.table.exists() else self.empty
        return known.select("id", "guid", "subreddit", "topic", "job_status", "messages", "score",
                            verdict(F.col("score")).alias("result"))


def job_news(updates: DataFrame, messages: DataFrame) -> DataFrame:
    """Status updates and messages as one stream of rows: the job's key, and either a
    status with its seq or a text."""
    changes = updates.select(F.upper("guid").alias("key"), "seq", "job_status",
                             F.lit(None).cast("string").alias("body"), F.lit(False).alias("is_message"))
    texts = messages.select(scoring.job_key(F.col("job_guid")).alias("key"),
                            F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("job_status"),
                            "body", F.lit(True).alias("is_message"))
    return changes.unionByName(texts)


def stream_job_list(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                    out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one stored job list current while status updates and messages stream in.

    Both are read from ``source_dir`` if given: from its folders job_status_log.parquet and
    messages.parquet. Updates and messages of unknown jobs change nothing.
    """
    path, checkpoint = job_paths(spark, "stream_job_list", out_dir)
    jobs = read_table(spark, data_dir, "jobs")
    news = job_news(*[table_source(spark, source_dir or data_dir, name, None, max_files_per_trigger)
                      for name in ("job_status_log", "messages")])
    results = JobList(path, jobs, _fixed_lexicon(spark, data_dir))
    run_until_caught_up(news, results, checkpoint)
    return results.current()


# Comments: bursts of discussion ---------------------------------------------------------

class CommentSessions:
    """Bursts of discussion in every thread: comments with no more than ``gap`` seconds between them.

    Time is cut into slots as long as the gap. Comments of one slot always belong together, so
    a batch is stored as one row for each thread, slot and author, and a hot thread stays
    small. Reading joins the slots to sessions: a late comment can join two of them.
    """

    def __init__(self, path: str, lexicon: DataFrame, gap: float) -> None:
        self.gap = gap
        self.lexicon = scoring.balanced_lexicon(lexicon)
        sums = [F.sum(c).alias(c) for c in ("comments", "positive", "negative")]
        self.parts = PartialResults(
            path, "thread_id string, slot bigint, author string, first_utc double, last_utc double, "
                  "comments bigint, positive bigint, negative bigint", ["thread_id", "slot", "author"],
            [F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"), *sums], self._summarise)

    def _summarise(self, batch: DataFrame) -> DataFrame:
        kept = is_scoreable(F.col("score"), F.col("author"), F.col("body"))
        rows = batch.where("created_utc IS NOT NULL").select(
            "thread_id", F.floor(F.col("created_utc") / self.gap).alias("slot"),
            F.when(F.col("author") != DELETED_MARK, F.col("author")).alias("author"), "created_utc",
            F.when(kept, F.col("body")).alias("body"))
        scored = scoring.score_rows(rows, self.lexicon, "body", ["thread_id", "slot", "author", "created_utc"],
                                    {"balance": F.col("balance")})
        return scored.groupBy("thread_id", "slot", "author").agg(
            F.min("created_utc").alias("first_utc"), F.max("created_utc").alias("last_utc"), F.count("*").alias("comments"),
            F.count_if(F.col("balance") >= 0).alias("positive"), F.count_if(F.col("balance") < 0).alias("negative"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.parts(batch, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The sessions over all comments that have arrived."""
        parts = cut_lineage(self.parts.current(spark))
        slots = parts.groupBy("thread_id", "slot").agg(F.min("first_utc").alias("first"), F.max("last_utc").alias("last"))
        in_order = Window.partitionBy("thread_id").orderBy("slot")
        opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > self.gap, F.lit(True))
        slots = slots.withColumn("opens", opens.cast("int")).select(
            F.col("thread_id").alias("thread"), F.col("slot").alias("at"), F.sum("opens").over(in_order).alias("session"))
        same = F.col("thread_id").eqNullSafe(F.col("thread")) & (F.col("slot") == F.col("at"))
        return parts.join(slots, same).groupBy("thread_id", "session").agg(
            F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"), F.sum("comments").alias("comments"),
            F.count_distinct("author").alias("authors"), F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative")).drop("session")


def comment_sessions(spark: SparkSession, data_dir: str, source_dir: str | None = None, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, gap_minutes: float = 15) -> DataFrame:
    """Find the bursts of discussion in every thread while comments stream in."""
    path, checkpoint = job_paths(spark, "comment_sessions", out_dir)
    sessions = CommentSessions(path, _fixed_lexicon(spark, data_dir), gap_minutes * 60.0)
    run_until_caught_up(table_source(spark, data_dir, "comments", source_dir, max_files_per_trigger), sessions, checkpoint)
    return sessions.current(spark)


# Reference SQL of the final tables: once the whole input has arrived, each
# stream's result equals its batch counterpart.
STREAM_SCORE_MESSAGES_SQL = _scoring_plans.PREDICT_SENTIMENT_SQL
STREAM_JOB_STATUS_SQL = _job_plans.CURRENT_JOB_STATUS_SQL
STREAM_LOAD_REVIEWS_SQL = _review_plans.LOAD_REVIEWS_SQL
STREAM_REGISTER_JOBS_SQL = _job_plans.REGISTER_JOBS_SQL
STREAM_TRAIN_LEXICON_SQL = _lexicon_plans.TRAIN_LEXICON_SQL

STREAM_INGEST_COMMENTS_SQL = """
SELECT comment_id, min(thread_id) AS thread_id, min(created_utc) AS created_utc, max(score) AS score,
       count(*) AS copies
FROM comments
WHERE score > 0 AND author IS NOT NULL AND body IS NOT NULL AND body <> '[removed]'
GROUP BY comment_id"""

STREAM_HOURLY_SENTIMENT_SQL = f"""
SELECT subreddit_name_prefixed, date_trunc('hour', created) AS window_start, count(*) AS messages,
       CAST(sum(msg_score) AS BIGINT) AS score,
       CAST(CASE WHEN sum(msg_score) >= 0 THEN 1 WHEN sum(msg_score) < 0 THEN 0 END AS INTEGER) AS verdict
FROM ({_scoring_plans.MESSAGE_SCORES_SQL})
GROUP BY subreddit_name_prefixed, date_trunc('hour', created)"""


STREAM_JOB_LIST_SQL = f"""
WITH status AS ({_job_plans.CURRENT_JOB_STATUS_SQL}), verdicts AS ({_scoring_plans.PREDICT_SENTIMENT_SQL}),
m AS (SELECT upper(job_guid) AS jobid, count(*) AS messages FROM messages GROUP BY upper(job_guid))
SELECT j.id, j.guid, j.subreddit, j.topic, status.job_status, coalesce(m.messages, 0) AS messages,
       verdicts.score, verdicts.results AS result
FROM jobs j JOIN status ON status.id = j.id LEFT JOIN m ON m.jobid = upper(j.guid)
LEFT JOIN verdicts ON verdicts.jobid = upper(j.guid)"""

COMMENT_SESSIONS_SQL = f"""
WITH lex AS ({_trend_plans.BALANCED_LEXICON_SQL}),
c AS (SELECT row_number() OVER () AS r, * FROM comments),
s AS (SELECT r, sum(balance) AS balance
      FROM (SELECT r, unnest({tokens_sql("body")}) AS word FROM c
            WHERE score > 0 AND author IS NOT NULL AND body IS NOT NULL AND body <> '[removed]') JOIN lex USING (word) GROUP BY r),
o AS (SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY thread_id ORDER BY created_utc, r) > 900 AS opens FROM c),
n AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY thread_id ORDER BY created_utc, r) AS session FROM o)
SELECT thread_id, min(created_utc) AS first_utc, max(created_utc) AS last_utc, count(*) AS comments,
       count(DISTINCT author) FILTER (author <> '[deleted]') AS authors,
       count(*) FILTER (balance >= 0) AS positive, count(*) FILTER (balance < 0) AS negative
FROM n LEFT JOIN s USING (r) GROUP BY thread_id, session"""
