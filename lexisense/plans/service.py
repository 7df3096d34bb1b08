"""The whole service as Spark jobs: requests -> jobs -> messages -> verdicts.

``run_jobs`` computes the job list in one plan. ``run_jobs_to_tables`` also
stores every intermediate table under an output folder, so that a rerun (or
a restart after a stop) converges on the same tables: new jobs are appended
once per id, a job's messages and verdict replace its earlier ones, and
status updates are keyed by (guid, seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators import jobs as job_ops
from lexisense.operators import scoring
from lexisense.operators import threads as th
from lexisense.plans.comments import (JOB_COLLECTION_SQL, COLLECT_JOB_MESSAGES_SQL)
from lexisense.plans.jobs import REGISTER_JOBS_SQL
from lexisense.plans.lexicon import training_lexicon
from lexisense.plans.scoring import PREDICT_SENTIMENT_SQL
from lexisense.session import cut_lineage
from lexisense.sources.stored import StoredTable, append_new_keys, replace_rows_by_key
from lexisense.sources.tables import read_table

FAILED = "FAILED"
CALLED = "CALLED SPARK"
FETCHING = "FETCHING MESSAGES"


def collect_for_jobs(jobs: DataFrame, threads: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Search, page and collect for ``jobs``; returns (per-job totals, the threads whose
    kept comments are a job's messages).

    The per-page counts are small next to the comments and are used twice,
    so they are materialised once, like the chosen threads.
    """
    listed = th.list_threads(jobs, threads, comments)
    collected = cut_lineage(th.take_pages(jobs, th.paged_threads(listed)))
    return th.job_collection(jobs, collected), cut_lineage(th.collected_threads(jobs, collected, listed))


def job_list(jobs: DataFrame, per_job: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per job with its final status, stored message count, score and result."""
    status = F.when(F.col("quota_met"), F.lit(CALLED)).otherwise(F.lit(FAILED))
    count = F.when(F.col("quota_met"), F.col("messages")).otherwise(F.lit(0)).cast("bigint")
    base = jobs.select("id", "guid", "subreddit", "topic").join(
        per_job.withColumnRenamed("job_id", "id"), "id")
    scored = base.join(verdicts, F.upper(base["guid"]) == verdicts["jobid"], "left")
    return scored.select("id", "subreddit", "topic", "min_messages", status.alias("job_status"),
                         count.alias("message_count"), "score", F.col("results").alias("result"))


def run_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: register requests, collect messages, score them, list the jobs."""
    jobs = cut_lineage(job_ops.register_jobs(read_table(spark, data_dir, "job_requests")))
    comments = read_table(spark, data_dir, "comments")
    per_job, chosen = collect_for_jobs(jobs, read_table(spark, data_dir, "threads"), comments)
    verdicts = scoring.predict_shared_sentiment(chosen, th.kept_comments(comments), training_lexicon(spark, data_dir), "thread_id")
    return job_list(jobs, per_job, verdicts)


# The same composition in DuckDB: the registered jobs and the collected messages
# stand in for the tables of those names.
RUN_JOBS_SQL = f"""
WITH jobs AS ({REGISTER_JOBS_SQL}),
coll AS ({JOB_COLLECTION_SQL}),
messages AS ({COLLECT_JOB_MESSAGES_SQL}),
v AS ({PREDICT_SENTIMENT_SQL})
SELECT j.id, j.subreddit, j.topic, j.min_messages,
       CASE WHEN c.quota_met THEN 'CALLED SPARK' ELSE 'FAILED' END AS job_status,
       CAST(CASE WHEN c.quota_met THEN c.messages ELSE 0 END AS BIGINT) AS message_count,
       v.score, v.results AS result
FROM jobs j JOIN coll c ON c.job_id = j.id LEFT JOIN v ON v.jobid = upper(j.guid)"""


def run_jobs_to_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the service and store its tables under ``out_dir``; returns the job list.

    Tables: ``jobs`` (registry, appended once per id), ``rejected_requests``,
    ``messages`` (replaced per job), ``job_results``
    (replaced per job), ``job_status_log`` (one row per guid and seq) and
    ``lexicon`` (replaced as a whole). Every step is idempotent, so a rerun
    after a stop resumes without duplicating anything.
    """
    out = out_dir.rstrip("/")
    requests = read_table(spark, data_dir, "job_requests")
    jobs = cut_lineage(job_ops.register_jobs(requests))
    append_new_keys(jobs, f"{out}/jobs", ["id"])
    rejected = job_ops.rejected_requests(requests)
    append_new_keys(rejected, f"{out}/rejected_requests", ["request_id"])

    lexicon = StoredTable(spark, f"{out}/lexicon").replace(training_lexicon(spark, data_dir))

    comments = read_table(spark, data_dir, "comments")
    per_job, chosen = collect_for_jobs(jobs, read_table(spark, data_dir, "threads"), comments)
    per_job = cut_lineage(per_job)
    stored = cut_lineage(th.collected_messages(chosen, comments))
    StoredTable(spark, f"{out}/messages").add(stored, replaced=jobs.select(F.col("guid").alias("job_guid")))

    verdicts = scoring.predict_sentiment(stored, lexicon)
    results = verdicts.select("jobid", "results", F.current_timestamp().alias("scored_at"))
    replace_rows_by_key(results, f"{out}/job_results", F.upper(F.col("jobid")), replaced=jobs.select(F.upper("guid")))

    _log_statuses(jobs, per_job, f"{out}/job_status_log")
    return job_list(jobs, per_job, verdicts)


def _log_statuses(jobs: DataFrame, per_job: DataFrame, path: str) -> None:
    """Log each job's outcome: FETCHING MESSAGES and the final status at first, later
    only a final status that differs from the last one logged."""
    final = F.when(F.col("quota_met"), F.lit(CALLED)).otherwise(F.lit(FAILED))
    keyed = jobs.select("id", "guid").join(per_job.withColumnRenamed("job_id", "id"), "id").select(
        "guid", final.alias("final"))
    table = StoredTable(jobs.sparkSession, path)
    schema = "guid string, seq bigint, job_status string, logged_at timestamp"
    logged = table.read() if table.exists() else jobs.sparkSession.createDataFrame([], schema)
    last = logged.groupBy("guid").agg(F.max("seq").alias("last"), F.max_by("job_status", "seq").alias("status"))
    due = keyed.join(last, "guid", "left").where(~F.col("final").eqNullSafe(F.col("status")))
    statuses = F.when(F.col("last").isNull(), F.array(F.lit(FETCHING), F.col("final"))).otherwise(F.array("final"))
    updates = due.select("guid", "last", F.posexplode(statuses).alias("nth", "job_status")).select(
        "guid", (F.coalesce("last", F.lit(0)) + F.col("nth") + 1).cast("bigint").alias("seq"), "job_status",
        F.current_timestamp().alias("logged_at"))
    table.add(updates)
