"""Job registry jobs: registration, listings, statuses and stored verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators import jobs as ops
from lexisense.sources.tables import read_table


def register_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted requests and create one job row per accepted request."""
    return ops.register_jobs(read_table(spark, data_dir, "job_requests"))


# The guid is checked by its own test; here it is reproduced in DuckDB's terms.
REGISTER_JOBS_SQL = """
SELECT request_id AS id,
       upper(concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32])) AS guid,
       received_at AS created_datetime, CAST(NULL AS TIMESTAMP) AS ended_datetime,
       'CREATED' AS job_status, subreddit, topic,
       CAST(CASE WHEN min_messages IS NULL OR min_messages = 0 THEN 5000 ELSE min_messages END AS INTEGER)
         AS min_messages
FROM (SELECT DISTINCT *, sha256(CAST(request_id AS VARCHAR)) AS h FROM job_requests
      WHERE subreddit IS NOT NULL AND subreddit <> '' AND topic IS NOT NULL AND topic <> '')"""


def list_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job with its stored verdict, null until scored."""
    return ops.list_jobs(read_table(spark, data_dir, "jobs"),
                         read_table(spark, data_dir, "job_results"))


LIST_JOBS_SQL = """
SELECT j.id, j.guid, j.created_datetime, j.ended_datetime, j.job_status, j.subreddit, j.topic,
       r.results AS result
FROM jobs j LEFT JOIN job_results r ON upper(r.jobid) = upper(j.guid)"""


def job_details(spark: SparkSession, data_dir: str, job_guid: str | None = None) -> DataFrame:
    """Every stored result row of one job (by default the job with the smallest id).

    The id is a value in an expression, never text spliced into a statement;
    the default comes from a scalar subquery over the registry.
    """
    results = read_table(spark, data_dir, "job_results")
    if job_guid is None:
        jobs = read_table(spark, data_dir, "jobs")
        target = jobs.select(F.min_by("guid", "id")).scalar()
    else:
        target = F.lit(job_guid)
    return ops.job_details(results, target)


JOB_DETAILS_SQL = """
SELECT jobid, results, scored_at FROM job_results
WHERE upper(jobid) = (SELECT upper(guid) FROM jobs ORDER BY id LIMIT 1)"""


def current_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job with the status of its latest update (largest seq)."""
    return ops.current_job_status(read_table(spark, data_dir, "jobs"),
                                  read_table(spark, data_dir, "job_status_log"))


_LATEST_STATUS_SQL = """
SELECT upper(guid) AS key, arg_max(job_status, seq) AS latest_status, max(seq) AS last_seq
FROM job_status_log GROUP BY upper(guid)"""

CURRENT_JOB_STATUS_SQL = f"""
SELECT j.id, j.guid, coalesce(l.latest_status, j.job_status) AS job_status, l.last_seq
FROM jobs j LEFT JOIN ({_LATEST_STATUS_SQL}) l ON upper(j.guid) = l.key"""


def upsert_job_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current verdict per job from the appended result rows."""
    return ops.upsert_job_results(read_table(spark, data_dir, "job_results"))


UPSERT_JOB_RESULTS_SQL = """
SELECT upper(jobid) AS jobid, arg_max(results, (scored_at, results)) AS results,
       max(scored_at) AS scored_at, count(*) AS runs
FROM job_results GROUP BY upper(jobid)"""


def results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with their runs, verdict flips, first and last verdict."""
    return ops.results_history(read_table(spark, data_dir, "job_results"))


RESULTS_HISTORY_SQL = """
SELECT jobid, count(*) AS runs,
       CAST(coalesce(sum(CASE WHEN prev IS NOT NULL AND prev <> results THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS flips,
       arg_min(results, (scored_at, results)) AS first_result,
       arg_max(results, (scored_at, results)) AS last_result
FROM (SELECT upper(jobid) AS jobid, results, scored_at,
             lag(results) OVER (PARTITION BY upper(jobid) ORDER BY scored_at, results) AS prev
      FROM job_results)
GROUP BY jobid"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's status history, with the previous status and whether it changed."""
    return ops.status_transitions(read_table(spark, data_dir, "job_status_log"))


STATUS_TRANSITIONS_SQL = """
SELECT guid, seq, job_status, logged_at, previous_status,
       previous_status IS NULL OR previous_status <> job_status AS changed
FROM (SELECT *, lag(job_status) OVER (PARTITION BY guid ORDER BY seq) AS previous_status
      FROM (SELECT DISTINCT upper(guid) AS guid, seq, job_status, logged_at FROM job_status_log))"""


def stale_jobs(spark: SparkSession, data_dir: str, as_of=None, hours: float = 24.0) -> DataFrame:
    """Jobs still waiting or fetching long after creation, with no verdict stored.

    ``as_of`` defaults to the newest ``created_datetime`` in the registry.
    """
    jobs = read_table(spark, data_dir, "jobs")
    when = F.lit(as_of) if as_of is not None else jobs.select(F.max("created_datetime")).scalar()
    return ops.stale_jobs(jobs, read_table(spark, data_dir, "job_status_log"),
                          read_table(spark, data_dir, "job_results"), when, hours)


STALE_JOBS_SQL = f"""
WITH cur AS (
  SELECT j.*, coalesce(l.latest_status, j.job_status) AS current
  FROM jobs j LEFT JOIN ({_LATEST_STATUS_SQL}) l ON upper(j.guid) = l.key),
ref AS (SELECT max(created_datetime) AS t FROM jobs)
SELECT id, guid, current AS job_status,
       (epoch_us(ref.t) - epoch_us(created_datetime)) / 3600000000.0 AS age_hours
FROM cur, ref
WHERE current IN ('CREATED', 'FETCHING MESSAGES')
  AND (epoch_us(ref.t) - epoch_us(created_datetime)) / 3600000000.0 > 24
  AND upper(guid) NOT IN (SELECT upper(jobid) FROM job_results)"""


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted requests that create no job, once per request id, with the reason."""
    return ops.rejected_requests(read_table(spark, data_dir, "job_requests")).select(
        "request_id", "received_at", "subreddit", "topic", "min_messages", "reason")


REJECTED_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at, subreddit, topic, min_messages,
       CASE WHEN subreddit IS NULL THEN 'missing_subreddit' WHEN subreddit = '' THEN 'empty_subreddit'
            WHEN topic IS NULL THEN 'missing_topic' ELSE 'empty_topic' END AS reason
FROM job_requests
WHERE subreddit IS NULL OR subreddit = '' OR topic IS NULL OR topic = ''"""


def job_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the job list showed over time: each job's status and verdict after every update."""
    return ops.job_timeline(read_table(spark, data_dir, "job_status_log"), read_table(spark, data_dir, "job_results"))


JOB_TIMELINE_SQL = """
WITH times AS (SELECT upper(guid) AS jobid, logged_at AS at FROM job_status_log
               UNION SELECT upper(jobid), scored_at FROM job_results)
SELECT t.jobid, t.at,
       (SELECT arg_max(l.job_status, l.seq) FROM job_status_log l WHERE upper(l.guid) = t.jobid AND l.logged_at <= t.at) AS job_status,
       (SELECT arg_max(r.results, (r.scored_at, r.results)) FROM job_results r
        WHERE upper(r.jobid) = t.jobid AND r.scored_at <= t.at) AS result
FROM times t"""
