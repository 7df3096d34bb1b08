"""The job registry: requests, statuses and stored verdicts.

Stored job ids are case-sensitive strings, but ids differing only in case
name one job, so every match between tables compares upper-cased ids.
Per-job histories (status updates, result rows) are ordered with the
skew-safe helpers of ``ranking``, so one job with a huge history does not
become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexisense.operators.ranking import previous_within_groups, running_within_groups

# Quota of a request that gives none (or 0).
DEFAULT_QUOTA = 5000

# Statuses of a job that has not yet called the scorer.
WAITING_STATUSES = ("CREATED", "FETCHING MESSAGES")


def guid_for(request_id: Column) -> Column:
    """A 36-character upper-case identifier that depends only on the id.

    The hex of a SHA-256 of the id, laid out 8-4-4-4-12 like a GUID, so
    reruns and retries agree and different ids get different guids.
    """
    h = F.sha2(request_id.cast("string"), 256)
    parts = [F.substring(h, start, length) for start, length in
             ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.upper(F.concat_ws("-", *parts))


def request_problem(subreddit: Column, topic: Column) -> Column:
    """Why a request is rejected, or null. Blank or padded values are accepted."""
    return (F.when(subreddit.isNull(), F.lit("missing_subreddit"))
            .when(subreddit == "", F.lit("empty_subreddit"))
            .when(topic.isNull(), F.lit("missing_topic"))
            .when(topic == "", F.lit("empty_topic")))


def register_jobs(requests: DataFrame) -> DataFrame:
    """One CREATED job per distinct accepted request id.

    Resent requests (same ``request_id``) are copies, so one of them stands
    for all.
    """
    accepted = requests.where(request_problem(F.col("subreddit"), F.col("topic")).isNull())
    distinct = accepted.dropDuplicates(["request_id"])
    quota = F.when(F.col("min_messages").isNull() | (F.col("min_messages") == 0),
                   F.lit(DEFAULT_QUOTA)).otherwise(F.col("min_messages"))
    return distinct.select(
        F.col("request_id").alias("id"),
        guid_for(F.col("request_id")).alias("guid"),
        F.col("received_at").alias("created_datetime"),
        F.lit(None).cast("timestamp").alias("ended_datetime"),
        F.lit("CREATED").alias("job_status"),
        "subreddit", "topic",
        quota.cast("int").alias("min_messages"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that create no job, with the reason (one row per request id)."""
    problem = request_problem(F.col("subreddit"), F.col("topic"))
    return (requests.withColumn("reason", problem).where(F.col("reason").isNotNull())
            .dropDuplicates(["request_id"]))


def latest_status(status_log: DataFrame) -> DataFrame:
    """Per upper-cased guid, the status with the largest seq: key, latest_status, last_seq.

    ``max`` over a (seq, status) struct is an ordinary partial aggregate, so a
    job with a huge log is combined map-side. Late rows and file order do not
    matter; redelivered rows share a seq and are equal.
    """
    return (status_log.groupBy(F.upper("guid").alias("key"))
            .agg(F.max(F.struct("seq", "job_status")).alias("_m"))
            .select("key", F.col("_m.job_status").alias("latest_status"),
                    F.col("_m.seq").alias("last_seq")))


def current_job_status(jobs: DataFrame, status_log: DataFrame) -> DataFrame:
    """Each job with the status of its latest update, or its stored status."""
    latest = latest_status(status_log)
    joined = jobs.join(latest, F.upper(jobs["guid"]) == latest["key"], "left")
    return joined.select(
        "id", "guid",
        F.coalesce(F.col("latest_status"), F.col("job_status")).alias("job_status"),
        "last_seq")


def list_jobs(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Every job with each of its stored verdicts; null when it has none."""
    keyed = results.select(F.upper("jobid").alias("_key"), F.col("results").alias("result"))
    joined = jobs.join(keyed, F.upper(jobs["guid"]) == keyed["_key"], "left")
    return joined.select("id", "guid", "created_datetime", "ended_datetime", "job_status",
                         "subreddit", "topic", "result")


def job_details(results: DataFrame, job_guid: Column) -> DataFrame:
    """Every stored result row of one job, compared ignoring case."""
    return (results.where(F.upper(F.col("jobid")) == F.upper(job_guid))
            .select("jobid", "results", "scored_at"))


def upsert_job_results(results: DataFrame) -> DataFrame:
    """One current verdict per job: the row with the latest scored_at wins.

    Ties on the time go to the larger result. One partial aggregate.
    """
    latest = F.max(F.struct("scored_at", "results")).alias("_m")
    return (results.groupBy(F.upper("jobid").alias("jobid"))
            .agg(latest, F.count(F.lit(1)).alias("runs"))
            .select("jobid", F.col("_m.results").alias("results"),
                    F.col("_m.scored_at").alias("scored_at"), "runs"))


def results_history(results: DataFrame) -> DataFrame:
    """Per job: runs, verdict flips between consecutive runs, first and last verdict.

    The previous run's verdict comes from the skew-safe ``lag``, so a job
    with a very long history is spread over several tasks. Rows equal in
    (scored_at, results) are interchangeable, so a row number breaks ties.
    """
    keyed = results.select(F.upper("jobid").alias("jobid"), "results", "scored_at",
                           F.monotonically_increasing_id().alias("_tie"))
    ordered = previous_within_groups(
        keyed, ["jobid"], [F.col("scored_at").asc(), F.col("results").asc(), F.col("_tie").asc()],
        "results", "_prev")
    flagged = ordered.withColumn("_flip", (F.col("_prev") != F.col("results")).cast("int"))
    return flagged.groupBy("jobid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("_flip"), F.lit(0)).cast("bigint").alias("flips"),
        F.min(F.struct("scored_at", "results"))["results"].alias("first_result"),
        F.max(F.struct("scored_at", "results"))["results"].alias("last_result"))


def status_transitions(status_log: DataFrame) -> DataFrame:
    """Each job's status history by seq, with the previous status and real changes."""
    distinct = (status_log.select(F.upper("guid").alias("guid"), "seq", "job_status", "logged_at")
                .dropDuplicates(["guid", "seq"]))
    ordered = previous_within_groups(distinct, ["guid"], [F.col("seq").asc()], "job_status",
                                     "previous_status")
    return (ordered.select("guid", "seq", "job_status", "logged_at", "previous_status")
            .withColumn("changed", F.col("previous_status").isNull()
                        | (F.col("previous_status") != F.col("job_status"))))


def stale_jobs(jobs: DataFrame, status_log: DataFrame, results: DataFrame,
               as_of: Column, hours: float = 24.0) -> DataFrame:
    """Jobs still waiting or fetching more than ``hours`` before ``as_of``, unscored."""
    current = current_job_status(jobs, status_log).select("id", F.col("job_status").alias("current"))
    scored = results.select(F.upper("jobid").alias("_key")).distinct()
    age_hours = ((F.unix_micros(as_of) - F.unix_micros(F.col("created_datetime"))).cast("double")
                 / F.lit(3_600_000_000.0))
    candidates = (jobs.join(current, "id")
                  .where(F.col("current").isin(*WAITING_STATUSES))
                  .withColumn("age_hours", age_hours)
                  .where(F.col("age_hours") > F.lit(float(hours))))
    unscored = candidates.join(scored, F.upper(candidates["guid"]) == scored["_key"], "left_anti")
    return unscored.select("id", "guid", F.col("current").alias("job_status"), "age_hours")


def job_timeline(status_log: DataFrame, results: DataFrame) -> DataFrame:
    """Per job and time of an update or verdict, the status and verdict valid from then on.

    The valid status is that of the largest seq logged so far, so a late update with a
    smaller one changes nothing. Of several verdicts stored at one time the largest counts.
    """
    updates = status_log.select(F.upper("guid").alias("jobid"), F.col("logged_at").alias("at"),
                                F.struct("seq", "job_status").alias("update"), F.lit(None).cast("int").alias("result"))
    verdicts = results.select(F.upper("jobid").alias("jobid"), F.col("scored_at").alias("at"),
                              F.lit(None).cast(updates.schema["update"].dataType).alias("update"), F.col("results").alias("result"))
    times = updates.unionByName(verdicts).groupBy("jobid", "at").agg(
        F.max("update").alias("update"), F.max("result").alias("result"))
    valid = running_within_groups(times, ["jobid"], [F.col("at").asc()], {"update": "max", "result": "last"})
    return valid.select("jobid", "at", F.col("update.job_status").alias("job_status"), "result")
