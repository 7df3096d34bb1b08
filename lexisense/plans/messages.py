"""Stored-message jobs: duplicates, de-duplication and per-job profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators.scoring import job_key
from lexisense.sources.tables import read_table


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "messages")
    return messages.withColumn("jobid", job_key(F.col("job_guid")))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job, permalink) pairs stored more than once, with copies and distinct bodies."""
    grouped = _keyed(spark, data_dir).groupBy("jobid", "permalink").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("body").alias("distinct_bodies"))
    return grouped.where(F.col("copies") >= 2)


DUPLICATE_MESSAGES_SQL = """
SELECT upper(job_guid) AS jobid, permalink, count(*) AS copies, count(DISTINCT body) AS distinct_bodies
FROM messages GROUP BY upper(job_guid), permalink HAVING count(*) >= 2"""


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored message per job and permalink: copies, earliest time, best score, a body."""
    return _keyed(spark, data_dir).groupBy("jobid", "permalink").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("created").alias("created"),
        F.max("score").alias("score"),
        F.max("body").alias("body"))


DEDUPE_MESSAGES_SQL = """
SELECT upper(job_guid) AS jobid, permalink, count(*) AS copies, min(created) AS created,
       max(score) AS score, max(body) AS body
FROM messages GROUP BY upper(job_guid), permalink"""


def job_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: volume, distinct permalinks, empty and deleted bodies, engagement, time range."""
    return _keyed(spark, data_dir).groupBy("jobid").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("permalink").alias("distinct_permalinks"),
        F.count_if(F.col("body").isNull()).alias("null_bodies"),
        F.count_if(F.col("body") == "[deleted]").alias("deleted_bodies"),
        F.avg("score").alias("avg_score"),
        F.sum("total_awards_received").cast("bigint").alias("awards"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        F.max(F.length("body")).alias("max_body_chars"))


JOB_MESSAGE_STATS_SQL = """
SELECT upper(job_guid) AS jobid, count(*) AS messages, count(DISTINCT permalink) AS distinct_permalinks,
       count(*) FILTER (WHERE body IS NULL) AS null_bodies,
       count(*) FILTER (WHERE body = '[deleted]') AS deleted_bodies,
       avg(score) AS avg_score, CAST(sum(total_awards_received) AS BIGINT) AS awards,
       min(created) AS first_created, max(created) AS last_created,
       CAST(max(length(body)) AS INTEGER) AS max_body_chars
FROM messages GROUP BY upper(job_guid)"""
