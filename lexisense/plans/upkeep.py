"""Upkeep of the service's tables: deleting jobs and refreshing verdicts after retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators import jobs as job_ops
from lexisense.plans.jobs import UPSERT_JOB_RESULTS_SQL
from lexisense.plans.scoring import PREDICT_SENTIMENT_SQL, predict_sentiment
from lexisense.session import cut_lineage
from lexisense.sources.stored import StoredTable
from lexisense.sources.tables import read_table

# The tables that hold rows of a job, with the column of its id.
JOB_TABLES = {"jobs": "guid", "job_status_log": "guid", "messages": "job_guid", "job_results": "jobid"}


def _listed(spark: SparkSession, data_dir: str, job_guids: list[str] | None) -> list[str]:
    """The upper-cased ids to delete; by default that of the job with the smallest id."""
    if job_guids is None:
        job_guids = [read_table(spark, data_dir, "jobs").agg(F.min_by("guid", "id")).first()[0]]
    return [guid.upper() for guid in job_guids if guid is not None]


def delete_jobs(spark: SparkSession, data_dir: str, job_guids: list[str] | None = None) -> DataFrame:
    """How many rows of each table go, and how many stay, when ``job_guids`` are deleted.

    Ids are compared without case. ``store_without_jobs`` stores the tables
    without these rows.
    """
    listed = _listed(spark, data_dir, job_guids)
    report = None
    for name, column in JOB_TABLES.items():
        gone = F.count_if(F.coalesce(F.upper(column).isin(listed), F.lit(False)))
        counts = read_table(spark, data_dir, name).agg(gone.alias("deleted"), (F.count("*") - gone).alias("kept"))
        counts = counts.select(F.lit(name).alias("table_name"), "deleted", "kept")
        report = counts if report is None else report.unionByName(counts)
    return report


DELETE_JOBS_SQL = "WITH listed AS (SELECT upper(arg_min(guid, id)) AS id_of_job FROM jobs)" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) FILTER (upper({column}) = listed.id_of_job) AS deleted,
       count(*) FILTER (upper({column}) IS DISTINCT FROM listed.id_of_job) AS kept
FROM listed LEFT JOIN {name} ON true""" for name, column in JOB_TABLES.items())


def store_without_jobs(spark: SparkSession, data_dir: str, out_dir: str,
                       job_guids: list[str] | None = None) -> DataFrame:
    """Store the job tables under ``out_dir`` without the rows of ``job_guids``.

    Each table is replaced as a whole, so a rerun completes a deletion that was
    stopped. Returns the report of :func:`delete_jobs`.
    """
    listed = _listed(spark, data_dir, job_guids)
    report = cut_lineage(delete_jobs(spark, data_dir, listed))
    for name, column in JOB_TABLES.items():
        gone = F.coalesce(F.upper(column).isin(listed), F.lit(False))
        StoredTable(spark, f"{out_dir.rstrip('/')}/{name}.parquet").replace(read_table(spark, data_dir, name).where(~gone))
    return report


def refresh_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job's stored verdict next to the one that the current lexicon gives.

    ``change`` is new, changed, same or unsupported (a stored verdict whose job has
    no word that the lexicon knows). ``store_refreshed_verdicts`` stores the outcome.
    """
    old = job_ops.upsert_job_results(read_table(spark, data_dir, "job_results")).select(
        "jobid", F.col("results").alias("old_result"))
    new = predict_sentiment(spark, data_dir).select("jobid", F.col("results").alias("new_result"), "score")
    change = (F.when(F.col("old_result").isNull(), "new").when(F.col("new_result").isNull(), "unsupported")
              .when(F.col("old_result") != F.col("new_result"), "changed").otherwise("same"))
    return old.join(new, "jobid", "full").select("jobid", "old_result", "new_result", "score", change.alias("change"))


REFRESH_VERDICTS_SQL = f"""
WITH old AS ({UPSERT_JOB_RESULTS_SQL}), new AS ({PREDICT_SENTIMENT_SQL})
SELECT jobid, old.results AS old_result, new.results AS new_result, score,
       CASE WHEN old.results IS NULL THEN 'new' WHEN new.results IS NULL THEN 'unsupported'
            WHEN old.results <> new.results THEN 'changed' ELSE 'same' END AS change
FROM old FULL JOIN new USING (jobid)"""


def store_refreshed_verdicts(spark: SparkSession, data_dir: str, results_path: str) -> DataFrame:
    """Store one current verdict for each job: the new one, or the old one where the
    lexicon no longer supports any. Returns the report of :func:`refresh_verdicts`."""
    report = cut_lineage(refresh_verdicts(spark, data_dir))
    StoredTable(spark, results_path).replace(report.select(
        "jobid", F.coalesce("new_result", "old_result").alias("results"), F.current_timestamp().alias("scored_at")))
    return report
