"""Persisting job results: each function runs a job and stores its output.

Every writer can be stopped at any point and run again: tables that change are
stored tables (``sources/stored.py``), of which readers see the old or the new state.
Whole tables are replaced, keyed tables are merged by key, per-job data replaces the
job's rows, and appends skip keys already present. Output locations and database
connections always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators import comments as comment_ops
from lexisense.operators import jobs as job_ops
from lexisense.operators import lexicon as lex
from lexisense.plans import exports, lexicon, messages, scoring
from lexisense.session import cut_lineage
from lexisense.sources import jdbc, sinks
from lexisense.sources import reviews as review_src
from lexisense.sources.stored import StoredTable, append_new_keys, read_stored, replace_rows_by_key
from lexisense.sources.tables import read_table


def store_lexicon(spark: SparkSession, data_dir: str, lexicon_path: str,
                  database: dict | None = None) -> DataFrame:
    """Train the lexicon, replace the lexicon table as a whole and optionally publish it.

    ``database`` holds ``url``, ``table`` and ``properties`` of the caller's
    database (plus optional ``replace``).
    """
    trained = StoredTable(spark, lexicon_path).replace(lexicon.training_lexicon(spark, data_dir))
    if database:
        jdbc.publish_lexicon(trained, database["url"], database["table"], database["properties"],
                             replace=database.get("replace", False))
    return trained


def store_verdicts(spark: SparkSession, data_dir: str, results_path: str,
                   database: dict | None = None, job_ids: list[str] | None = None,
                   lexicon_path: str | None = None) -> DataFrame:
    """Score every job, or those in ``job_ids``, and replace each scored job's earlier result rows.

    Rows of jobs not scored in this run stay. Optionally appends the new
    verdicts to the caller's database table. ``lexicon_path`` names a stored lexicon to
    score with, such as a released one.
    """
    verdicts = cut_lineage(scoring.predict_sentiment(spark, data_dir, job_ids, lexicon_path))
    rows = verdicts.select("jobid", "results", F.current_timestamp().alias("scored_at"))
    table = replace_rows_by_key(rows, results_path, F.upper(F.col("jobid")))
    if database:
        jdbc.write_jdbc(verdicts.select("jobid", "results"), database["url"], database["table"],
                        database["properties"], mode="append")
    return table


def store_reviews(spark: SparkSession, data_dir: str, reviews_path: str, rejects_path: str,
                  review_source: str | None = None, rows_per_file: int = 100_000) -> DataFrame:
    """Load the review export into the clean table and quarantine rejects.

    Both outputs are replaced as a whole, so a rerun (or a restart after a
    stop) writes each line_no once. The clean table is written in files of
    at most ``rows_per_file`` rows.
    """
    return _store_review_lines(read_table(spark, data_dir, "review_lines"), reviews_path, rejects_path,
                               review_source, rows_per_file)


def store_review_files(spark: SparkSession, folder: str, reviews_path: str, rejects_path: str,
                       review_source: str | None = None, rows_per_file: int = 100_000) -> DataFrame:
    """Like :func:`store_reviews`, for a folder of JSON-lines files."""
    return _store_review_lines(review_src.read_review_files(spark, folder), reviews_path, rejects_path,
                               review_source, rows_per_file)


def _store_review_lines(lines: DataFrame, reviews_path: str, rejects_path: str,
                        review_source: str | None, rows_per_file: int) -> DataFrame:
    tagged = cut_lineage(review_src.tag_loadable(lines, review_source))
    StoredTable(lines.sparkSession, rejects_path).replace(review_src.rejected_rows(tagged))
    return StoredTable(lines.sparkSession, reviews_path).replace(
        review_src.loaded_rows(tagged), rows_per_file=rows_per_file)


def store_registered_jobs(spark: SparkSession, data_dir: str, registry_path: str,
                          rejects_path: str) -> DataFrame:
    """Append new jobs to the registry once per id and quarantine rejected requests."""
    requests = read_table(spark, data_dir, "job_requests")
    append_new_keys(job_ops.rejected_requests(requests), rejects_path, ["request_id"])
    return append_new_keys(job_ops.register_jobs(requests), registry_path, ["id"])


def apply_status_updates(spark: SparkSession, data_dir: str, registry_path: str) -> DataFrame:
    """Merge the latest status of every job into the registry table, by guid."""
    table = StoredTable(spark, registry_path)
    registry = table.read() if table.exists() else read_table(spark, data_dir, "jobs")
    latest = job_ops.latest_status(read_table(spark, data_dir, "job_status_log"))
    updated = (registry.join(latest, F.upper(registry["guid"]) == latest["key"], "left")
               .withColumn("job_status", F.coalesce("latest_status", "job_status"))
               .select(*registry.columns))
    return table.replace(updated)


def store_clean_comments(spark: SparkSession, data_dir: str, comments_path: str) -> DataFrame:
    """Merge de-duplicated comments into the clean comment table by comment_id.

    A merge writes only the comments of this run and their ids.
    """
    deduped = cut_lineage(comment_ops.dedupe_comments(read_table(spark, data_dir, "comments")))
    return StoredTable(spark, comments_path).add(deduped, replaced=deduped.select("comment_id"))


def store_current_results(spark: SparkSession, data_dir: str, results_path: str) -> DataFrame:
    """Merge the current verdict of every job into the results table, by jobid."""
    current = job_ops.upsert_job_results(read_table(spark, data_dir, "job_results"))
    return replace_rows_by_key(current, results_path, F.upper(F.col("jobid")))


def store_deduped_messages(spark: SparkSession, data_dir: str, messages_path: str) -> DataFrame:
    """Replace the stored messages of every job in this run by one row per (job, permalink)."""
    deduped = cut_lineage(messages.dedupe_messages(spark, data_dir))
    return StoredTable(spark, messages_path).add(deduped, replaced=deduped.select("jobid"))


def batch_fingerprint(texts: DataFrame) -> DataFrame:
    """A one-row fingerprint of a batch of labelled texts: row count and an
    order-independent hash sum, so the same batch is recognised however it is
    partitioned."""
    h = F.xxhash64("text_id", "text", "score")
    return texts.agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(h.cast("decimal(38,0)")).cast("string").alias("digest"))


def stored_lexicon(spark: SparkSession, lexicon_path: str) -> DataFrame:
    """The lexicon at ``lexicon_path`` with all batches added to it."""
    rows = read_stored(spark, lexicon_path)
    return rows.groupBy("word").agg(F.sum("posCount").alias("posCount"), F.sum("negCount").alias("negCount"))


def apply_lexicon_increment(texts: DataFrame, lexicon_path: str) -> bool:
    """Add a batch of labelled texts to the stored lexicon, once.

    The batch's counts are appended under its fingerprint, so the one write that
    adds them also records that it was applied. A batch seen before changes
    nothing. Returns whether it was applied. Read the table with
    :func:`stored_lexicon`.
    """
    spark = texts.sparkSession
    row = batch_fingerprint(texts).first()
    batch = f"{row['rows']}:{row['digest']}"
    table = StoredTable(spark, lexicon_path)
    if table.exists() and not table.read().where(F.col("batch") == batch).isEmpty():
        return False
    table.add(lex.train_lexicon(texts).withColumn("batch", F.lit(batch)))
    return True


def export_scores(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the bracketed training labels as a new table; fails if it exists."""
    sinks.write_table(lexicon.stringify_scores(spark, data_dir), table_path)
    return spark.read.parquet(table_path)


def export_field_filtered_lines(spark: SparkSession, data_dir: str, text_path: str) -> None:
    """Write the export lines whose seventh field is one character as text files."""
    sinks.write_text_lines(exports.text_field_filter(spark, data_dir), "line", text_path)


def export_csv_table(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the parsed CSV export records as a new table; fails if it exists."""
    sinks.write_table(exports.csv_to_table(spark, data_dir), table_path)
    return spark.read.parquet(table_path)

