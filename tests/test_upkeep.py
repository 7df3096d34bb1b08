"""Deleting jobs and refreshing verdicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexisense.plans import upkeep
from lexisense.sources.stored import read_stored
from table_checks import assert_matches_sql, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(upkeep.delete_jobs(spark, data_dir), data_dir, upkeep.DELETE_JOBS_SQL)
    assert_matches_sql(upkeep.refresh_verdicts(spark, data_dir), data_dir, upkeep.REFRESH_VERDICTS_SQL)


def test_a_second_deletion_finds_nothing(spark, sf001, tmp_dir):
    guid = spark.read.parquet(f"{sf001}/messages.parquet").first()["job_guid"]
    first = upkeep.store_without_jobs(spark, sf001, tmp_dir, [guid.lower()])
    assert first.agg(F.sum("deleted")).first()[0] > 0
    again = upkeep.delete_jobs(spark, tmp_dir, [guid])
    assert rows_of(again) == rows_of(first.withColumn("deleted", F.lit(0)))


def test_stored_verdicts_hold_one_row_for_each_job(spark, sf001, tmp_dir):
    report = upkeep.store_refreshed_verdicts(spark, sf001, f"{tmp_dir}/results")
    stored = read_stored(spark, f"{tmp_dir}/results")
    assert stored.count() == stored.select("jobid").distinct().count() == report.count()
