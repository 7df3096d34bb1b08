"""The end-to-end service and the table writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, rows_of
from lexisense.plans import service
from lexisense.sources import sinks
from lexisense.sources.stored import StoredTable, append_new_keys, merge_by_key, read_stored, replace_rows_by_key


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_run_jobs_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(service.run_jobs(spark, data_dir), data_dir, service.RUN_JOBS_SQL)


def test_run_jobs_to_tables_is_idempotent(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "service")
    first = rows_of(service.run_jobs_to_tables(spark, sf001, out))
    tables = ["jobs", "rejected_requests", "job_results", "job_status_log", "lexicon", "messages"]

    def sizes():
        return {t: read_stored(spark, f"{out}/{t}").count() for t in tables}

    counts = sizes()
    second = rows_of(service.run_jobs_to_tables(spark, sf001, out))
    assert first == second
    assert sizes() == counts
    assert first == rows_of(service.run_jobs(spark, sf001))
    stored = read_stored(spark, f"{out}/messages").groupBy("job_guid").count()
    listed = {r.id: r.message_count for r in service.run_jobs(spark, sf001).collect()}
    assert sum(r["count"] for r in stored.collect()) == sum(listed.values())


def test_merge_and_replace(spark, tmp_dir):
    path = os.path.join(tmp_dir, "counts")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    merged = merge_by_key(batch, path, ["k"], [F.sum("n").alias("n")])
    merged = merge_by_key(batch, path, ["k"], [F.sum("n").alias("n")])
    assert {r.k: r.n for r in merged.collect()} == {"a": 2, "b": 4}
    path2 = os.path.join(tmp_dir, "results")
    replace_rows_by_key(spark.createDataFrame([("J", 1), ("K", 0)], "jobid string, r int"),
                        path2, F.upper(F.col("jobid")))
    table = replace_rows_by_key(spark.createDataFrame([("j", 0)], "jobid string, r int"),
                                path2, F.upper(F.col("jobid")))
    assert sorted(tuple(r) for r in table.collect()) == [("K", 0), ("j", 0)]
    with pytest.raises(Exception):
        sinks.write_table(batch, path)


def test_restart_after_a_partial_run_adds_nothing_twice(spark, sf001, tmp_dir):
    from lexisense.operators import jobs as job_ops
    from lexisense.sources.tables import read_table
    out = os.path.join(tmp_dir, "service")
    # A run that stopped after registering only some of the jobs.
    jobs = job_ops.register_jobs(read_table(spark, sf001, "job_requests"))
    append_new_keys(jobs.where(F.col("id") % 2 == 0), f"{out}/jobs", ["id"])
    listed = rows_of(service.run_jobs_to_tables(spark, sf001, out))
    registry = read_stored(spark, f"{out}/jobs")
    assert registry.count() == registry.select("id").distinct().count() == jobs.count()
    log = read_stored(spark, f"{out}/job_status_log")
    assert log.count() == log.select("guid", "seq").distinct().count() == 2 * jobs.count()
    assert listed == rows_of(service.run_jobs(spark, sf001))


def test_catalog_tables(spark):
    lexicon = spark.createDataFrame([("good", 2, 0), ("", 0, 1)], "word string, posCount bigint, negCount bigint")
    back = sinks.replace_catalog_table(lexicon, "lexicon_table_test")
    assert rows_of(back) == rows_of(lexicon)
    spark.sql("DROP TABLE IF EXISTS results_table_test")
    spark.sql("CREATE TABLE results_table_test (jobid STRING, results INT) USING parquet")
    verdicts = spark.createDataFrame([("J1", True), ("J2", False)], "jobid string, positive boolean")
    sinks.insert_into_table(verdicts, "results_table_test")
    sinks.insert_into_table(verdicts.limit(1), "results_table_test", overwrite=True)
    assert [tuple(r) for r in spark.table("results_table_test").collect()] == [("J1", 1)]


def test_stored_rows_follow_a_job_that_misses_its_quota_later(spark, tmp_dir):
    jobs = spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, guid string")
    messages, log = os.path.join(tmp_dir, "messages"), os.path.join(tmp_dir, "log")
    keys = jobs.select(F.col("guid").alias("job_guid"))
    both = spark.createDataFrame([("x", "A"), ("y", "B"), ("z", "C")], "body string, job_guid string")
    StoredTable(spark, messages).add(both, replaced=keys)
    StoredTable(spark, messages).add(both.where("job_guid = 'B'"), replaced=keys)
    assert {tuple(r) for r in read_stored(spark, messages).collect()} == {("y", "B"), ("z", "C")}
    for met in (True, False, False, True):
        per_job = spark.createDataFrame([(1, met), (2, True)], "job_id bigint, quota_met boolean")
        service._log_statuses(jobs, per_job, log)
    logged = [r.job_status for r in read_stored(spark, log).where("guid = 'A'").orderBy("seq").collect()]
    assert logged == [service.FETCHING, service.CALLED, service.FAILED, service.CALLED]
