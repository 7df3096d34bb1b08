"""Job registry: registration, listings, statuses and stored verdicts."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import assert_matches_sql
from lexisense.operators import jobs as ops
from lexisense.plans import jobs as pj

PLANS = [
    (pj.register_jobs, pj.REGISTER_JOBS_SQL),
    (pj.list_jobs, pj.LIST_JOBS_SQL),
    (pj.job_details, pj.JOB_DETAILS_SQL),
    (pj.current_job_status, pj.CURRENT_JOB_STATUS_SQL),
    (pj.upsert_job_results, pj.UPSERT_JOB_RESULTS_SQL),
    (pj.results_history, pj.RESULTS_HISTORY_SQL),
    (pj.status_transitions, pj.STATUS_TRANSITIONS_SQL),
    (pj.stale_jobs, pj.STALE_JOBS_SQL),
    (pj.rejected_requests, pj.REJECTED_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", PLANS, ids=[p[0].__name__ for p in PLANS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


T0 = dt.datetime(2025, 1, 1)


def test_register_jobs_cases(spark):
    # Requests made up for the test.
    requests = spark.createDataFrame([
        (1, T0, "sub", "topic", None),
        (1, T0, "sub", "topic", None),
        (2, T0, "", "topic", 10),
        (3, T0, "sub", None, 10),
        (4, T0, " sub ", " ", 0),
        (5, T0, "sub", "t", -3),
    ], "request_id bigint, received_at timestamp, subreddit string, topic string, min_messages int")
    got = {r.id: r for r in ops.register_jobs(requests).collect()}
    assert sorted(got) == [1, 4, 5]
    assert got[1].min_messages == 5000 and got[4].min_messages == 5000 and got[5].min_messages == -3
    assert got[4].subreddit == " sub " and got[4].topic == " "
    guids = [r.guid for r in got.values()]
    assert len(set(guids)) == 3
    assert all(len(g) == 36 and g == g.upper() and g.count("-") == 4 for g in guids)
    again = {r.id: r.guid for r in ops.register_jobs(requests.repartition(3)).collect()}
    assert again == {k: v.guid for k, v in got.items()}
    rejected = {r.request_id: r.reason for r in ops.rejected_requests(requests).collect()}
    assert rejected == {2: "empty_subreddit", 3: "missing_topic"}


def test_list_jobs_counts_matches(spark):
    jobs = spark.createDataFrame(
        [(1, "A", T0, None, "CREATED", "s", "t"), (2, "B", T0, None, "CREATED", "s", "t"),
         (3, "C", T0, None, "CREATED", "s", "t")],
        "id bigint, guid string, created_datetime timestamp, ended_datetime timestamp, "
        "job_status string, subreddit string, topic string")
    results = spark.createDataFrame([("b", 1, T0), ("C", 0, T0), ("C", 0, T0), ("Z", 1, T0)],
                                    "jobid string, results int, scored_at timestamp")
    got = sorted((r.id, r.result) for r in ops.list_jobs(jobs, results).collect())
    assert got == [(1, None), (2, 1), (3, 0), (3, 0)]
