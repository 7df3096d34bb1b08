"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import os

import pytest

from lexisense.__main__ import JOBS, main
from lexisense.plans import scoring


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "predict_sentiment" in out and len(out.splitlines()) == len(JOBS)


def test_run_writes_result(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "verdicts")
    assert main(["run", "predict_sentiment", "--data", sf001, "--out", out]) == 0
    assert sorted(spark.read.parquet(out).columns) == ["jobid", "results", "score"]


def test_store_scores_one_job_by_id(spark, sf001, tmp_dir):
    every = {r.jobid: r.results for r in scoring.predict_sentiment(spark, sf001).collect()}
    job = min(every)
    out = os.path.join(tmp_dir, "results")
    assert main(["store", "store_verdicts", "--data", sf001, "--set", f"results_path={out}",
                 "--set", f'job_ids=["{job}"]']) == 0
    assert [(r.jobid, r.results) for r in spark.read.parquet(out).collect()] == [(job, every[job])]


def test_unknown_parameter_is_refused():
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        main(["run", "top_words_per_job", "--data", "unused", "--out", "unused", "--set", "size=3"])
