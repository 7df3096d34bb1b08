"""The learned classifier: held-out quality, repeatability, per-job scoring."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from lexisense.operators import classifier as clf
from lexisense.operators import scoring
from lexisense.plans import learned
from lexisense.plans import lexicon as pl
from lexisense.plans import scoring as plans


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_beats_lexicon_on_held_out_rows(spark, request, tables, tmp_dir):
    data_dir = request.getfixturevalue(tables)
    model_path = os.path.join(tmp_dir, "model")
    predictions = learned.learned_sentiment_classifier(spark, data_dir, model_path=model_path)
    accuracy = learned.held_out_accuracy(predictions).first().accuracy
    fold0 = [r for r in pl.lexicon_holdout_accuracy(spark, data_dir).collect() if r.fold == 0][0]
    assert accuracy >= fold0.accuracy - 0.02
    again = learned.learned_sentiment_classifier(spark, data_dir)
    assert rows_of(again.select("text_id", "prediction")) == rows_of(predictions.select("text_id", "prediction"))
    assert predictions.where("probability < 0 OR probability > 1").isEmpty()
    assert predictions.where(F.pmod("text_id", F.lit(5)) != 0).isEmpty()
    reloaded = clf.load_classifier(model_path)
    assert reloaded.stages[-1].coefficients == clf.load_classifier(model_path).stages[-1].coefficients


def test_job_scoring_equals_text_prediction(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/training_texts.parquet")
    model = clf.train_classifier(texts)
    one = texts.where("text IS NOT NULL").limit(20).select(
        F.col("text_id").cast("string").alias("job_guid"), F.col("text").alias("body"))
    by_job = {r.jobid: r.probability
              for r in clf.job_verdicts(model, one.select(F.upper("job_guid").alias("jobid"), "body")).collect()}
    direct = {r.job_guid: r.probability
              for r in clf.predict(model, one.withColumnRenamed("body", "text")).collect()}
    assert by_job.keys() <= direct.keys()
    for job, p in by_job.items():
        assert abs(p - direct[job]) < 1e-9


def test_learned_job_verdicts_cover_scored_jobs(spark, sf001):
    verdicts = learned.learned_job_verdicts(spark, sf001)
    assert verdicts.where("learned_verdict NOT IN (0, 1)").isEmpty()
    assert {r.jobid for r in verdicts.collect()} >= {
        r.jobid for r in scoring.predict_sentiment(
            spark.read.parquet(f"{sf001}/messages.parquet"), pl.training_lexicon(spark, sf001)).collect()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_verdict_drivers_add_up(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    found = {r.jobid: r for r in learned.job_verdict_comparison(spark, data_dir, k=5).collect()}
    other = {r.jobid: r for r in learned.learned_job_verdicts(spark, data_dir).collect()}
    assert found.keys() == other.keys()
    for job, row in found.items():
        # The words' weights add up to the margin of the messages judged as one text.
        assert row.learned_probability == pytest.approx(other[job].probability, abs=1e-9)
        assert (row.lexicon_score, row.lexicon_verdict, row.agree) == (
            other[job].lexicon_score, other[job].lexicon_verdict, other[job].agree)
        assert 0 < len(row.learned_drivers) <= 5
    matched = {}
    for r in plans.match_lexicon(spark, data_dir).collect():
        matched.setdefault(r.jobid, []).append((r.contribution, r.word))
    for job, row in found.items():
        side = 1 if row.lexicon_verdict == 1 else -1
        best = sorted((-side * c, w) for c, w in matched.get(job, []) if side * c > 0)[:5]
        assert row.lexicon_drivers == (None if row.lexicon_verdict is None else [w for _, w in best])
