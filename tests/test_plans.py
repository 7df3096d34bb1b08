"""Physical plans: pushdown, pruning, single scans and no Python in the hot path."""

from __future__ import annotations

from lexisense.plans import lexicon as pl
from lexisense.plans import reviews as pr
from lexisense.plans import scoring as ps


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_is_one_scan_with_pushed_label_filter(spark, sf001):
    plan = plan_of(pl.train_lexicon(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(score, [0,1])]" in plan
    assert "ReadSchema: struct<text:string,score:int>" in plan


def test_scoring_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    for df in (ps.predict_sentiment(spark, sf001), ps.score_each_message(spark, sf001),
               pr.load_reviews(spark, sf001)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = plan_of(ps.predict_sentiment(spark, sf001))
    assert "ReadSchema: struct<job_guid:string,body:string>" in plan
    # Words are counted per (job, word) before they meet the lexicon.
    assert plan.index("HashAggregate(keys=[jobid") < plan.index("FileScan parquet")


def test_lexicon_join_is_broadcast_when_small(spark, sf001):
    df = ps.predict_sentiment(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas", "MapInArrow", "PythonMapInArrow")


def test_no_python_in_batch_job_plans(spark, tmp_path):
    import os

    from lexisense.__main__ import JOBS
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Streams and the classifier run their own engines.
    skip = {"learned_sentiment_classifier", "learned_job_verdicts",
            "job_verdict_comparison", "comment_sessions"}
    offenders = {}
    for name, job in sorted(JOBS.items()):
        if name in skip or name.startswith("stream_"):
            continue
        plan = plan_of(job(spark, data_dir))
        found = [node for node in PYTHON_NODES if node in plan]
        if found:
            offenders[name] = found
    assert offenders == {}


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(ps.top_words_per_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scoring_sums_in_hash_aggregates(spark, sf001):
    for df in (ps.score_each_message(spark, sf001), pr.review_rating_agreement(spark, sf001)):
        assert "SortAggregate" not in plan_of(df)
