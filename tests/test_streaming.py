"""Streaming jobs: over several micro-batches, and after a restart, the result
equals the batch job's."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from lexisense.operators import scoring
from lexisense.plans import jobs as pj
from lexisense.plans import lexicon as pl
from lexisense.plans import reviews as pr
from lexisense.plans import scoring as ps
from lexisense.sources.tables import read_table
from lexisense.streaming import jobs as sj


def split_table(spark, data_dir, name, folder, parts=4, where=None):
    """Write a table as several files so a stream sees several micro-batches."""
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    df.repartition(parts).write.mode("append").parquet(folder)


def hourly_expected(spark, data_dir):
    scored = scoring.score_rows(read_table(spark, data_dir, "messages"), pl.train_lexicon(spark, data_dir),
                                "body", ["subreddit_name_prefixed", "created"])
    window_start = F.timestamp_micros(
        F.floor(F.unix_micros("created") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    agg = scored.groupBy("subreddit_name_prefixed", window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score"))
    return agg.withColumn("verdict", F.when(F.col("score") >= 0, 1).when(F.col("score") < 0, 0))


def ingest_expected(spark, data_dir):
    comments = read_table(spark, data_dir, "comments").where(
        "score > 0 AND author IS NOT NULL AND body IS NOT NULL AND body <> '[removed]'")
    return comments.groupBy("comment_id").agg(
        F.min("thread_id").alias("thread_id"), F.min("created_utc").alias("created_utc"),
        F.max("score").alias("score"), F.count(F.lit(1)).alias("copies"))


CASES = [
    ("messages", sj.stream_score_messages, ps.predict_sentiment),
    ("job_status_log", sj.stream_job_status, pj.current_job_status),
    ("comments", sj.stream_ingest_comments, ingest_expected),
    ("messages", sj.stream_hourly_sentiment, hourly_expected),
    ("review_lines", sj.stream_load_reviews, pr.load_reviews),
    ("job_requests", sj.stream_register_jobs, pj.register_jobs),
    ("training_texts", sj.stream_train_lexicon, pl.train_lexicon),
]


@pytest.mark.parametrize("table,stream_job,batch_job", CASES,
                         ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf001, tmp_dir, table, stream_job, batch_job):
    source = os.path.join(tmp_dir, "source")
    split_table(spark, sf001, table, source)
    got = stream_job(spark, sf001, source_dir=source, out_dir=os.path.join(tmp_dir, "out"),
                     max_files_per_trigger=1)
    expected = batch_job(spark, sf001)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


@pytest.mark.parametrize("table,stream_job,batch_job", CASES[:3] + CASES[5:],
                         ids=[c[1].__name__ for c in CASES[:3] + CASES[5:]])
def test_stream_restart_counts_once(spark, odd, tmp_dir, table, stream_job, batch_job):
    source = os.path.join(tmp_dir, "source")
    out = os.path.join(tmp_dir, "out")
    first_col = read_table(spark, odd, table).columns[0]
    split_table(spark, odd, table, source, parts=2, where=F.xxhash64(first_col) % 2 == 0)
    stream_job(spark, odd, source_dir=source, out_dir=out)
    # Restart on the same checkpoint after the rest of the table arrives.
    split_table(spark, odd, table, source, parts=2,
                where=(F.xxhash64(first_col) % 2 != 0) | F.col(first_col).isNull())
    got = stream_job(spark, odd, source_dir=source, out_dir=out)
    expected = batch_job(spark, odd)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


SQL_CASES = [
    (sj.stream_score_messages, sj.STREAM_SCORE_MESSAGES_SQL),
    (sj.stream_ingest_comments, sj.STREAM_INGEST_COMMENTS_SQL),
    (sj.stream_hourly_sentiment, sj.STREAM_HOURLY_SENTIMENT_SQL),
]


@pytest.mark.parametrize("stream_job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_stream_over_the_table_matches_sql(spark, sf001, stream_job, sql):
    from table_checks import assert_matches_sql
    assert_matches_sql(stream_job(spark, sf001), sf001, sql)


def test_stream_reads_a_table_written_as_a_folder(spark, sf001, tmp_dir):
    folder = os.path.join(tmp_dir, "tables")
    read_table(spark, sf001, "training_texts").repartition(3).write.parquet(
        os.path.join(folder, "training_texts.parquet"))
    got = sj.stream_train_lexicon(spark, folder, out_dir=os.path.join(tmp_dir, "out"))
    assert rows_of(got) == rows_of(pl.train_lexicon(spark, sf001))


def test_compaction_and_replay_leave_the_result_unchanged(spark, sf001, tmp_dir):
    texts = read_table(spark, sf001, "training_texts")
    batches = [texts.where(F.pmod("text_id", F.lit(4)) == i) for i in range(4)]
    results = sj.lexicon_results(os.path.join(tmp_dir, "result"))
    for i in (0, 1, 2):
        results(batches[i], i)
    results.compact(spark)
    results(batches[2], 2)  # the newest batch, written again after a stop
    results(batches[1], 1)  # a batch that is compacted already
    results(batches[3], 3)
    expected = rows_of(pl.train_lexicon(spark, sf001))
    assert rows_of(results.current(spark)) == expected
    results.compact(spark)
    assert rows_of(results.current(spark)) == expected


def test_job_list_does_not_depend_on_arrival(spark, odd, tmp_dir):
    from table_checks import assert_matches_sql
    source, out = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "out")
    # Messages are ahead at first; the rest of both tables arrives before a restart.
    for name, parts in (("messages", 3), ("job_status_log", 1)):
        split_table(spark, odd, name, f"{source}/{name}.parquet", parts, where=F.xxhash64("*") % 2 == 0)
    sj.stream_job_list(spark, odd, source_dir=source, out_dir=out, max_files_per_trigger=1)
    for name, parts in (("messages", 1), ("job_status_log", 3)):
        split_table(spark, odd, name, f"{source}/{name}.parquet", parts, where=F.xxhash64("*") % 2 != 0)
    got = sj.stream_job_list(spark, odd, source_dir=source, out_dir=out, max_files_per_trigger=1)
    assert_matches_sql(got, odd, sj.STREAM_JOB_LIST_SQL)
    assert len([f for f in os.listdir(f"{out}/result") if f.startswith("version=")]) <= 4  # two for each run


def test_job_list_counts_a_repeated_batch_once(spark, sf001, tmp_dir):
    from table_checks import assert_matches_sql
    jobs, lexicon = read_table(spark, sf001, "jobs"), pl.train_lexicon(spark, sf001)
    news = sj.job_news(read_table(spark, sf001, "job_status_log"), read_table(spark, sf001, "messages"))
    parts = [news.where(F.pmod(F.xxhash64("*"), F.lit(3)) == i) for i in range(3)]
    results = sj.JobList(tmp_dir, jobs, lexicon)
    results(parts[2], 0)
    os.remove(f"{tmp_dir}/version=0/_SUCCESS")  # stopped before its end: the list is as it was
    assert results.current().where("messages > 0").isEmpty()
    results = sj.JobList(tmp_dir, jobs, lexicon)
    for part, number in ((2, 0), (1, 1), (1, 1), (0, 2)):
        results(parts[part], number)
    assert_matches_sql(results.current(), sf001, sj.STREAM_JOB_LIST_SQL)


def test_comment_sessions_do_not_depend_on_arrival(spark, odd, sf001, tmp_dir):
    from table_checks import assert_matches_sql
    assert_matches_sql(sj.comment_sessions(spark, sf001), sf001, sj.COMMENT_SESSIONS_SQL)
    source, out = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "out")
    for rest in (0, 1):  # the second half arrives after a restart, much of it late
        split_table(spark, odd, "comments", source, parts=2, where=F.pmod(F.xxhash64("comment_id"), F.lit(2)) == rest)
        got = sj.comment_sessions(spark, odd, source_dir=source, out_dir=out, max_files_per_trigger=1)
    assert_matches_sql(got, odd, sj.COMMENT_SESSIONS_SQL)
