"""Following topics while comments arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, rows_of
from lexisense.plans.lexicon import training_lexicon
from lexisense.sources.stored import read_stored
from lexisense.sources.tables import read_table
from lexisense.streaming import topics


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_arrival_and_restart_do_not_matter(spark, request, tmp_dir, tables):
    data_dir = request.getfixturevalue(tables)
    source, out = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "out")
    comments = read_table(spark, data_dir, "comments")
    late = F.pmod(F.xxhash64("*"), F.lit(2)) == 0
    for part in (comments.where(late), comments.where(~late), comments.limit(50)):  # the last ones come again
        part.coalesce(1).write.mode("append").parquet(source)
        got = topics.stream_follow_topics(spark, data_dir, source_dir=source, out_dir=out)
    assert_matches_sql(got, data_dir, topics.STREAM_FOLLOW_TOPICS_SQL)
    assert got.agg(F.sum("comments")).first()[0] == read_stored(spark, f"{out}/result").count()


def test_earlier_comments_displace_later_ones(spark, sf001, tmp_dir):
    # One made-up job that wants two comments.
    jobs = read_table(spark, sf001, "jobs").limit(1).withColumns({
        "subreddit": F.lit("Tea"), "topic": F.lit("green"), "min_messages": F.lit(2), "created_datetime": F.timestamp_seconds(F.lit(100))})
    threads = spark.createDataFrame([("t", "tea", "Greener cups", 1e9, 1)], "thread_id string, subreddit string, "
                                    "title string, created_utc double, num_comments int")
    template = read_table(spark, sf001, "comments").limit(1)

    def arrive(*rows):
        given = spark.createDataFrame([(i, float(at)) for i, at in rows], "i string, at double")
        return template.crossJoin(given).withColumns({
            "thread_id": F.lit("t"), "comment_id": F.col("i"), "created_utc": F.col("at"), "depth": F.lit(0),
            "score": F.lit(1), "author": F.lit("a"), "body": F.col("i")}).drop("i", "at")

    followed = topics.FollowedTopics(tmp_dir, jobs, threads, training_lexicon(spark, sf001))
    assert not followed.current().first()["filled"]
    for batch, (rows, expected) in enumerate([
            ([("early", 100), ("d", 400)], {"d"}), ([("c", 300), ("e", 500)], {"c", "d"}), ([("f", 600)], {"c", "d"}),
            ([("d", 200), ("b", 300)], {"b", "d"}), ([("d", 200), ("b", 300)], {"b", "d"})]):
        followed(arrive(*rows), batch)
        assert {r["comment_id"] for r in read_stored(spark, tmp_dir).collect()} == expected
    assert rows_of(followed.current().select("comments", "filled", "last_utc")) == {(2, True, 300.0): 1}


def test_jobs_with_the_same_topic_share_its_comments(spark, sf001, tmp_dir):
    # Made-up jobs (id, created at, quota); comment a arrives again with a later time.
    wanted = {1: (100, 2, {("a", 200.0), ("b", 260.0)}), 2: (250, 3, {("b", 260.0), ("a", 300.0), ("c", 400.0)}),
              3: (250, 2, {("b", 260.0), ("a", 300.0)}), 4: (260, 9, {("a", 300.0), ("c", 400.0), ("d", 500.0)}), 5: (100, 0, set())}
    jobs = spark.createDataFrame([(i, str(i), at, quota, "Tea", "green") for i, (at, quota, _) in wanted.items()],
                                 "id long, guid string, at long, min_messages int, subreddit string, topic string")
    jobs = jobs.withColumn("created_datetime", F.timestamp_seconds("at"))
    threads = spark.createDataFrame([("t", "tea", "Greener cups", 1e9, 1)], "thread_id string, subreddit string, "
                                    "title string, created_utc double, num_comments int")
    given = spark.createDataFrame([("a", 200.0), ("a", 200.0), ("a", 300.0), ("b", 260.0), ("c", 400.0), ("d", 500.0)], "i string, at double")
    comments = read_table(spark, sf001, "comments").limit(1).crossJoin(given).withColumns({
        "thread_id": F.lit("t"), "comment_id": F.col("i"), "created_utc": F.col("at"), "depth": F.lit(0),
        "score": F.lit(1), "author": F.lit("a"), "body": F.col("i")}).drop("i", "at")
    followed = topics.FollowedTopics(tmp_dir, jobs, threads, training_lexicon(spark, sf001))
    assert followed.followed.count() == 1  # the thread is listed once for all jobs
    followed(comments, 0)
    taken = {(r["job_id"], r["comment_id"], r["created_utc"]) for r in read_stored(spark, tmp_dir).collect()}
    assert taken == {(i, *row) for i, (_, _, rows) in wanted.items() for row in rows}
