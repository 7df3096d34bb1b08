"""Lexicon training and scoring: golden cases, laws and agreement with SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, rows_of
from lexisense.operators import lexicon as lex
from lexisense.operators import scoring
from lexisense.plans import lexicon as pl
from lexisense.plans import scoring as ps

PLANS = [
    (pl.train_lexicon, pl.TRAIN_LEXICON_SQL),
    (pl.tokenize_texts, pl.TOKENIZE_TEXTS_SQL),
    (pl.word_document_frequency, pl.WORD_DOCUMENT_FREQUENCY_SQL),
    (pl.top_polar_words, pl.TOP_POLAR_WORDS_SQL),
    (pl.stringify_scores, pl.STRINGIFY_SCORES_SQL),
    (ps.job_word_counts, ps.JOB_WORD_COUNTS_SQL),
    (ps.predict_sentiment, ps.PREDICT_SENTIMENT_SQL),
    (ps.match_lexicon, ps.MATCH_LEXICON_SQL),
    (ps.score_each_message, ps.SCORE_EACH_MESSAGE_SQL),
    (ps.unknown_word_rate, ps.UNKNOWN_WORD_RATE_SQL),
    (ps.top_words_per_job, ps.TOP_WORDS_PER_JOB_SQL),
    (ps.subreddit_sentiment, ps.SUBREDDIT_SENTIMENT_SQL),
    (ps.daily_sentiment, ps.DAILY_SENTIMENT_SQL),
    (ps.verdict_drivers, ps.VERDICT_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", PLANS, ids=[p[0].__name__ for p in PLANS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


# Labelled texts and job messages below are made up for the test.
TRAINING = [("The movie was GREAT!", 1), ("great fun, great cast.", 1), ("A dull movie", 0),
            ("dull  dull plot", 0), ("great", 2), (None, 1), ("ignored", None)]


@pytest.fixture
def small_lexicon(spark):
    texts = spark.createDataFrame(TRAINING, "text string, score int")
    return lex.train_lexicon(texts)


def test_golden_lexicon(small_lexicon):
    got = {r.word: (r.posCount, r.negCount) for r in small_lexicon.collect()}
    assert got == {"": (0, 1), "cast.": (1, 0), "dull": (0, 3), "fun": (1, 0),
                   "great": (3, 0), "movie": (1, 1), "plot": (0, 1)}
    assert dict(small_lexicon.dtypes) == {"word": "string", "posCount": "bigint", "negCount": "bigint"}


def test_golden_job_scores(spark, small_lexicon):
    messages = spark.createDataFrame(
        [("A", "Great movie!"), ("a", "great, but dull"), ("B", "Dull plot"), ("C", "movie"),
         ("D", "unseen words"), ("E", "great."), ("E", "x - y"), ("F", None)],
        "job_guid string, body string")
    got = {r.jobid: (r.score, r.results) for r in scoring.predict_sentiment(messages, small_lexicon).collect()}
    assert got == {"A": (3, 1), "B": (-4, 0), "C": (0, 1), "E": (-1, 0)}


def test_scores_are_64_bit(spark):
    lexicon = spark.createDataFrame([("w", 50_000, 0)], "word string, posCount bigint, negCount bigint")
    messages = spark.range(50_000).select(F.lit("J").alias("job_guid"), F.lit("w").alias("body"))
    row = scoring.predict_sentiment(messages, lexicon).first()
    assert (row.score, row.results) == (2_500_000_000, 1)


def test_lexicon_is_additive_and_label_swap_swaps(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/training_texts.parquet")
    whole = rows_of(lex.train_lexicon(texts))
    parts = lex.merge_lexicons(lex.train_lexicon(texts.where("text_id % 3 = 0")),
                               lex.train_lexicon(texts.where("text_id % 3 <> 0")))
    assert rows_of(parts) == whole
    swapped = texts.withColumn("score", F.when(F.col("score") == 1, 0)
                               .when(F.col("score") == 0, 1).otherwise(F.col("score")))
    flipped = lex.train_lexicon(swapped).select("word", F.col("negCount"), F.col("posCount"))
    assert rows_of(flipped) == whole


def test_swapping_counts_negates_scores(spark, sf001):
    lexicon = pl.training_lexicon(spark, sf001)
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    normal = {r.jobid: r.score for r in scoring.predict_sentiment(messages, lexicon).collect()}
    swapped_lex = lexicon.select("word", F.col("negCount").alias("posCount"),
                                 F.col("posCount").alias("negCount"))
    swapped = {r.jobid: r.score for r in scoring.predict_sentiment(messages, swapped_lex).collect()}
    assert swapped == {k: -v for k, v in normal.items()}


def test_message_scores_add_up_to_job_scores(spark, sf001):
    lexicon = pl.training_lexicon(spark, sf001)
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    per_job = {r.jobid: r.score for r in scoring.predict_sentiment(messages, lexicon).collect()}
    summed = (scoring.score_each_message(messages, lexicon).groupBy("jobid")
              .agg(F.sum("score").alias("s")).where("s IS NOT NULL"))
    assert {r.jobid: r.s for r in summed.collect()} == per_job


def test_scores_add_across_batches(spark, sf001):
    lexicon = pl.training_lexicon(spark, sf001)
    messages = spark.read.parquet(f"{sf001}/messages.parquet").withColumn("_h", F.rand(7))
    whole = {r.jobid: r.score for r in scoring.predict_sentiment(messages, lexicon).collect()}
    parts: dict[str, int] = {}
    for batch in (messages.where("_h < 0.5"), messages.where("_h >= 0.5")):
        for r in scoring.predict_sentiment(batch, lexicon).collect():
            parts[r.jobid] = parts.get(r.jobid, 0) + r.score
    assert parts == whole


def test_partitioning_does_not_change_results(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/training_texts.parquet")
    assert rows_of(lex.train_lexicon(texts.repartition(13))) == rows_of(lex.train_lexicon(texts.coalesce(1)))


def test_shared_texts_are_scored_like_each_jobs_own(spark):
    # Made-up comments of threads that several jobs hold.
    lexicon = spark.createDataFrame([("good", 3, 1), ("bad", 0, 5)], "word string, posCount long, negCount long")
    texts = spark.createDataFrame([("t", "good good"), ("t", "bad"), ("u", "good"), ("v", "unknown"), ("w", "bad")], "thread_id string, body string")
    holders = spark.createDataFrame([("j", "t"), ("j", "u"), ("K", "u"), ("k", "v"), ("m", "v")], "job_guid string, thread_id string")
    got = rows_of(scoring.predict_shared_sentiment(holders, texts, lexicon, "thread_id"))
    assert got == {("J", 1, 1): 1, ("K", 2, 1): 1}
    assert got == rows_of(scoring.predict_sentiment(holders.join(texts, "thread_id"), lexicon))
