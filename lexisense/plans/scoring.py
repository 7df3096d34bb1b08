"""Scoring jobs: job verdicts and per-message, per-community and per-day scores.

Every job scores against the lexicon trained from ``training_texts``. Each
``*_SQL`` constant is the DuckDB statement of the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.functions.scalars import utc_day
from lexisense.functions.text import tokens_sql
from lexisense.operators import scoring
from lexisense.operators.ranking import top_k_per_group
from lexisense.plans.lexicon import TRAINING_LEXICON_SQL, training_lexicon
from lexisense.sources.stored import read_stored
from lexisense.sources.tables import read_table

_BODY_TOKENS = tokens_sql("body")

# Per job and word, the occurrences n.
JOB_WORD_COUNTS_SQL = f"""
SELECT jobid, word, count(*) AS n
FROM (SELECT upper(job_guid) AS jobid, unnest({_BODY_TOKENS}) AS word FROM messages)
GROUP BY jobid, word"""

# Every message scored alone; r numbers the rows so that copies stay apart.
MESSAGE_SCORES_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}),
m AS (SELECT row_number() OVER () AS r, upper(job_guid) AS jobid, * FROM messages),
w AS (SELECT r, unnest({_BODY_TOKENS}) AS word FROM m),
s AS (SELECT r, CAST(sum("posCount" - "negCount") AS BIGINT) AS msg_score
      FROM w JOIN lex USING (word) GROUP BY r)
SELECT m.*, s.msg_score FROM m LEFT JOIN s USING (r)"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def job_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in every job's messages."""
    return scoring.job_word_counts(_messages(spark, data_dir))


def predict_sentiment(spark: SparkSession, data_dir: str, job_ids: list[str] | None = None,
                      lexicon_path: str | None = None) -> DataFrame:
    """One verdict per job from its stored messages: jobid, score, results.

    All jobs are scored in one plan; ``job_ids`` restricts it to some jobs. The lexicon
    is the stored one at ``lexicon_path``, or else trained from the labelled texts.
    """
    messages = _messages(spark, data_dir)
    if job_ids is not None:
        messages = scoring.filter_jobs(messages, job_ids)
    lexicon = read_stored(spark, lexicon_path) if lexicon_path else training_lexicon(spark, data_dir)
    return scoring.predict_sentiment(messages, lexicon)


PREDICT_SENTIMENT_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}), c AS ({JOB_WORD_COUNTS_SQL})
SELECT jobid, CAST(sum(n * ("posCount" - "negCount")) AS BIGINT) AS score,
       CAST(CASE WHEN sum(n * ("posCount" - "negCount")) >= 0 THEN 1 ELSE 0 END AS INTEGER) AS results
FROM c JOIN lex USING (word) GROUP BY jobid"""


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job word the lexicon knows, with counts and contribution to the score."""
    counts = scoring.job_word_counts(_messages(spark, data_dir))
    return scoring.match_lexicon(counts, training_lexicon(spark, data_dir), ["jobid"])


MATCH_LEXICON_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}), c AS ({JOB_WORD_COUNTS_SQL})
SELECT jobid, word, n, "posCount", "negCount",
       CAST(n * ("posCount" - "negCount") AS BIGINT) AS contribution
FROM c JOIN lex USING (word)"""


def score_each_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message scored alone: jobid, permalink, created, score, verdict."""
    return scoring.score_each_message(_messages(spark, data_dir), training_lexicon(spark, data_dir))


SCORE_EACH_MESSAGE_SQL = f"""
SELECT jobid, permalink, created, msg_score AS score,
       CAST(CASE WHEN msg_score >= 0 THEN 1 WHEN msg_score < 0 THEN 0 END AS INTEGER) AS verdict
FROM ({MESSAGE_SCORES_SQL})"""


def unknown_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: tokens, known tokens, distinct words and the share the lexicon lacks."""
    counts = scoring.job_word_counts(_messages(spark, data_dir))
    cov = scoring.coverage(counts, training_lexicon(spark, data_dir), ["jobid"])
    return cov.select("jobid", "tokens", "known", "distinct_words", "unknown_rate")


UNKNOWN_WORD_RATE_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}), c AS ({JOB_WORD_COUNTS_SQL})
SELECT jobid, CAST(sum(n) AS BIGINT) AS tokens,
       CAST(coalesce(sum(n) FILTER (WHERE lex.word IS NOT NULL), 0) AS BIGINT) AS known,
       count(*) AS distinct_words,
       1 - coalesce(sum(n) FILTER (WHERE lex.word IS NOT NULL), 0) / sum(n) AS unknown_rate
FROM c LEFT JOIN lex USING (word) GROUP BY jobid"""


def top_words_per_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each job's k most frequent words, by count then word."""
    counts = scoring.job_word_counts(_messages(spark, data_dir))
    ranked = top_k_per_group(counts, ["jobid"], [F.col("n").desc(), F.col("word").asc()], k,
                             split_col="word")
    return ranked.select("jobid", "rank", "word", "n")


TOP_WORDS_PER_JOB_SQL = f"""
SELECT jobid, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY jobid ORDER BY n DESC, word) AS rank
  FROM ({JOB_WORD_COUNTS_SQL})) WHERE rank <= 10"""


def subreddit_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's stored messages scored as one body of text."""
    messages = _messages(spark, data_dir)
    communities = messages.groupBy("subreddit_name_prefixed").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(scoring.job_key(F.col("job_guid"))).alias("jobs"))
    scored = scoring.attach_group_scores(communities, messages, training_lexicon(spark, data_dir),
                                         "body", ["subreddit_name_prefixed"])
    return scored.withColumn("verdict", scoring.verdict(F.col("score")))


SUBREDDIT_SENTIMENT_SQL = f"""
SELECT subreddit_name_prefixed, count(*) AS messages, count(DISTINCT jobid) AS jobs,
       CAST(sum(msg_score) AS BIGINT) AS score,
       CAST(CASE WHEN sum(msg_score) >= 0 THEN 1 WHEN sum(msg_score) < 0 THEN 0 END AS INTEGER) AS verdict
FROM ({MESSAGE_SCORES_SQL}) GROUP BY subreddit_name_prefixed"""


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's lexicon score per UTC day of message creation."""
    keys = ["subreddit_name_prefixed", "day"]
    messages = _messages(spark, data_dir).withColumn("day", utc_day(F.col("created")))
    days = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"))
    scored = scoring.attach_group_scores(days, messages, training_lexicon(spark, data_dir), "body", keys)
    return scored.withColumn("verdict", scoring.verdict(F.col("score")))


DAILY_SENTIMENT_SQL = f"""
SELECT subreddit_name_prefixed, CAST(created AS DATE) AS day, count(*) AS messages,
       CAST(sum(msg_score) AS BIGINT) AS score,
       CAST(CASE WHEN sum(msg_score) >= 0 THEN 1 WHEN sum(msg_score) < 0 THEN 0 END AS INTEGER) AS verdict
FROM ({MESSAGE_SCORES_SQL}) GROUP BY subreddit_name_prefixed, CAST(created AS DATE)"""



def verdict_drivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per job, the k words pushing its score up most and the k pushing it down most.

    side 'positive': words with contribution > 0, largest first; side
    'negative': contribution < 0, most negative first; ties by word. Explains
    a verdict without reading the messages.
    """
    counts = scoring.job_word_counts(_messages(spark, data_dir))
    matched = scoring.match_lexicon(counts, training_lexicon(spark, data_dir), ["jobid"])
    cols = ["jobid", "side", "rank", "word", "n", "contribution"]
    up = top_k_per_group(matched.where(F.col("contribution") > 0), ["jobid"],
                         [F.col("contribution").desc(), F.col("word").asc()], k, split_col="word")
    down = top_k_per_group(matched.where(F.col("contribution") < 0), ["jobid"],
                           [F.col("contribution").asc(), F.col("word").asc()], k, split_col="word")
    return (up.withColumn("side", F.lit("positive")).select(*cols)
            .unionByName(down.withColumn("side", F.lit("negative")).select(*cols)))


VERDICT_DRIVERS_SQL = f"""
WITH m AS ({MATCH_LEXICON_SQL})
SELECT jobid, side, CAST(rank AS INTEGER) AS rank, word, n, contribution FROM (
  SELECT jobid, 'positive' AS side, word, n, contribution,
         row_number() OVER (PARTITION BY jobid ORDER BY contribution DESC, word) AS rank
  FROM m WHERE contribution > 0
  UNION ALL
  SELECT jobid, 'negative' AS side, word, n, contribution,
         row_number() OVER (PARTITION BY jobid ORDER BY contribution ASC, word) AS rank
  FROM m WHERE contribution < 0)
WHERE rank <= 10"""
