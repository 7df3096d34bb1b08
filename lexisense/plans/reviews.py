"""Review jobs: parse and load the export, train a lexicon from ratings, and
check lexicon verdicts against star ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.functions.text import tokens_sql
from lexisense.operators import lexicon as lex
from lexisense.operators import scoring
from lexisense.plans.lexicon import TRAINING_LEXICON_SQL, lexicon_sql, training_lexicon
from lexisense.sources import reviews as src
from lexisense.sources.tables import read_table

# Ratings at or above this are positive, at or below NEGATIVE_AT_MOST negative.
POSITIVE_AT_LEAST = 4.0
NEGATIVE_AT_MOST = 2.0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def loaded_reviews(spark: SparkSession, data_dir: str, review_source: str | None = None,
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The clean review rows of the export: line_no, overall, review_text, review_source."""
    return src.loaded_rows(src.tag_loadable(_lines(spark, data_dir), review_source, extra_keys))


def parse_reviews_tolerant(spark: SparkSession, data_dir: str,
                           review_source: str = "reviews") -> DataFrame:
    """Every line with its rating, text, source tag and reason (null when good)."""
    return src.parse_review_lines(_lines(spark, data_dir), review_source)


# Per line: whether it is one JSON object, and the JSON types of its two keys.
_PARSED_LINES_SQL = """
SELECT line_no, line, obj,
       CASE WHEN obj THEN json_type(line, '$.overall') END AS ot,
       CASE WHEN obj THEN json_type(line, '$.reviewText') END AS tt
FROM (SELECT line_no, line,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
      FROM review_lines)"""

_OVERALL_SQL = ("CASE WHEN ot IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
                "THEN CAST(json_extract(line, '$.overall') AS DOUBLE) END")
_TEXT_SQL = "CASE WHEN tt = 'VARCHAR' THEN json_extract_string(line, '$.reviewText') END"

PARSE_REVIEWS_TOLERANT_SQL = f"""
SELECT line_no, {_OVERALL_SQL} AS overall, {_TEXT_SQL} AS review_text,
       'reviews' AS review_source,
       CASE WHEN NOT obj THEN 'malformed' WHEN ot IS NULL OR tt IS NULL THEN 'missing_key' END AS reason
FROM ({_PARSED_LINES_SQL})"""

# The clean review table, with the product code for product reports.
_LOADED_SQL = f"""
SELECT line_no, {_OVERALL_SQL} AS overall, {_TEXT_SQL} AS review_text,
       CAST(NULL AS VARCHAR) AS review_source,
       CASE WHEN obj AND json_type(line, '$.asin') = 'VARCHAR'
            THEN json_extract_string(line, '$.asin') END AS asin
FROM ({_PARSED_LINES_SQL})
WHERE obj AND ot IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND tt = 'VARCHAR'
  AND length(json_extract_string(line, '$.reviewText')) <= 8000"""


def load_reviews(spark: SparkSession, data_dir: str, review_source: str | None = None) -> DataFrame:
    """The clean review table: one row per loadable line."""
    return loaded_reviews(spark, data_dir, review_source).select(
        "line_no", "overall", "review_text", "review_source")


LOAD_REVIEWS_SQL = f"SELECT line_no, overall, review_text, review_source FROM ({_LOADED_SQL})"


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined lines of the export: line_no, reason."""
    return src.rejected_rows(src.tag_loadable(_lines(spark, data_dir)))


def rating_label(overall: Column, positive_at_least: float = POSITIVE_AT_LEAST,
                 negative_at_most: float = NEGATIVE_AT_MOST) -> Column:
    """1 for a high rating, 0 for a low one, null (unused) in between."""
    return (F.when(overall >= positive_at_least, F.lit(1))
            .when(overall <= negative_at_most, F.lit(0)).cast("int"))


def review_lexicon(spark: SparkSession, data_dir: str,
                   positive_at_least: float = POSITIVE_AT_LEAST,
                   negative_at_most: float = NEGATIVE_AT_MOST) -> DataFrame:
    """The lexicon trained from loaded reviews labelled by their rating."""
    return rated_lexicon(loaded_reviews(spark, data_dir), positive_at_least, negative_at_most)


def rated_lexicon(reviews: DataFrame, positive_at_least: float = POSITIVE_AT_LEAST,
                  negative_at_most: float = NEGATIVE_AT_MOST) -> DataFrame:
    """The lexicon of ``reviews`` (overall, review_text), labelled by their rating."""
    labelled = reviews.select("review_text", rating_label(
        F.col("overall"), positive_at_least, negative_at_most).alias("label"))
    return lex.train_lexicon(labelled, "review_text", "label")


def train_lexicon_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review export, label reviews by rating and train a lexicon."""
    return review_lexicon(spark, data_dir)


_REVIEW_LEXICON_SQL = lexicon_sql(
    f"(SELECT review_text, CASE WHEN overall >= 4.0 THEN 1 WHEN overall <= 2.0 THEN 0 END AS label "
    f"FROM ({_LOADED_SQL}))", "review_text", "label")
TRAIN_LEXICON_FROM_REVIEWS_SQL = _REVIEW_LEXICON_SQL


def load_review_files(spark: SparkSession, folder: str, review_source: str | None = None) -> DataFrame:
    """The clean review rows of a folder of JSON-lines files, numbered by their place."""
    return src.loaded_rows(src.tag_loadable(src.read_review_files(spark, folder), review_source))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (rating, text) pairs of the loaded reviews, with copies and first line."""
    return (loaded_reviews(spark, data_dir)
            .groupBy("overall", "review_text")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")))


DEDUPE_REVIEWS_SQL = f"""
SELECT overall, review_text, count(*) AS copies, min(line_no) AS first_line_no
FROM ({_LOADED_SQL}) GROUP BY overall, review_text"""


def preview_reviews(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n loaded reviews with the smallest line numbers (a bounded top-n)."""
    return (loaded_reviews(spark, data_dir).select("line_no", "overall", "review_text")
            .orderBy("line_no").limit(n))


PREVIEW_REVIEWS_SQL = f"""
SELECT line_no, overall, review_text FROM ({_LOADED_SQL}) ORDER BY line_no LIMIT 100"""


def sample_reviews_by_rating(spark: SparkSession, data_dir: str,
                             fractions: dict[float, float] | None = None,
                             default_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable stratified sample of loaded reviews: a fraction per star rating.

    Each row is drawn on its own from a hash of (seed, line_no), so the sample
    depends only on the seed and the rows, never on partitioning or order.
    """
    reviews = loaded_reviews(spark, data_dir).select("line_no", "overall", "review_text")
    fraction: Column = F.lit(default_fraction)
    for rating, f in sorted((fractions or {}).items()):
        fraction = F.when(F.col("overall") == F.lit(rating), F.lit(f)).otherwise(fraction)
    bits = F.xxhash64(F.lit(seed), F.col("line_no")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    draw = bits.cast("double") / F.lit(float(2 ** 63))
    return reviews.where(draw < fraction)


def review_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating: reviews, scored reviews, positive verdicts and their share."""
    scored = scoring.score_rows(loaded_reviews(spark, data_dir), training_lexicon(spark, data_dir),
                                "review_text", ["overall"])
    agg = scored.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("score").alias("scored"),
        F.count_if(F.col("score") >= 0).alias("positive"))
    share = F.when(F.col("scored") > 0, F.col("positive").cast("double") / F.col("scored"))
    return agg.withColumn("positive_share", share)


# Every loaded review scored alone; r numbers the rows so that copies stay apart.
_REVIEW_SCORES_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}),
m AS (SELECT row_number() OVER () AS r, * FROM ({_LOADED_SQL})),
w AS (SELECT r, unnest({tokens_sql('review_text')}) AS word FROM m),
s AS (SELECT r, CAST(sum("posCount" - "negCount") AS BIGINT) AS review_score
      FROM w JOIN lex USING (word) GROUP BY r)
SELECT m.*, s.review_score FROM m LEFT JOIN s USING (r)"""

REVIEW_RATING_AGREEMENT_SQL = f"""
SELECT overall, count(*) AS reviews, count(review_score) AS scored,
       count(*) FILTER (WHERE review_score >= 0) AS positive,
       CASE WHEN count(review_score) > 0
            THEN (count(*) FILTER (WHERE review_score >= 0)) / count(review_score) END AS positive_share
FROM ({_REVIEW_SCORES_SQL}) GROUP BY overall"""


def review_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review count, mean rating, summed lexicon score and verdict."""
    reviews = loaded_reviews(spark, data_dir, extra_keys=("asin",)).where(F.col("asin").isNotNull())
    products = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"),
                                           F.avg("overall").alias("avg_overall"))
    scored = scoring.attach_group_scores(products, reviews, training_lexicon(spark, data_dir),
                                         "review_text", ["asin"])
    return scored.withColumn("verdict", scoring.verdict(F.col("score")))


REVIEW_PRODUCT_SENTIMENT_SQL = f"""
SELECT asin, count(*) AS reviews, avg(overall) AS avg_overall,
       CAST(sum(review_score) AS BIGINT) AS score,
       CAST(CASE WHEN sum(review_score) >= 0 THEN 1 WHEN sum(review_score) < 0 THEN 0 END AS INTEGER) AS verdict
FROM ({_REVIEW_SCORES_SQL}) WHERE asin IS NOT NULL GROUP BY asin"""


def lexicon_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word by word, the text-trained lexicon against the review-trained one.

    A union and one aggregation per word instead of a full outer join.
    """
    a = training_lexicon(spark, data_dir).select(
        "word", F.col("posCount").alias("pos_a"), F.col("negCount").alias("neg_a"),
        F.lit(0).cast("bigint").alias("pos_b"), F.lit(0).cast("bigint").alias("neg_b"),
        F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
    b = review_lexicon(spark, data_dir).select(
        "word", F.lit(0).cast("bigint").alias("pos_a"), F.lit(0).cast("bigint").alias("neg_a"),
        F.col("posCount").alias("pos_b"), F.col("negCount").alias("neg_b"),
        F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    merged = a.unionByName(b).groupBy("word").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("pos_a", "neg_a", "pos_b", "neg_b")],
        F.bool_or("in_a").alias("in_a"), F.bool_or("in_b").alias("in_b"))
    sign_a = F.signum(F.col("pos_a") - F.col("neg_a"))
    sign_b = F.signum(F.col("pos_b") - F.col("neg_b"))
    status = (F.when(~F.col("in_b"), F.lit("only_texts"))
              .when(~F.col("in_a"), F.lit("only_reviews"))
              .when(sign_a == sign_b, F.lit("agree"))
              .otherwise(F.lit("disagree")))
    return merged.select("word", "pos_a", "neg_a", "pos_b", "neg_b", status.alias("status"))


LEXICON_DIFF_SQL = f"""
WITH a AS ({TRAINING_LEXICON_SQL}), b AS ({_REVIEW_LEXICON_SQL})
SELECT coalesce(a.word, b.word) AS word,
       coalesce(a."posCount", 0) AS pos_a, coalesce(a."negCount", 0) AS neg_a,
       coalesce(b."posCount", 0) AS pos_b, coalesce(b."negCount", 0) AS neg_b,
       CASE WHEN b.word IS NULL THEN 'only_texts' WHEN a.word IS NULL THEN 'only_reviews'
            WHEN sign(a."posCount" - a."negCount") = sign(b."posCount" - b."negCount") THEN 'agree'
            ELSE 'disagree' END AS status
FROM a FULL OUTER JOIN b ON a.word = b.word"""


REVIEW_REJECTS_SQL = f"""
SELECT line_no,
       CASE WHEN NOT obj THEN 'malformed'
            WHEN ot IS NULL OR tt IS NULL THEN 'missing_key'
            WHEN ot NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'overall_not_number'
            ELSE 'text_not_string' END AS reason
FROM ({_PARSED_LINES_SQL})
WHERE NOT obj OR ot IS NULL OR tt IS NULL OR ot NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
   OR tt NOT IN ('VARCHAR', 'NULL')"""
