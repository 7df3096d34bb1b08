"""Review parsing, loading and review-based reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, rows_of
from lexisense.plans import reviews as pr
from lexisense.sources import reviews as src

PLANS = [
    (pr.parse_reviews_tolerant, pr.PARSE_REVIEWS_TOLERANT_SQL),
    (pr.load_reviews, pr.LOAD_REVIEWS_SQL),
    (pr.train_lexicon_from_reviews, pr.TRAIN_LEXICON_FROM_REVIEWS_SQL),
    (pr.dedupe_reviews, pr.DEDUPE_REVIEWS_SQL),
    (pr.preview_reviews, pr.PREVIEW_REVIEWS_SQL),
    (pr.review_rating_agreement, pr.REVIEW_RATING_AGREEMENT_SQL),
    (pr.review_product_sentiment, pr.REVIEW_PRODUCT_SENTIMENT_SQL),
    (pr.lexicon_diff, pr.LEXICON_DIFF_SQL),
    (pr.review_rejects, pr.REVIEW_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", PLANS, ids=[p[0].__name__ for p in PLANS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


# Review lines made up for the test, one per parsing case.
LINES = [
    (1, '{"overall": 5.0, "reviewText": "Great!"}'),
    (2, '  {"overall": 4, "reviewText": ""}  '),
    (3, '{"overall": "4.0", "reviewText": "string rating"}'),
    (4, '{"overall": 2.0}'),
    (5, '{"reviewText": "no rating"}'),
    (6, '{"overall": 1.0, "reviewText": null}'),
    (7, '{"overall": 1.0, "reviewText": "truncated'),
    (8, '[1, 2]'),
    (9, '{"overall": 3.0, "reviewText": "x"} trailing'),
    (10, '{"overall": 3.0, "reviewText": "caf\\u00e9"}'),
    (11, '{"overall": 2.0, "reviewText": 7}'),
    (12, '{"overall": 1.0, "reviewText": "' + "y" * 8000 + '"}'),
    (13, '{"overall": 1.0, "reviewText": "' + "y" * 8001 + '"}'),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_tolerant_parse_cases(lines):
    got = {r.line_no: (r.overall, r.review_text, r.reason)
           for r in src.parse_review_lines(lines).collect()}
    assert got[1] == (5.0, "Great!", None)
    assert got[2] == (4.0, "", None)
    assert got[3] == (None, "string rating", None)
    assert got[4] == (2.0, None, "missing_key")
    assert got[5] == (None, "no rating", "missing_key")
    assert got[6] == (1.0, None, None)
    assert got[7] == (None, None, "malformed")
    assert got[8] == (None, None, "malformed")
    assert got[9] == (None, None, "malformed")
    assert got[10] == (3.0, "café", None)
    assert got[11] == (2.0, None, None)


def test_load_splits_good_rejected_and_dropped(lines):
    tagged = src.tag_loadable(lines)
    loaded = {r.line_no for r in src.loaded_rows(tagged).collect()}
    rejected = {r.line_no: r.reason for r in src.rejected_rows(tagged).collect()}
    assert loaded == {1, 2, 10, 12}
    assert rejected == {3: "overall_not_number", 4: "missing_key", 5: "missing_key",
                        7: "malformed", 8: "malformed", 9: "malformed", 11: "text_not_string"}
    # 6 (null text) and 13 (over 8,000 characters) are dropped without a reject row.


def test_sample_is_stratified_and_repeatable(spark, sf001):
    loaded = pr.loaded_reviews(spark, sf001)
    sizes = {r.overall: r.n for r in loaded.groupBy("overall").agg(F.count("*").alias("n")).collect()}
    fractions = {1.0: 0.5, 5.0: 0.05}
    sample = pr.sample_reviews_by_rating(spark, sf001, fractions=fractions, seed=7)
    got = {r.overall: r.n for r in sample.groupBy("overall").agg(F.count("*").alias("n")).collect()}
    for rating, n in sizes.items():
        f = fractions.get(rating, 0.1)
        assert abs(got.get(rating, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    again = pr.sample_reviews_by_rating(spark, sf001, fractions=fractions, seed=7)
    assert rows_of(sample) == rows_of(again)
    assert rows_of(sample) <= rows_of(loaded.select("line_no", "overall", "review_text"))
    other = pr.sample_reviews_by_rating(spark, sf001, fractions=fractions, seed=8)
    assert rows_of(other) != rows_of(sample)


def test_text_after_the_object_is_malformed(spark):
    # Made-up damage: each line but the first two holds more than one JSON object.
    good = '{"overall": 5.0, "reviewText": "fine"}'
    lines = [good, good + "  ", good + " {}", good + "}", good + " x }", good + ", {}", good + "] [1", "[" + good + "]", ""]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    reasons = {r.line_no: r.reason for r in src.parse_review_lines(table).collect()}
    assert reasons == {i: None if i < 2 else "malformed" for i in range(len(lines))}
