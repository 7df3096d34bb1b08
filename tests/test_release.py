"""Releasing the best lexicon."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, rows_of
from lexisense.operators import lexicon as lex
from lexisense.operators import lexicon_choice
from lexisense.plans import lexicon, release, reviews, scoring
from lexisense.sources.stored import read_stored


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_the_best_lexicon_is_published(spark, request, tmp_dir, tables):
    data_dir = request.getfixturevalue(tables)
    path, rejects = os.path.join(tmp_dir, "lexicon"), os.path.join(tmp_dir, "rejects")
    report = release.release_lexicon(spark, data_dir, path, rejects)
    assert_matches_sql(report, data_dir, release.RELEASE_LEXICON_SQL)
    texts, rated = lexicon.train_lexicon(spark, data_dir), reviews.train_lexicon_from_reviews(spark, data_dir)
    best = {"texts": texts, "reviews": rated, "both": lex.merge_lexicons(texts, rated)}[report.where("chosen").first()["candidate"]]
    assert rows_of(read_stored(spark, path)) == rows_of(best)
    assert rows_of(read_stored(spark, rejects)) == rows_of(reviews.review_rejects(spark, data_dir))
    # A release that stopped before its end changes nothing for the scorer.
    before = rows_of(scoring.predict_sentiment(spark, data_dir, lexicon_path=path))
    release.release_lexicon(spark, data_dir, path, rejects)
    os.remove(f"{path}/version=1/_SUCCESS")
    assert rows_of(scoring.predict_sentiment(spark, data_dir, lexicon_path=path)) == before


def test_texts_are_not_judged_by_themselves(spark):
    # Each made-up text has words of its own: only the reviews know anything about it.
    texts = spark.createDataFrame([(i, f"word{i + 4}", i % 2) for i in range(-4, 8)] + [(9, None, 1), (10, "word1", 2)],
                                  "text_id bigint, text string, score int")
    rated = texts.where("text_id < 4 AND text IS NOT NULL").select(
        F.col("text").alias("word"), F.col("score").cast("bigint").alias("posCount"),
        (1 - F.col("score")).cast("bigint").alias("negCount"))
    words = lexicon_choice.words_by_part(texts, rated)
    found = {r["candidate"]: r for r in lexicon_choice.compare_lexicons(texts, words).collect()}
    assert found["texts"]["balanced_accuracy"] == 0 and found["reviews"]["balanced_accuracy"] > 0
    assert found["reviews"]["chosen"] and not found["both"]["chosen"]
    none = lexicon_choice.compare_lexicons(texts.limit(0), lexicon_choice.words_by_part(texts.limit(0), rated.limit(0)))
    assert [(r["words"], r["balanced_accuracy"], r["chosen"]) for r in none.collect()] == [
        (0, None, True), (0, None, False), (0, None, False)]
