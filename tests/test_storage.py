"""Persisting results: every writer converges when rerun."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from lexisense.operators import lexicon as lex
from lexisense.plans import lexicon as pl
from lexisense.plans import storage
from lexisense.sources.tables import read_table


def _twice(fn):
    first = rows_of(fn())
    second = rows_of(fn())
    assert first == second
    return first


def test_lexicon_and_verdicts_are_replaced(spark, sf001, tmp_dir):
    lexicon_path = os.path.join(tmp_dir, "lexicon")
    got = _twice(lambda: storage.store_lexicon(spark, sf001, lexicon_path))
    assert got == rows_of(pl.train_lexicon(spark, sf001))
    results_path = os.path.join(tmp_dir, "results")
    table = _twice(lambda: storage.store_verdicts(spark, sf001, results_path).select("jobid", "results"))
    assert sum(table.values()) == len({k[0] for k in table})


def test_reviews_jobs_and_statuses(spark, sf001, tmp_dir):
    reviews = _twice(lambda: storage.store_reviews(spark, sf001, os.path.join(tmp_dir, "reviews"),
                                                    os.path.join(tmp_dir, "rejects")))
    assert len({r[0] for r in reviews}) == sum(reviews.values())
    registry = os.path.join(tmp_dir, "registry")
    jobs = _twice(lambda: storage.store_registered_jobs(spark, sf001, registry,
                                                         os.path.join(tmp_dir, "rejected")))
    assert len({r[0] for r in jobs}) == sum(jobs.values())
    status_registry = os.path.join(tmp_dir, "status_registry")
    updated = _twice(lambda: storage.apply_status_updates(spark, sf001, status_registry))
    assert sum(updated.values()) == read_table(spark, sf001, "jobs").count()  # also jobs without an update


def test_keyed_merges_and_exports(spark, sf001, tmp_dir):
    comments = _twice(lambda: storage.store_clean_comments(spark, sf001, os.path.join(tmp_dir, "c")))
    assert len({r[0] for r in comments}) == sum(comments.values())
    results = _twice(lambda: storage.store_current_results(spark, sf001, os.path.join(tmp_dir, "r")))
    assert len({r[0] for r in results}) == sum(results.values())
    _twice(lambda: storage.store_deduped_messages(spark, sf001, os.path.join(tmp_dir, "m")))
    storage.export_scores(spark, sf001, os.path.join(tmp_dir, "scores"))
    with pytest.raises(Exception):
        storage.export_scores(spark, sf001, os.path.join(tmp_dir, "scores"))
    storage.export_field_filtered_lines(spark, sf001, os.path.join(tmp_dir, "lines"))
    assert spark.read.text(os.path.join(tmp_dir, "lines")).count() > 0
    storage.export_csv_table(spark, sf001, os.path.join(tmp_dir, "csv"))


def test_lexicon_increment_applied_once(spark, sf001, tmp_dir):
    texts = read_table(spark, sf001, "training_texts")
    lexicon_path = os.path.join(tmp_dir, "lexicon")
    even = texts.where(F.col("text_id") % 2 == 0)
    odd = texts.where(F.col("text_id") % 2 != 0)
    assert storage.apply_lexicon_increment(even, lexicon_path)
    assert storage.apply_lexicon_increment(odd, lexicon_path)
    assert not storage.apply_lexicon_increment(odd.repartition(3), lexicon_path)
    assert rows_of(storage.stored_lexicon(spark, lexicon_path)) == rows_of(lex.train_lexicon(texts))
