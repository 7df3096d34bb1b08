"""Small operators: file reading, caps, lookups, distinct, unions, truncation, job filters."""

from __future__ import annotations

import datetime as dt
import os

from table_checks import rows_of
from lexisense.operators import scoring
from lexisense.operators import tables as ops
from lexisense.plans import scoring as ps
from lexisense.sources import reviews as src
from lexisense.sources.stored import StoredTable, truncate_table


def test_review_files_and_caps(spark, tmp_dir):
    path = os.path.join(tmp_dir, "reviews.jsonl")
    with open(path, "w", encoding="utf-8") as out:
        # Review lines made up for the test.
        out.write('{"overall": 5.0, "reviewText": "great"}\n')
        out.write('{"overall": 1.0, "reviewText": "awful"}\n')
        out.write('not json\n')
    lines = src.read_review_files(spark, path)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == sorted(
        r.line_no for r in lines.collect())
    tagged = src.tag_loadable(lines)
    assert {r.review_text for r in src.loaded_rows(tagged).collect()} == {"great", "awful"}
    assert [r.reason for r in src.rejected_rows(tagged).collect()] == ["malformed"]
    ids = sorted(r.line_no for r in lines.collect())
    assert src.cap_lines(lines, ids[1], None).count() == 2
    assert src.cap_lines(lines, None, ids[0]).count() == 1


def test_lines_are_numbered_by_place_however_files_are_split(spark, tmp_dir):
    # Lines made up for the test; the later file is the larger one.
    texts = [f"line {i} " + "x" * (i % 50) for i in range(900)]
    texts[5] = ""
    for name, part in (("a.jsonl", texts[:100]), ("b.jsonl", texts[100:])):
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as out:
            out.write("".join(t + "\n" for t in part))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("2000", "9999", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = src.read_review_files(spark, tmp_dir).orderBy("line_no").collect()
            assert [(r.line_no, r.line) for r in rows] == list(enumerate(texts))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lookup_distinct_union_truncate(spark, tmp_dir):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    assert rows_of(ops.lookup_by_value(df, "k", "a' OR '1'='1")) == rows_of(df.limit(0))
    assert ops.lookup_by_value(df, "k", "a").count() == 2
    assert ops.distinct_rows(df).count() == 2
    assert ops.union_batches(df, df, df.limit(1)).count() == 7
    path = os.path.join(tmp_dir, "t")
    StoredTable(spark, path).replace(df)
    empty = truncate_table(spark, path)
    assert empty.count() == 0 and empty.schema == df.schema


def test_scoring_some_jobs(spark, sf001):
    every = {r.jobid: r for r in ps.predict_sentiment(spark, sf001).collect()}
    some = sorted(every)[:2]
    picked = {r.jobid: r for r in ps.predict_sentiment(spark, sf001, job_ids=[s.lower() for s in some]).collect()}
    assert picked == {k: every[k] for k in some}
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    assert scoring.filter_jobs(messages, []).count() == 0
