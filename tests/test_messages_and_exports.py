"""Stored-message reports, export lines, holdout accuracy and approximate reports."""

from __future__ import annotations

import csv
import io

import pytest

from table_checks import assert_matches_sql, duck
from lexisense.functions.text import tokens_sql
from lexisense.plans import exports as pe
from lexisense.plans import lexicon as pl
from lexisense.plans import messages as pm

PLANS = [
    (pm.duplicate_messages, pm.DUPLICATE_MESSAGES_SQL),
    (pm.dedupe_messages, pm.DEDUPE_MESSAGES_SQL),
    (pm.job_message_stats, pm.JOB_MESSAGE_STATS_SQL),
    (pe.text_field_filter, pe.TEXT_FIELD_FILTER_SQL),
    (pl.lexicon_holdout_accuracy, pl.LEXICON_HOLDOUT_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", PLANS, ids=[p[0].__name__ for p in PLANS])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_csv_to_table_matches_python_csv(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r.line_no: tuple(r)[1:] for r in pe.csv_to_table(spark, data_dir).collect()}
    lines = duck(data_dir).execute("SELECT line_no, line FROM comment_export_lines").fetchall()
    expected = {}
    for line_no, line in lines:
        if line == pe.EXPORT_HEADER:
            continue
        fields = next(csv.reader(io.StringIO(line)))
        fields = [None if f == "" else f for f in fields][:10]
        expected[line_no] = tuple(fields + [None] * (10 - len(fields)))
    assert got == expected


def _exact_word_counts(data_dir):
    sql = f"SELECT upper(job_guid) AS jobid, unnest({tokens_sql('body')}) AS word FROM messages"
    return duck(data_dir).execute(sql).fetchall()


def test_quoted_empty_field_is_no_null(spark, tmp_dir):
    # Made up: one record with an unquoted and a quoted empty field.
    line = 'c1,t1,,1,2,3,,0,1.5,""'
    table = spark.createDataFrame([(1, line)], "line_no bigint, line string")
    table.write.parquet(f"{tmp_dir}/comment_export_lines.parquet")
    row = pe.csv_to_table(spark, tmp_dir).first()
    assert row["author"] is None and row["gilded"] is None and row["body"] == ""
