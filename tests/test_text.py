"""The standard tokenizer: golden cases and agreement with its DuckDB statement."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from lexisense.functions.text import standard_tokens, tokens_sql

# Texts made up for the test, one per tokenizer rule.
CASES = [
    ("The movie was GREAT!", ["movie", "great"]),
    ("Good. Really good", ["good.", "really", "good"]),
    ("Good. Really  good!", ["good.", "really", "", "good"]),
    ("don't re-watch", ["dont", "rewatch"]),
    ("it is.", ["it", "is."]),
    ("I is a the was", []),
    ("x  y", ["x", "", "y"]),
    ("x - y", ["x", "", "y"]),
    (" x", ["", "x"]),
    ("x  ", ["x"]),
    ("", [""]),
    ("!!!", [""]),
    ("! !", []),
    ("   ", []),
    ("x\ny\tz", ["x\ny\tz"]),
    ("¿Qué? “ok”", ["¿qué", "“ok”"]),
    ("a\\b [c] {d} ~e~ ^f_ `g` |h| @i# $j% &k* (l) +m= <n> ;o: \"p\" 'q' /r?", [
        "ab", "c", "d", "e", "f", "g", "h", "j", "k", "l", "m", "n", "o", "p", "q", "r"]),
    ("Digits 42 and 3.14 stay", ["digits", "42", "and", "3.14", "stay"]),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_standard_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(standard_tokens(F.col("t")).alias("w")).first()["w"]
    assert got == expected


def test_duckdb_statement_agrees():
    con = duckdb.connect()
    for text, expected in CASES:
        got = con.execute(f"SELECT {tokens_sql('$1::VARCHAR')}", [text]).fetchone()[0]
        assert got == expected, text
