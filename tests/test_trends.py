"""Topic trends and subtotals against SQL and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from lexisense.operators.phrases import find_phrases
from lexisense.operators.ranking import running_within_groups
from lexisense.plans import jobs, lexicon


def test_phrases_equal_brute_force(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choices("ab é", k=draw.randint(0, 30))) for _ in range(150)] + [None, "", "x"]
    phrases = sorted({"".join(draw.choices("ab é", k=draw.randint(0, 9))) for _ in range(120)} | {"", "no match here"})
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    asked = spark.createDataFrame([(p,) for p in phrases] + [(None,)], "phrase string")
    found = find_phrases(table, asked, "text", "phrase")
    assert dict(rows_of(found.select("id", "phrase"))) == {
        (i, p): 1 for i, text in enumerate(texts) if text is not None for p in phrases if p in text}
    assert find_phrases(table, asked.limit(0), "text", "phrase").count() == 0


def test_a_text_meets_only_phrases_it_mostly_holds(spark):
    # Half of the phrases share their first characters with every text.
    texts = spark.createDataFrame([(f"about topic number {i}",) for i in range(200)], "text string")
    phrases = spark.createDataFrame([(f"about topic number {i} and more",) for i in range(100, 400)], "phrase string")
    plan = find_phrases(texts, phrases, "text", "phrase")
    assert plan.count() == 0
    assert "CartesianProduct" not in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_running_values_of_a_hot_group(spark, partitions):
    draw = random.Random(3)
    rows = [("hot" if i % 3 else draw.choice(["a", None]), i, draw.choice([None, draw.randint(-9, 9)])) for i in range(400)]
    table = spark.createDataFrame(rows, "g string, i int, s int").withColumns({"m": F.col("s"), "l": F.col("s")})
    found = running_within_groups(table, ["g"], [F.col("i").asc()], {"s": "sum", "m": "max", "l": "last"}, partitions)
    seen, expected = {}, {}
    for group, i, value in rows:
        own = seen.setdefault(group, [])
        own += [] if value is None else [value]
        expected[i] = (group, sum(own), max(own), own[-1]) if own else (group, None, None, None)
    assert {r["i"]: (r["g"], r["s"], r["m"], r["l"]) for r in found.collect()} == expected
