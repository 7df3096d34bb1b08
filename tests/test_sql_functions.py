"""The SQL functions agree with the DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import rows_of
from lexisense.functions.sql import register_sql_functions, register_tables
from lexisense.functions.text import standard_tokens
from lexisense.plans import scoring as ps
from test_golden import java_split_tokens
from test_text import CASES


def test_standard_tokens_in_sql(spark):
    register_sql_functions(spark)
    texts = [t for t, _ in CASES] + ["it's  the end.  ", "¡Hola! ¿Qué?", "a\\tb"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    df.createOrReplaceTempView("sql_texts")
    got = {r.i: r.w for r in spark.sql("SELECT i, standard_tokens(text) AS w FROM sql_texts").collect()}
    want = {r.i: r.w for r in df.select("i", standard_tokens(F.col("text")).alias("w")).collect()}
    assert got == want
    assert all(got[i] == java_split_tokens(t) for i, t in enumerate(texts))


def test_scoring_in_sql_matches_the_job(spark, sf001):
    register_sql_functions(spark)
    register_tables(spark, sf001)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY VIEW sql_lexicon AS
        SELECT word, count_if(score = 1) AS posCount, count_if(score = 0) AS negCount
        FROM (SELECT score, standard_tokens(text) AS words FROM training_texts
              WHERE score IN (0, 1))
        LATERAL VIEW explode(words) t AS word GROUP BY word""")
    verdicts = spark.sql("""
        WITH c AS (SELECT jobid, word, count(*) AS n
                   FROM (SELECT upper(job_guid) AS jobid, standard_tokens(body) AS words
                         FROM messages)
                   LATERAL VIEW explode(words) t AS word GROUP BY 1, 2)
        SELECT jobid, sum(word_contribution(n, posCount, negCount)) AS score,
               lexicon_verdict(sum(word_contribution(n, posCount, negCount))) AS results
        FROM c JOIN sql_lexicon USING (word) GROUP BY jobid""")
    assert rows_of(verdicts) == rows_of(ps.predict_sentiment(spark, sf001))
