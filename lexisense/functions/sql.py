"""The library's column expressions as Spark SQL functions, and the tables as views.

After ``register_sql_functions(spark)`` analysts can write, for example::

    SELECT jobid, word, count(*) AS n
    FROM (SELECT upper(job_guid) AS jobid, standard_tokens(body) AS words FROM messages)
    LATERAL VIEW explode(words) t AS word
    GROUP BY 1, 2

(Spark does not accept SQL functions inside a generator, hence the subquery.)
The functions are SQL-defined (expressions, not Python), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lexisense.functions.text import PUNCTUATION, STOP_WORDS
from lexisense.sources.tables import SCHEMAS, read_table

# The punctuation class with every character as a hex escape, so the SQL text
# holds no quote characters.
_CLASS = "[" + "".join(f"\\x{ord(c):02x}" for c in PUNCTUATION) + "]"
_STOPS = ", ".join(f"'{w}'" for w in STOP_WORDS)
_FOLDED = f"lower(regexp_replace(text, r'{_CLASS}', ''))"

SQL_FUNCTIONS = {
    "standard_tokens": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION standard_tokens(text STRING) RETURNS ARRAY<STRING>
        RETURN filter(
            CASE WHEN {_FOLDED} = '' THEN array('')
                 WHEN rtrim({_FOLDED}) = '' THEN CAST(array() AS ARRAY<STRING>)
                 ELSE split(rtrim({_FOLDED}), ' ', -1) END,
            w -> NOT w IN ({_STOPS}))""",
    "lexicon_verdict": """
        CREATE OR REPLACE TEMPORARY FUNCTION lexicon_verdict(score BIGINT) RETURNS INT
        RETURN CAST(CASE WHEN score >= 0 THEN 1 WHEN score < 0 THEN 0 END AS INT)""",
    "word_contribution": """
        CREATE OR REPLACE TEMPORARY FUNCTION word_contribution(n BIGINT, pos BIGINT, neg BIGINT)
        RETURNS BIGINT RETURN n * (pos - neg)""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the SQL functions for this session; returns their names."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
    return list(SQL_FUNCTIONS)


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every table of ``data_dir`` as a temporary view under its name."""
    for name in SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(SCHEMAS)
