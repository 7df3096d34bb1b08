"""Lexicon jobs over a folder of tables: training, tokenising and reporting.

Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame; nothing is
collected. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexisense.functions.text import explode_words, standard_tokens, tokens_sql
from lexisense.operators import lexicon as lex
from lexisense.session import cut_lineage
from lexisense.sources.tables import read_table

_TEXT_TOKENS = tokens_sql("text")


def lexicon_sql(source: str, text_col: str, label_col: str) -> str:
    """DuckDB SQL training a lexicon from ``source``'s labelled rows."""
    return f"""
    SELECT word,
           CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS "posCount",
           CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS "negCount"
    FROM (SELECT {label_col} AS label, unnest({tokens_sql(text_col)}) AS word
          FROM {source} WHERE {label_col} IN (0, 1))
    GROUP BY word"""


TRAINING_LEXICON_SQL = lexicon_sql("training_texts", "text", "score")


def training_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon trained from the ``training_texts`` table (``score`` is the label)."""
    return lex.train_lexicon(read_table(spark, data_dir, "training_texts"), "text", "score")


def train_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, its occurrences in positive and in negative labelled texts."""
    return training_lexicon(spark, data_dir)


TRAIN_LEXICON_SQL = TRAINING_LEXICON_SQL


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per standard token of every labelled text: text_id, pos, token."""
    texts = read_table(spark, data_dir, "training_texts")
    return texts.select("text_id", F.posexplode(standard_tokens(F.col("text")))
                        .alias("pos", "token")).select("text_id", F.col("pos").cast("int"), "token")


TOKENIZE_TEXTS_SQL = f"""
SELECT text_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT text_id, {_TEXT_TOKENS} AS toks FROM training_texts)"""


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: labelled texts of each class containing it, and its occurrences."""
    return lex.word_document_frequency(read_table(spark, data_dir, "training_texts"))


WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS r, score, {_TEXT_TOKENS} AS toks
           FROM training_texts WHERE score IN (0, 1)),
w AS (SELECT r, score, unnest(toks) AS word FROM t),
d AS (SELECT r, word, any_value(score) AS score, count(*) AS occ FROM w GROUP BY r, word)
SELECT word,
       CAST(count(*) FILTER (WHERE score = 1) AS BIGINT) AS pos_docs,
       CAST(count(*) FILTER (WHERE score = 0) AS BIGINT) AS neg_docs,
       CAST(coalesce(sum(occ) FILTER (WHERE score = 1), 0) AS BIGINT) AS pos_occ,
       CAST(coalesce(sum(occ) FILTER (WHERE score = 0), 0) AS BIGINT) AS neg_occ
FROM d GROUP BY word"""


def top_polar_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most positive and k most negative words of the trained lexicon."""
    return lex.top_polar_words(training_lexicon(spark, data_dir), k)


TOP_POLAR_WORDS_SQL = f"""
WITH lex AS ({TRAINING_LEXICON_SQL}),
n AS (SELECT word, "posCount", "negCount", "posCount" - "negCount" AS net FROM lex),
r AS (SELECT 'positive' AS side, row_number() OVER (ORDER BY net DESC, word) AS rank, * FROM n
      UNION ALL
      SELECT 'negative' AS side, row_number() OVER (ORDER BY net ASC, word) AS rank, * FROM n)
SELECT side, CAST(rank AS INTEGER) AS rank, word, "posCount", "negCount", net FROM r WHERE rank <= 50"""


def stringify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training label rendered as bracketed text: 1 -> '[1]', null -> '[null]'."""
    texts = read_table(spark, data_dir, "training_texts")
    rendered = F.concat(F.lit("["), F.coalesce(F.col("score").cast("string"), F.lit("null")), F.lit("]"))
    return texts.select("text_id", rendered.alias("scores"))


STRINGIFY_SCORES_SQL = """
SELECT text_id, '[' || coalesce(CAST(score AS VARCHAR), 'null') || ']' AS scores FROM training_texts"""


def lexicon_holdout_accuracy(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Per fold: how often lexicon verdicts match labels on held-out labelled texts.

    Rows fall in fold ``text_id mod folds``. The lexicon for fold f is the one
    trained on all other folds, that is the total counts minus fold f's own,
    so all folds are trained in one aggregation instead of one job per fold.
    """
    texts = lex.labelled_only(read_table(spark, data_dir, "training_texts"))
    rows = texts.select("text_id", "text", "score",
                        F.pmod(F.col("text_id"), F.lit(folds)).cast("int").alias("fold"))
    # Counted once per text and word; the folds' lexicons are sums of these counts.
    counts = (explode_words(rows, "text", keep=["text_id", "fold", "score"])
              .groupBy("text_id", "fold", "score", "word").agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n")
    per_fold = counts.groupBy("fold", "word").agg(
        F.sum(F.when(F.col("score") == 1, n).otherwise(0)).alias("fold_pos"),
        F.sum(F.when(F.col("score") == 0, n).otherwise(0)).alias("fold_neg"))
    all_folds = Window.partitionBy("word")
    held_out_lexicon = per_fold.select(
        "fold", "word",
        (F.sum("fold_pos").over(all_folds) - F.col("fold_pos")).alias("pos"),
        (F.sum("fold_neg").over(all_folds) - F.col("fold_neg")).alias("neg"),
    ).where((F.col("pos") + F.col("neg")) > 0)
    scores = (counts.join(held_out_lexicon, ["fold", "word"])
              .groupBy("text_id").agg(F.sum(F.col("n") * (F.col("pos") - F.col("neg"))).alias("s")))
    judged = rows.join(scores, "text_id", "left").withColumn(
        "verdict", F.when(F.col("s") >= 0, 1).when(F.col("s") < 0, 0))
    per_fold_result = judged.groupBy("fold").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count("verdict").alias("scored"),
        F.count_if(F.col("verdict") == F.col("score")).alias("correct"))
    return per_fold_result.withColumn(
        "accuracy", F.when(F.col("scored") > 0, F.col("correct").cast("double") / F.col("scored")))


LEXICON_HOLDOUT_ACCURACY_SQL = f"""
WITH r AS (SELECT text_id, score, CAST(text_id % 5 AS INTEGER) AS fold, {_TEXT_TOKENS} AS toks
           FROM training_texts WHERE score IN (0, 1)),
w AS (SELECT text_id, fold, score, unnest(toks) AS word FROM r),
pf AS (SELECT fold, word, count(*) FILTER (WHERE score = 1) AS fold_pos,
              count(*) FILTER (WHERE score = 0) AS fold_neg FROM w GROUP BY fold, word),
tot AS (SELECT word, sum(fold_pos) AS all_pos, sum(fold_neg) AS all_neg FROM pf GROUP BY word),
hl AS (SELECT pf.fold, pf.word, all_pos - fold_pos AS pos, all_neg - fold_neg AS neg
       FROM pf JOIN tot USING (word) WHERE (all_pos - fold_pos) + (all_neg - fold_neg) > 0),
c AS (SELECT text_id, fold, word, count(*) AS n FROM w GROUP BY text_id, fold, word),
s AS (SELECT text_id, sum(n * (pos - neg)) AS s FROM c JOIN hl USING (fold, word) GROUP BY text_id),
j AS (SELECT r.fold, r.score, CASE WHEN s.s >= 0 THEN 1 WHEN s.s < 0 THEN 0 END AS verdict
      FROM r LEFT JOIN s USING (text_id))
SELECT fold, count(*) AS held_out, count(verdict) AS scored,
       count(*) FILTER (WHERE verdict = score) AS correct,
       CASE WHEN count(verdict) > 0 THEN (count(*) FILTER (WHERE verdict = score)) / count(verdict) END
         AS accuracy
FROM j GROUP BY fold"""


def word_collocations(spark: SparkSession, data_dir: str, least: float = 10.83) -> DataFrame:
    """Pairs of neighbouring words that labelled texts use more often than chance.

    Candidates for lexicon entries such as 'not good'. An association of 10.83 or more
    has one chance in 1,000 for unrelated words.
    """
    pairs = cut_lineage(lex.neighbouring_words(read_table(spark, data_dir, "training_texts")))
    return lex.word_collocations(pairs, least)


WORD_COLLOCATIONS_SQL = f"""
WITH texts AS (SELECT score, list_filter({_TEXT_TOKENS}, lambda w: w <> '') AS toks FROM training_texts WHERE score IN (0, 1)),
pairs AS (SELECT score, unnest(toks[:-2]) AS first_word, unnest(toks[2:]) AS second_word FROM texts WHERE len(toks) > 1),
p AS (SELECT first_word, second_word, count(*) AS n, count(*) FILTER (score = 1) AS "posCount",
             count(*) FILTER (score = 0) AS "negCount" FROM pairs GROUP BY first_word, second_word),
k AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) AS r,
             CAST(sum(n) OVER (PARTITION BY second_word) AS DOUBLE) AS c, CAST(sum(n) OVER () AS DOUBLE) AS t FROM p),
a AS (SELECT *, 2 * (n * ln(n * t / (r * c)) + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
                     + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
                     + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END)
             AS association FROM k)
SELECT first_word, second_word, n, association, "posCount", "negCount" FROM a
WHERE n * t > r * c AND association >= 10.83"""
