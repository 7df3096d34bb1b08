"""Releasing a lexicon: train candidates, test them on unseen texts, publish the best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexisense.functions.text import tokens_sql
from lexisense.operators import lexicon_choice
from lexisense.plans.reviews import TRAIN_LEXICON_FROM_REVIEWS_SQL, rated_lexicon
from lexisense.session import cut_lineage, scratch_path
from lexisense.sources import reviews as review_src
from lexisense.sources.stored import StoredTable
from lexisense.sources.tables import read_table


def release_lexicon(spark: SparkSession, data_dir: str, lexicon_path: str | None = None,
                    rejects_path: str | None = None) -> DataFrame:
    """Publish the best of three lexicons, from labelled texts, rated reviews or both, and report the test.

    The chosen one, trained on everything, replaces the stored lexicon at ``lexicon_path``,
    which the scoring jobs take by the same name; a stopped run leaves the earlier one in place.
    Review lines that can't be loaded go to ``rejects_path``. By default both
    are new tables below the checkpoint folder.
    """
    tagged = cut_lineage(review_src.tag_loadable(read_table(spark, data_dir, "review_lines")))
    StoredTable(spark, rejects_path or scratch_path(spark, "rejects")).replace(review_src.rejected_rows(tagged))
    texts = read_table(spark, data_dir, "training_texts")
    words = lexicon_choice.words_by_part(texts, rated_lexicon(review_src.loaded_rows(tagged)))
    report = cut_lineage(lexicon_choice.compare_lexicons(texts, words))
    chosen = report.where("chosen").first()["candidate"]
    StoredTable(spark, lexicon_path or scratch_path(spark, "lexicon")).replace(
        lexicon_choice.candidate_lexicon(words, chosen))
    return report


RELEASE_LEXICON_SQL = f"""
WITH t AS (SELECT text_id, score AS label, ((text_id % 5) + 5) % 5 AS fold, {tokens_sql("text")} AS toks
           FROM training_texts WHERE score IN (0, 1)),
w AS (SELECT text_id, label, fold, unnest(toks) AS word FROM t),
folds AS (SELECT unnest([0, 1, 2, 3, 4, 5]) AS fold),  -- 5 holds out nothing
parts AS (SELECT 'texts' AS candidate, f.fold, word, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
          FROM w JOIN folds f ON w.fold <> f.fold GROUP BY f.fold, word
          UNION ALL SELECT 'reviews', fold, word, "posCount", "negCount" FROM ({TRAIN_LEXICON_FROM_REVIEWS_SQL}), folds),
lex AS (SELECT * FROM parts UNION ALL
        SELECT 'both', fold, word, CAST(sum(pos) AS BIGINT), CAST(sum(neg) AS BIGINT) FROM parts GROUP BY fold, word),
sums AS (SELECT candidate, fold, sum(pos) AS p, sum(neg) AS n, count(*) AS words FROM lex GROUP BY candidate, fold),
s AS (SELECT candidate, text_id, sum(pos * n - neg * p) AS balance
      FROM w JOIN lex USING (fold, word) JOIN sums USING (candidate, fold) GROUP BY candidate, text_id),
c AS (SELECT candidate, words, preference FROM sums
      JOIN (VALUES ('texts', 1), ('reviews', 2), ('both', 3)) v(candidate, preference) USING (candidate) WHERE fold = 5),
r AS (SELECT candidate, words, preference,
             avg(CASE WHEN balance >= 0 THEN 1.0 ELSE 0.0 END) FILTER (label = 1) AS positive_recall,
             avg(CASE WHEN balance < 0 THEN 1.0 ELSE 0.0 END) FILTER (label = 0) AS negative_recall
      FROM c CROSS JOIN t LEFT JOIN s USING (candidate, text_id) GROUP BY candidate, words, preference)
SELECT candidate, words, positive_recall, negative_recall, (positive_recall + negative_recall) / 2 AS balanced_accuracy,
       row_number() OVER (ORDER BY (positive_recall + negative_recall) / 2 DESC NULLS LAST, preference) = 1 AS chosen
FROM r"""
