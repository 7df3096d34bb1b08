"""Choosing between lexicons trained from labelled texts, from rated reviews and from both.

Every candidate is tested on the labelled texts, which it must not have seen: the texts are
dealt into folds, and a text is judged by what the other folds and the reviews teach. All
candidates and folds share one table with a word's counts by part (a fold or the reviews),
and a text's words are summed once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexisense.functions.text import explode_words
from lexisense.operators.lexicon import labelled_only
from lexisense.session import cut_lineage

# The candidates; of equally good ones the first is chosen.
CANDIDATES = ("texts", "reviews", "both")
FOLDS = 5
REVIEWS = "reviews"


def _learned(candidate: str, count: str, held_out: int | None = None) -> Column:
    """What a candidate knows of ``count`` (posCount or negCount) without one fold."""
    folds = [str(f) for f in range(FOLDS) if f != held_out]
    parts = {"texts": folds, "reviews": [REVIEWS], "both": [*folds, REVIEWS]}[candidate]
    return sum((F.col(f"{count}_{p}") for p in parts[1:]), F.col(f"{count}_{parts[0]}"))


def words_by_part(texts: DataFrame, review_lexicon: DataFrame) -> DataFrame:
    """One row per word with its counts in each fold of ``texts`` (text_id, text, score) and in
    the reviews. Read several times, so it is materialised."""
    labelled = labelled_only(texts).withColumn("part", _fold().cast("string"))
    counted = explode_words(labelled, "text", keep=["part", "score"]).groupBy("word", "part").agg(
        F.count_if(F.col("score") == 1).alias("posCount"), F.count_if(F.col("score") == 0).alias("negCount"))
    both = counted.unionByName(review_lexicon.select("word", F.lit(REVIEWS).alias("part"), "posCount", "negCount"))
    return cut_lineage(both.groupBy("word").agg(*[
        F.sum(F.when(F.col("part") == part, F.col(count)).otherwise(0)).alias(f"{count}_{part}")
        for part in [*map(str, range(FOLDS)), REVIEWS] for count in ("posCount", "negCount")]))


def _fold() -> Column:
    return F.pmod(F.col("text_id"), F.lit(FOLDS))


def compare_lexicons(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Test every candidate on ``texts`` (text_id unique) by its balanced verdicts.

    Returns candidate, words (in the lexicon trained on everything), positive_recall and
    negative_recall (null without texts of the class), balanced_accuracy and chosen. A text
    without a known word is judged wrongly.
    """
    totals = words.agg(
        *[F.count_if(_learned(c, "posCount") + _learned(c, "negCount") > 0).alias(f"words_{c}") for c in CANDIDATES],
        *[F.array(*[F.coalesce(F.sum(_learned(c, count, fold)), F.lit(0)) for fold in range(FOLDS)]).alias(f"{count}_{c}")
          for c in CANDIDATES for count in ("posCount", "negCount")])

    # A text's score is linear in its words, so 'both' is the sum of the other two.
    fold = _fold().cast("int").alias("fold")
    known = words.select("word", *[
        F.array(*[_learned(c, count, f) for f in range(FOLDS)]).alias(f"{count}_{c}")
        for c in ("texts", "reviews") for count in ("posCount", "negCount")])
    labelled = labelled_only(texts)
    sums = explode_words(labelled.select("text_id", "text", "score", fold), "text", keep=["text_id", "score", "fold"]).join(
        known, "word").groupBy("text_id", "score", "fold").agg(*[
            F.sum(F.get(f"{count}_{c}", F.col("fold"))).alias(f"{count}_of_{c}")
            for c in ("texts", "reviews") for count in ("posCount", "negCount")])
    for count in ("posCount", "negCount"):
        sums = sums.withColumn(f"{count}_of_both", F.col(f"{count}_of_texts") + F.col(f"{count}_of_reviews"))

    def right(candidate: str) -> Column:
        pos, neg = (F.col(f"{count}_of_{candidate}").cast("decimal(18,0)") for count in ("posCount", "negCount"))
        all_pos, all_neg = (F.get(f"{count}_{candidate}", F.col("fold")).cast("decimal(19,0)") for count in ("posCount", "negCount"))
        return (pos + neg > 0) & ((pos * all_neg >= neg * all_pos).cast("int") == F.col("score"))

    judged = sums.join(F.broadcast(totals)).agg(*[
        F.count_if(right(c) & (F.col("score") == label)).alias(f"right_{label}_{c}") for c in CANDIDATES for label in (1, 0)])
    sizes = labelled.agg(*[F.count_if(F.col("score") == label).alias(f"texts_{label}") for label in (1, 0)])
    row = judged.join(F.broadcast(sizes)).join(F.broadcast(totals.select(*[f"words_{c}" for c in CANDIDATES])))

    def recall(candidate: str, label: int) -> Column:
        return F.when(F.col(f"texts_{label}") > 0, F.col(f"right_{label}_{candidate}") / F.col(f"texts_{label}"))

    row = row.withColumns({f"accuracy_{c}": (recall(c, 1) + recall(c, 0)) / 2 for c in CANDIDATES})
    accuracies = [F.col(f"accuracy_{c}") for c in CANDIDATES]
    best = F.coalesce(F.array_position(F.array(*accuracies), F.greatest(*accuracies)), F.lit(1))
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("candidate"), F.col(f"words_{c}").alias("words"), recall(c, 1).alias("positive_recall"),
        recall(c, 0).alias("negative_recall"), F.col(f"accuracy_{c}").alias("balanced_accuracy"),
        (best == place).alias("chosen")) for place, c in enumerate(CANDIDATES, 1)])))


def candidate_lexicon(words: DataFrame, candidate: str) -> DataFrame:
    """A candidate trained on everything: word, posCount, negCount."""
    lexicon = words.select("word", *[_learned(candidate, count).alias(count) for count in ("posCount", "negCount")])
    return lexicon.where(F.col("posCount") + F.col("negCount") > 0)
