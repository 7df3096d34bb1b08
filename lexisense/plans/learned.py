"""Learned sentiment: a logistic regression next to the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.operators import classifier as clf
from lexisense.operators import scoring
from lexisense.operators.ranking import top_k_per_group
from lexisense.plans.lexicon import training_lexicon
from lexisense.session import cut_lineage
from lexisense.sources.tables import read_table

# Rows with text_id mod HOLDOUT_FOLDS == 0 are held out from training.
HOLDOUT_FOLDS = 5


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_table(spark, data_dir, "training_texts")
    return texts.where(F.col("score").isin(0, 1) & F.col("text").isNotNull())


def _held_out(df: DataFrame) -> DataFrame:
    return df.where(F.pmod(F.col("text_id"), F.lit(HOLDOUT_FOLDS)) == 0)


def learned_sentiment_classifier(spark: SparkSession, data_dir: str,
                                 model_path: str | None = None) -> DataFrame:
    """Train on the labelled texts outside the held-out fold and predict the held-out rows.

    Returns text_id, label, prediction and the probability of label 1. When
    ``model_path`` is given the trained model is saved there.
    """
    labelled = _labelled(spark, data_dir)
    train = labelled.where(F.pmod(F.col("text_id"), F.lit(HOLDOUT_FOLDS)) != 0)
    model = clf.train_classifier(train)
    if model_path:
        clf.save_classifier(model, model_path)
    scored = clf.predict(model, _held_out(labelled).select("text_id", "text", "score"))
    return scored.select("text_id", F.col("score").alias("label"), "prediction", "probability")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy of a prediction table: rows, correct rows and their share."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct")).withColumn(
        "accuracy", F.col("correct").cast("double") / F.col("rows"))


def learned_job_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's learned verdict next to its lexicon verdict.

    The classifier is trained on all labelled texts; each job's messages are
    judged as one text. Columns: jobid, tokens, probability (of positive),
    learned_verdict, lexicon_score, lexicon_verdict (null without a lexicon
    word), agree (null when either verdict is missing).
    """
    model = clf.train_classifier(_labelled(spark, data_dir))
    messages = read_table(spark, data_dir, "messages")
    counts = scoring.job_word_counts(messages)
    learned = clf.job_verdicts(model, messages.select(scoring.job_key(F.col("job_guid")).alias("jobid"), "body"))
    lexicon = scoring.score_groups(counts, training_lexicon(spark, data_dir), ["jobid"])
    both = learned.join(lexicon, "jobid", "left")
    lexicon_verdict = scoring.verdict(F.col("score"))
    return both.select("jobid", "tokens", "probability", "learned_verdict",
                       F.col("score").alias("lexicon_score"),
                       lexicon_verdict.alias("lexicon_verdict"),
                       (F.col("learned_verdict") == lexicon_verdict).alias("agree"))


def _drivers(words: DataFrame, push: str, k: int, name: str) -> DataFrame:
    """Per job, the ``k`` words with the largest positive ``push``, largest first."""
    best = top_k_per_group(words.where(F.col(push) > 0), ["jobid"], [F.col(push).desc(), F.col("word").asc()], k,
                           split_col="word")
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return best.groupBy("jobid").agg(F.transform(ranked, lambda w: w["word"]).alias(name))


def job_verdict_comparison(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each job's lexicon verdict against a learned one, with the ``k`` words that drive each most.

    A word drives a verdict by what its occurrences add to the job's score or to the
    classifier's margin in the verdict's direction. Words are counted once and meet
    the weights of the job vocabulary; no message is read again for the classifier.
    """
    model = clf.train_classifier(_labelled(spark, data_dir))
    counts = cut_lineage(scoring.job_word_counts(read_table(spark, data_dir, "messages")))
    weights = clf.word_weights(model, counts.select("word").distinct())
    lexicon = training_lexicon(spark, data_dir).select("word", "posCount", "negCount")
    words = cut_lineage(counts.join(weights, "word").join(lexicon, "word", "left").select(
        "jobid", "word", (F.col("n") * F.col("weight")).alias("pull"),
        scoring.contribution(F.col("n"), F.col("posCount"), F.col("negCount")).alias("contribution")))

    margin = F.col("margin") + F.lit(float(model.stages[-1].intercept))
    jobs = words.groupBy("jobid").agg(F.sum("contribution").alias("lexicon_score"), F.sum("pull").alias("margin"))
    jobs = cut_lineage(jobs.select(
        "jobid", "lexicon_score", scoring.verdict(F.col("lexicon_score")).alias("lexicon_verdict"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("learned_probability"))
        .withColumn("learned_verdict", (F.col("learned_probability") >= 0.5).cast("int")))

    def towards(push: str, side: str) -> Column:
        return F.when(F.col(side) == 1, F.col(push)).otherwise(-F.col(push))

    signed = words.join(jobs.select("jobid", "lexicon_verdict", "learned_verdict"), "jobid").select(
        "jobid", "word", towards("contribution", "lexicon_verdict").alias("contribution"),
        towards("pull", "learned_verdict").alias("pull"))
    none = F.array().cast("array<string>")
    return (jobs.join(_drivers(signed, "contribution", k, "lexicon_drivers"), "jobid", "left")
            .join(_drivers(signed, "pull", k, "learned_drivers"), "jobid", "left")
            .select("jobid", "lexicon_score", "lexicon_verdict", "learned_probability", "learned_verdict",
                    (F.col("lexicon_verdict") == F.col("learned_verdict")).alias("agree"),
                    F.when(F.col("lexicon_verdict").isNotNull(), F.coalesce("lexicon_drivers", none)).alias("lexicon_drivers"),
                    F.coalesce("learned_drivers", none).alias("learned_drivers")))
