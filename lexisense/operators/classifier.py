"""A learned alternative to the lexicon: logistic regression on TF-IDF words.

Texts become the standard tokens, hashed into ``FEATURES`` columns
(``HashingTF``), weighted by inverse document frequency (``IDF``) and fed to
MLlib's ``LogisticRegression``, whose L-BFGS steps are distributed aggregations.
Every word counts; the model has the same size whatever the vocabulary. Unlike
the raw-count lexicon it learns a weight per column and an intercept, so the
class with more text does not decide every verdict.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexisense.functions.text import standard_tokens

# Columns that words are hashed into.
FEATURES = 1 << 18
REG_PARAM = 0.01
MAX_ITER = 100


def with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Add the standard tokens; never null, because filters on model outputs may be
    evaluated before the filter that drops null texts."""
    tokens = F.coalesce(standard_tokens(F.col(text_col)), F.array().cast("array<string>"))
    return df.withColumn("tokens", tokens)


def build_pipeline(features: int = FEATURES, reg_param: float = REG_PARAM) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=MAX_ITER),
    ])


def train_classifier(texts: DataFrame, text_col: str = "text", label_col: str = "score",
                     features: int = FEATURES) -> PipelineModel:
    """Fit the classifier on rows labelled 0 or 1 with a non-null text."""
    rows = texts.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
    rows = with_tokens(rows, text_col).withColumn("label", F.col(label_col).cast("double"))
    return build_pipeline(features).fit(rows.select("tokens", "label"))


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``prediction`` (0 or 1) and ``probability`` of class 1."""
    scored = model.transform(with_tokens(df, text_col))
    return (scored.withColumn("prediction", F.col("prediction").cast("int"))
            .withColumn("probability", vector_to_array(F.col("probability"))[1])
            .drop("tokens", "tf", "features", "rawPrediction"))


def save_classifier(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_classifier(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def job_verdicts(model: PipelineModel, messages: DataFrame, key: str = "jobid",
                 text_col: str = "body") -> DataFrame:
    """Judge all messages of each job as one text.

    The model is linear: a job's margin is the sum of its messages' margins
    without the intercept, plus the intercept once. Returns key, tokens,
    probability (of class 1) and learned_verdict; jobs without a word are left out.
    """
    intercept = float(model.stages[-1].intercept)
    scored = model.transform(with_tokens(messages.where(F.col(text_col).isNotNull()), text_col))
    margin = vector_to_array(F.col("rawPrediction"))[1] - F.lit(intercept)
    summed = scored.select(key, F.size("tokens").alias("n"), margin.alias("margin")).groupBy(key).agg(
        F.sum("n").alias("tokens"), F.sum("margin").alias("margin")).where("tokens > 0")
    margin = F.col("margin") + F.lit(intercept)
    return summed.select(key, "tokens", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
                         (margin > 0).cast("int").alias("learned_verdict"))


def word_weights(model: PipelineModel, words: DataFrame) -> DataFrame:
    """How far one occurrence of each word moves a text's margin towards class 1: word, weight.

    The model is linear in the occurrences, so the margin of a text is the intercept plus
    the weights of its words.
    """
    single = words.select("word", F.array("word").alias("tokens"))
    weight = vector_to_array(F.col("rawPrediction"))[1] - F.lit(float(model.stages[-1].intercept))
    return model.transform(single).select("word", weight.alias("weight"))
