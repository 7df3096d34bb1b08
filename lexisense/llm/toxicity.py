"""Toxicity scores by weak supervision.

Words and word stems that go with toxic documents become voters: each votes on a
document by occurring in it. A generative label model estimates, without taking
any single source for the truth, how accurate every voter and the annotators'
labels are and how far voters repeat each other. Its posterior labels train a
linear classifier over the voters' counts, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from lexisense.llm.words import groups_by_size, hash_words, mix

# About so many labelled documents are sampled to learn from.
TRAINING_DOCUMENTS = 8_000
TOXIC_FROM = 0.3
# Voters besides whole words: the first so many bytes of a word.
STEM_BYTES = (6, 7)
# A voter's association with the toxic label must be this unlikely to be chance
# (log-likelihood ratio).
LEAST_ASSOCIATION = 16.0
_ROWS = 1 << 10  # rows of the training matrix worked on at a time


@dataclass
class ToxicityModel:
    """Voters' term hashes (sorted) with the classifier's weights."""

    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


def terms_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word stems of ``texts``, with the text each belongs to."""
    words, offsets = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kinds = [words, *(mix(hash_words(texts, size)[0] + np.uint64(size)) for size in STEM_BYTES)]
    return np.concatenate(kinds), np.tile(owner, len(kinds))


def _xlogx(x):
    return x * np.log(np.maximum(x, 1e-300))


def association(in_toxic, in_clean, toxic: int, clean: int):
    """Log-likelihood ratio of a term's document counts, 0 unless it favours toxic ones."""
    a, b = np.asarray(in_toxic, float), np.asarray(in_clean, float)
    c, d = toxic - a, clean - b
    ratio = 2 * (_xlogx(a) + _xlogx(b) + _xlogx(c) + _xlogx(d) + _xlogx(toxic + clean)
                 - _xlogx(a + b) - _xlogx(c + d) - _xlogx(toxic) - _xlogx(clean))
    return np.where(a * clean > b * toxic, ratio, 0.0)


def posterior_labels(votes: np.ndarray, annotated: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each document is toxic, from the label model.

    ``votes`` (documents x voters) says where a voter occurs; elsewhere it
    abstains. That no voter occurs at all is a vote too, and so is the
    annotators' label (``annotated``), for either side. Expectation-maximisation
    alternates between the labels and the voters' accuracies. Voters that still
    correlate within a class share their weight.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0, annotated > 0, annotated <= 0]).astype(np.float32)
    truth = np.where(annotated > 0, 0.95, 0.05)
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        hit = (truth @ votes + 0.1) / (truth.sum() + 1)
        false = ((1 - truth) @ votes + 0.1) / ((1 - truth).sum() + 1)
        if step == rounds // 2:  # once the labels have settled
            share[:-3] = 1 / _repetition(votes[:, :-3], truth, hit[:-3], false[:-3])
        prior = np.clip(truth.mean(), 1e-4, 1 - 1e-4)
        logit = np.log(prior / (1 - prior)) + votes @ (np.log(hit / false) * share)
        truth = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return truth


def _repetition(votes: np.ndarray, truth: np.ndarray, hit: np.ndarray, false: np.ndarray) -> np.ndarray:
    """How many voters' worth of votes each voter shares: the sum of its correlations
    within the classes, its own included."""
    together = np.zeros((votes.shape[1],) * 2, dtype=np.float32)
    for start in range(0, len(votes), _ROWS):
        is_toxic = truth[start:start + _ROWS, None]
        rest = (votes[start:start + _ROWS] - (is_toxic * hit + (1 - is_toxic) * false)).astype(np.float32)
        together += rest.T @ rest
    spread = np.sqrt(np.diag(together)) + 1e-9
    together /= spread
    together /= spread[:, None]
    together[together < 0.1] = 0
    return np.maximum(1.0, together.sum(axis=0))


def fit_linear(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0,
               rounds: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression on soft ``labels``; the last one is the bias."""
    weights, penalty = np.zeros(features.shape[1] + 1), np.full(features.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        slope, curve = penalty * weights, np.diag(penalty)
        for start in range(0, len(features), _ROWS):
            part = features[start:start + _ROWS]
            x = np.column_stack([part, np.ones(len(part))])
            guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (guess - labels[start:start + _ROWS])
            curve += (x * (guess * (1 - guess))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights


def count_votes(texts: list[str], terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of ``texts``: each found (text, voter, count), and the words of the texts."""
    near = np.zeros(1 << 16, dtype=bool)
    near[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
    for start, end in groups_by_size(texts):
        found, owner = terms_of(texts[start:end])
        words = np.bincount(owner, minlength=end - start) // (1 + len(STEM_BYTES))
        maybe = near[(found & np.uint64(0xFFFF)).astype(np.int64)]
        found, owner = found[maybe], owner[maybe]
        place = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
        same = terms[place] == found if len(terms) else np.zeros(0, dtype=bool)
        keys, counts = np.unique(owner[same] * max(len(terms), 1) + place[same], return_counts=True)
        yield start + keys // max(len(terms), 1), keys % max(len(terms), 1), counts, words


def learn_toxicity(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, seed: int = 5) -> ToxicityModel:
    """Learn the voters and the classifier from ``labelled`` (doc_id, text, toxic).

    About ``documents`` labelled rows are sampled; rows without text or label are
    ignored. Copies of a text are drawn one by one, by their ids, so a text that makes up much
    of the labels doesn't add to the sample. Only the voters and the rows' votes reach the driver.
    """
    usable = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where(
        "text is not null and toxic is not null")
    total = usable.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where(draw < min(1.0, documents / max(total, 1))).drop("doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["toxic"].to_numpy() > 0
            for start, end in groups_by_size(texts):
                terms, owner = terms_of(texts[start:end])
                each = pd.DataFrame({"term": terms.view(np.int64), "owner": owner}).drop_duplicates()
                toxic = labels[start:end][each["owner"]]
                yield (pd.DataFrame({"term": each["term"], "toxic": toxic.astype("int64"), "clean": (~toxic).astype("int64")})
                       .groupby("term", as_index=False).sum())

    sizes = sample.groupBy().agg(F.sum((F.col("toxic") > 0).cast("int")), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0, -9.0 if not toxic else 9.0)

    @F.pandas_udf("double")
    def strength(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(association(a, b, toxic, clean))

    voters = (sample.mapInPandas(count, "term bigint, toxic bigint, clean bigint")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic >= 3 and 3 * toxic > clean").where(strength("toxic", "clean") >= LEAST_ASSOCIATION).select("term").toPandas())
    terms = np.sort(voters["term"].to_numpy(dtype="int64").view(np.uint64))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            rows, lengths = [([], []) for _ in texts], []
            for owner, voter, n, words in count_votes(texts, terms):
                lengths.append(words)
                for i, j, k in zip(owner, voter, n, strict=True):
                    rows[i][0].append(int(j))
                    rows[i][1].append(int(k))
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(), "words": np.concatenate(lengths),
                                "voters": [r[0] for r in rows], "counts": [r[1] for r in rows]})

    seen = sample.mapInPandas(vote, "toxic int, words bigint, voters array<int>, counts array<int>").toPandas()
    counts = np.zeros((len(seen), len(terms) + 1), dtype=np.float32)  # the last column: words
    counts[:, -1] = seen["words"]
    for i, (voter, n) in enumerate(zip(seen["voters"], seen["counts"], strict=True)):
        counts[i, np.asarray(voter, dtype=int)] = n
    labels = posterior_labels(counts[:, :-1] > 0, (seen["toxic"] > 0).to_numpy(dtype=float))
    weights = fit_linear(np.log1p(counts, out=counts), labels)
    return ToxicityModel(terms, weights[:-2], float(weights[-2]), float(weights[-1]))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add ``score_col``: how likely the whole text is toxic, from 0 to 1.

    A null text scores like an empty one. A column of that name is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            logit, lengths = np.full(len(texts), model.bias), []
            for owner, voter, n, words in count_votes(texts, model.terms):
                np.add.at(logit, owner, model.weights[voter] * np.log1p(n))
                lengths.append(words)
            if lengths:
                logit += model.length_weight * np.log1p(np.concatenate(lengths))
            yield pd.Series(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    return df.withColumn(score_col, score(F.col(text_col)))


def _training_rows(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where("toxic is not null").select(
        "doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity.

    One document in four (by a checksum of its id) is held out: its label is not
    learned from. Columns: doc_id, held_out, score, predicted (1 from a score of 0.3).
    """
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2)
    model = learn_toxicity(_training_rows(spark, data_dir, docs.where(~F.col("held_out"))))
    return score_toxicity(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier, learned from all labels, does not find toxic."""
    model = learn_toxicity(_training_rows(spark, data_dir, docs))
    return score_toxicity(docs, model, score_col="_toxicity").where(
        F.col("_toxicity") < TOXIC_FROM).select(*DOCUMENT_COLUMNS)
