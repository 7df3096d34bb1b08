"""Language of whole texts, inferred as a mixture of languages.

Every language is a distribution over hashed letter trigrams. A text is taken as
drawn from a mixture of them; expectation-maximisation finds the proportions.
A further language enters the mixture only if it raises the log-likelihood by
more than a penalty, so a few borrowed words don't make a text bilingual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import read_documents
from lexisense.llm.words import mix

BUCKETS = 1 << 16
# About so many documents of each language are sampled for its trigram distribution.
TRAINING_DOCUMENTS = 1000
SMOOTHING = 0.05
EM_ROUNDS = 8
UNDETERMINED = "und"
_SLICE = 1 << 18


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of every letter trigram of ``text``, in lower case and with a
    space for anything that is no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = codes.astype(np.uint64)
    letters[(codes < 97) | ((codes > 122) & (codes < 192))] = 32
    padded = np.concatenate(([np.uint64(32)], letters, [np.uint64(32)]))
    grams = padded[:-2] * np.uint64(1 << 42) + padded[1:-1] * np.uint64(1 << 21) + padded[2:]
    grams = grams[padded[1:-1] != 32]
    return (mix(grams) & np.uint64(BUCKETS - 1)).astype(np.int64)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text with their counts, in bounded memory."""
    if len(text) <= _SLICE:
        return np.unique(trigram_buckets(text), return_counts=True)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), _SLICE):
        counts += np.bincount(trigram_buckets(text[start:start + _SLICE]), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def learn_languages(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS,
                    seed: int = 7) -> tuple[list[str], np.ndarray]:
    """Learn the trigram distribution of every language of ``labelled`` (text, lang).

    Rows without text or language are ignored. Of each language a seeded sample
    of about ``documents_per_language`` documents is used. Returns the language
    names and a matrix (buckets x languages) of probabilities.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.zeros((BUCKETS, 0))
    share = F.create_map(*[F.lit(x) for name in names
                           for x in (name, min(1.0, documents_per_language / sizes[name]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where(draw < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                buckets, n = trigram_counts(text)
                totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))[buckets] += n
        for lang, n in totals.items():
            found = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": found, "n": n[found]})

    rows = (sample.mapInPandas(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((BUCKETS, len(names)))
    counts[rows["bucket"], rows["lang"].map(names.index).astype("int64")] = rows["n"]
    counts += SMOOTHING
    return names, counts / counts.sum(axis=0)


def _proportions(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """EM for the mixture proportions; returns them with the log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(EM_ROUNDS if len(shares) > 1 else 0):
        shares = shares * ((counts / (likelihood @ shares)) @ likelihood) / total
    return shares, float(counts @ np.log(likelihood @ shares))


def infer_mixture(text: str, model: np.ndarray, penalty: float = 4.0) -> np.ndarray | None:
    """The proportion of every language in ``text``, or None if it has no trigram.

    Languages enter in order of their share in the full mixture, each only if it
    adds more than ``penalty * log(trigrams)`` to the log-likelihood.
    """
    buckets, counts = trigram_counts(text)
    if not len(buckets) or not model.shape[1]:
        return None
    likelihood, counts = model[buckets], counts.astype(float)
    everything, _ = _proportions(likelihood, counts)
    order = np.argsort(-everything, kind="stable")
    cost = penalty * math.log(counts.sum() + 1)
    chosen, best = _proportions(likelihood[:, order[:1]], counts)
    for size in range(2, len(order) + 1):
        shares, fit = _proportions(likelihood[:, order[:size]], counts)
        if fit - best <= cost:
            break
        chosen, best = shares, fit
    result = np.zeros(len(order))
    result[order[:len(chosen)]] = chosen
    return result


def identify_languages(df: DataFrame, names: list[str], model: np.ndarray,
                       text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` (the largest part of the mixture), ``score`` (its share) and
    ``lang_shares`` (every language found with its share).

    A text that is null or has no letter gets ``und``, score 0 and no shares.
    Columns of these names are replaced.
    """

    @F.pandas_udf("lang string, score double, shares map<string, double>")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts.fillna(""):
                # A text whose letters are all rare scripts still has trigrams.
                shares = infer_mixture(text, model) if any(map(str.isalpha, text)) else None
                if shares is None:
                    rows.append((UNDETERMINED, 0.0, {}))
                else:
                    top = int(shares.argmax())
                    rows.append((names[top], min(1.0, float(shares[top])),
                                 {names[i]: float(shares[i]) for i in np.flatnonzero(shares)}))
            yield pd.DataFrame(rows, columns=["lang", "score", "shares"])

    found = df.withColumn("_found", infer(F.col(text_col)))
    return (found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score"))
            .withColumn("lang_shares", F.col("_found.shares")).drop("_found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text.

    One document in three (by a checksum of its id) is held out: its language
    label is not learned from. Columns: doc_id, held_out, lang_pred, score,
    lang_shares.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1)
    names, model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "text", "held_out"), names, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_shares")
