"""Near-duplicate documents: a similarity join on word n-grams by MinHash banding.

Documents whose words are all the same form a class and are compared once. Each
class gets MinHash values of its five-word n-grams, grouped into bands; classes
that agree in a band are candidates. The number and width of the bands follow
from the wanted recall at the similarity threshold. Every candidate pair is then
verified on the full n-gram sets.

A band shared by thousands of near copies is not expanded into pairs: its texts
are dealt into blocks, each pair of blocks is compared in one task, and only the
number of links and a group label for each text leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.components import connected_components
from lexisense.llm.tables import DOCUMENT_COLUMNS, read_documents
from lexisense.llm.words import NGRAM_WORDS, groups_by_size, hash_words, mix, ngrams, powers
from lexisense.session import cut_lineage

SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
# A block of texts compared in one task has about so many texts, and n-grams.
BLOCK_TEXTS = 512
BLOCK_NGRAMS = 1 << 19
_COLUMNS = 1 << 12  # n-grams multiplied at a time
_BAND_STEP = np.uint64(0xA0761D6478BD642F)


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL,
                 most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the widest bands that find a pair of this similarity with
    probability ``recall`` using at most ``most_hashes`` MinHash values."""
    best = None
    for rows in range(1, most_hashes + 1):
        agree = similarity ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("this recall needs more MinHash values")
    return best


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash values of an n-gram set."""
    random = np.random.default_rng(97)
    factors = random.integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 1 << 11):
        least = np.minimum(least, mix_rows(grams[start:start + (1 << 11)], factors))
    joined = (mix(least).reshape(bands, rows) * powers(_BAND_STEP, rows)).sum(axis=1, dtype=np.uint64)
    return mix(joined + np.arange(1, bands + 1, dtype=np.uint64) * _BAND_STEP).view(np.int64)


def mix_rows(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the n-grams under every hash function."""
    values = factors[:, None] * grams[None, :]
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x9FB21C651E98DF25)
    return values.min(axis=1)


def _signatures(docs: DataFrame, bands: int, rows: int, n: int) -> DataFrame:
    """Of every document: a key of its word sequence (null without words), its number
    of n-grams and its bands."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].fillna("").tolist(), batch["id"].to_numpy()
            for start, end in groups_by_size(texts):
                words, offsets = hash_words(texts[start:end])
                out = []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = words[a:b]
                    if not len(own):
                        out.append((ids[start + i], None, 0, None))
                        continue
                    place = powers(_BAND_STEP, len(own))
                    key = np.array([(own * place).sum(dtype=np.uint64), (mix(own) * place).sum(dtype=np.uint64)])
                    out.append((ids[start + i], key.tobytes(), b - a, band_hashes(ngrams(own, n), bands, rows)))
                yield pd.DataFrame(out, columns=["id", "words", "size", "bands"])

    return docs.mapInPandas(sign, "id bigint, words binary, size int, bands array<bigint>")


def compare_block(texts: list[np.ndarray], ids: np.ndarray, copies: np.ndarray, half: np.ndarray, across: bool,
                  shared: np.ndarray, band: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the texts of a block pair: for each text the documents it is linked
    to and the smallest id in its group.

    ``texts`` are sets of n-gram hashes. With two blocks (``across``; ``half`` is 0 or 1,
    and either may have no texts) only pairs across them count. ``shared`` has each text's candidate bands: a pair
    that an earlier band also brings together is counted there.
    """
    size = np.array([len(t) for t in texts])
    grams, where = np.unique(np.concatenate(texts), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), size)
    common = np.bincount(where, minlength=len(grams)) > 1
    column = np.cumsum(common) - 1
    keep = common[where]
    owner, column = owner[keep], column[where[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(texts), len(texts)), dtype=np.float32)
    for start in range(0, int(common.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        held = np.zeros((len(texts), min(_COLUMNS, int(common.sum()) - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    linked = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
    linked &= ids[:, None] != ids[None, :]
    if across:
        linked &= half[:, None] != half[None, :]
    label, last = ids.copy(), None
    while last is None or (label != last).any():
        last = label
        label = np.minimum(last, np.where(linked, last[None, :], np.iinfo(np.int64).max).min(axis=1))
    for earlier in range(band):
        own = shared[:, earlier]
        linked &= (own[:, None] != own[None, :]) | (own[:, None] == 0)
    return linked @ copies, label


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no group of equal ``keys`` is cut in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(last[::-1].argmin()) if not last.all() else 0
        if held and (cut or (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            yield pd.concat([*held, batch.iloc[:cut]])
            held = [batch.iloc[cut:]]
        elif held or not cut:
            held.append(batch)
        else:
            yield batch.iloc[:cut]
            held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held)


def _verified_links(candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """Compare the texts of every block pair; returns (id, links, label)."""
    keys = ["bucket", "block", "other"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(batches, keys):
            edges = np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1).to_numpy())
            for start, end in zip(edges, [*edges[1:], len(frame)], strict=True):
                group = frame.iloc[start:end]
                texts = []
                for i, j in groups_by_size(found := group["text"].tolist()):
                    words, offsets = hash_words(found[i:j])
                    texts += [np.unique(ngrams(words[a:b], n)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = group["id"].to_numpy()
                links, label = compare_block(
                    texts, ids, group["copies"].to_numpy(), group["half"].to_numpy(),
                    bool(group["block"].iloc[0] != group["other"].iloc[0]),
                    np.stack(group["shared"].to_list()), int(group["band"].iloc[0]), similarity)
                some = (links > 0) | (label != ids)
                yield pd.DataFrame({"id": ids[some], "links": links[some], "label": label[some]})

    dealt = candidates.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(verify, "id bigint, links bigint, label bigint")


def _link_rows(docs: DataFrame, similarity: float, recall: float, n: int) -> DataFrame:
    """The near duplicates of every row of ``docs`` (row, text), each with a ``row`` of its own:
    row, group (the smallest row linked to it directly or through others) and links."""
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select(F.col("row").alias("id"), "text")
    signed = cut_lineage(_signatures(docs, bands, rows, n))
    classes = cut_lineage(signed.where("words is not null").groupBy("words").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands")))

    banded = classes.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    buckets = (banded.groupBy("band", "bucket").agg(
        F.count("*").alias("texts"), F.sum("size").alias("ngrams"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")).where("texts > 1")
        # Bands that bring together the same texts are compared once.
        .groupBy("texts", "ngrams", "who").agg(F.min(F.struct("band", "bucket")).alias("first")))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("ngrams") / BLOCK_NGRAMS)).cast("int")
    buckets = buckets.select("first.band", "first.bucket", blocks.alias("blocks"))
    members = banded.join(buckets, ["band", "bucket"]).groupBy("id").agg(
        F.collect_list(F.struct("band", "bucket", "blocks")).alias("in"))  # at most one for each band
    shared = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.coalesce(
        F.get(F.filter("in", lambda x: x["band"] == i), F.lit(0))["bucket"], F.lit(0)))
    members = members.join(classes.select("id", "copies"), "id").select("id", "copies", "in", shared.alias("shared"))
    # Each text meets every block of its bucket: as (its block, other) or (other, its block).
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("b.blocks")).cast("int")
    candidates = (members.join(docs, "id").select("id", "text", "copies", "shared", F.explode("in").alias("b"))
                  .withColumn("own", own)
                  .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("b.blocks") - 1)))
                  .select("id", "text", "copies", "shared", "b.band", "b.bucket",
                          F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"),
                          (F.col("own") > F.col("with")).cast("int").alias("half")))
    found = cut_lineage(_verified_links(candidates, n, similarity))

    groups = connected_components(found.where("id != label").select(F.col("id").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    resolved = (classes.select("words", "id", "copies").join(links, "id", "left")
                .join(groups.withColumnRenamed("node", "id"), "id", "left")
                .select("words", F.coalesce("component", "id").alias("group"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return signed.select("id", "words").join(resolved, "words", "left").select(
        F.col("id").alias("row"), F.coalesce("group", "id").alias("group"),
        F.coalesce("links", F.lit(0)).alias("links"))


def _ids_differ(df: DataFrame, id_col: str) -> bool:
    """Whether every row has an id, and one of its own."""
    return df.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty()


def _number_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Number the rows in the order of their ids, those without one last, as ``row``.

    The rows are stored with their numbers, which another run over ``df`` might deal differently.
    """
    place = F.monotonically_increasing_id()
    ordered = df.withColumn("row", place).orderBy(F.col(id_col).asc_nulls_last(), "row")
    return cut_lineage(ordered.withColumn("row", place))


def near_duplicate_join(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY, recall: float = RECALL, n: int = 5) -> DataFrame:
    """Find every document's near duplicates.

    Returns one row for each document: ``id_col``, ``class_id`` (the smallest id
    among the documents linked to it directly or through others) and ``links`` (the
    documents whose n-gram sets have a Jaccard similarity of ``similarity`` or more
    with its own, exact copies included). Words are compared without case and
    punctuation; a text of fewer than ``n`` words is one n-gram. A null text, or one
    without words, is linked to nothing. Rows that repeat an id, or have none, are
    documents of their own.
    """
    docs = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    if _ids_differ(docs, "id"):
        return _link_rows(docs.withColumnRenamed("id", "row"), similarity, recall, n).toDF(id_col, "class_id", "links")
    docs = _number_rows(docs, "id")
    return (_link_rows(docs, similarity, recall, n).join(docs.select("row", "id"), "row")
            .join(docs.select(F.col("row").alias("group"), F.col("id").alias("class_id")), "group")
            .select(F.col("id").alias(id_col), "class_id", "links"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of every document: doc_id, class_id, links."""
    return near_duplicate_join(read_documents(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    docs = docs.withColumn("row", F.col("doc_id")) if _ids_differ(docs, "doc_id") else _number_rows(docs, "doc_id")
    extra = _link_rows(docs, SIMILARITY, RECALL, NGRAM_WORDS).where(F.col("row") != F.col("group")).select("row")
    return docs.join(extra, "row", "left_anti").select(*DOCUMENT_COLUMNS)
