"""Benchmark decontamination: documents that contain a benchmark item, nearly word for word.

An item is compared with every run of words of its length by their five-word
shingles, a shingle weighing as much as it occurs. A run that reaches the
similarity threshold lacks only so many of the item's shingles; of one shingle
more than that, it must hold at least one. So each item is looked up by that many
of its shingles, those that the fewest items share, and no run is missed however
its edits are spread. Around every shingle found, the similarity of all runs is
counted in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from lexisense.llm.words import NGRAM_WORDS, groups_by_size, hash_words, ngrams

SIMILARITY = 0.8
# Items are searched for in slices of about this many characters of benchmark text.
SLICE_CHARS = 4_000_000
_WORDS_AT_ONCE = 1 << 16
_FILTER_MASK = np.uint64((1 << 20) - 1)


class ItemIndex:
    """Benchmark items, findable wherever a text is like them to ``least`` or more."""

    def __init__(self, item_ids: list[int], texts: list[str], least: float = SIMILARITY) -> None:
        words, offsets = hash_words(texts)
        self.least = least
        self.items = [(i, int(b - a)) for i, a, b in zip(item_ids, offsets[:-1], offsets[1:], strict=True) if b > a]
        shingles = [ngrams(words[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True) if b > a]
        self.shingles = [np.unique(own, return_counts=True) for own in shingles]
        self.totals = np.array([len(own) for own in shingles], dtype=np.int64)
        known, uses = np.unique(np.concatenate([words[:0], *(own for own, _ in self.shingles)]), return_counts=True)
        keys: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for number, own in enumerate(shingles):
            most_lacking = math.floor((1 - least) * len(own) + 1e-9)
            rarest = np.argsort(uses[np.searchsorted(known, own)], kind="stable")[:most_lacking + 1]
            keys.setdefault(min(self.items[number][1], NGRAM_WORDS), []).append(
                (own[rarest], np.full(len(rarest), number), rarest))
        self.tables = {size: self._table(*map(np.concatenate, zip(*found, strict=True))) for size, found in keys.items()}

    @staticmethod
    def _table(grams: np.ndarray, items: np.ndarray, places: np.ndarray):
        """The shingles in order with their item and place in it, and a filter for them."""
        order = np.argsort(grams, kind="stable")
        used = np.zeros(int(_FILTER_MASK) + 1, dtype=bool)
        used[grams & _FILTER_MASK] = True
        return used, grams[order], items[order], places[order]

    def matches(self, texts: list[str], similarity: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item id, similarity, first word, words) of each item found in each text,
        at its best place."""
        if similarity < self.least:
            raise ValueError(f"the index finds items from a similarity of {self.least} on")
        words, offsets = hash_words(texts)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size, (used, known, items, places) in self.tables.items():
            places_found, grams_found = [np.zeros(0, dtype=np.int64)], [words[:0]]
            for begin in range(0, len(words) - size + 1, _WORDS_AT_ONCE):
                grams = ngrams(words[begin:begin + _WORDS_AT_ONCE + size - 1], size)
                hit = np.flatnonzero(used[grams & _FILTER_MASK])
                places_found.append(begin + hit)
                grams_found.append(grams[hit])
            at, grams = np.concatenate(places_found), np.concatenate(grams_found)
            text = np.searchsorted(offsets, at, side="right") - 1
            inside = at + size <= offsets[text + 1]
            at, text, grams = at[inside], text[inside], grams[inside]
            low = np.searchsorted(known, grams)
            count = np.searchsorted(known, grams, side="right") - low
            # Every entry of the shingle, one after the other.
            entry = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            at, text, item = np.repeat(at, count), np.repeat(text, count), items[entry]
            order = np.lexsort((at, item, text))
            at, text, item, start = at[order], text[order], item[order], (at - places[entry])[order]
            apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(at) > 2 * self.totals[item[1:]])
            edges = [0, *(np.flatnonzero(apart) + 1), len(at)] if len(at) else [0]
            for i, j in zip(edges[:-1], edges[1:], strict=True):
                key = int(text[i]), int(item[i])
                begin, end = int(offsets[key[0]]), int(offsets[key[0] + 1]) - size + 1
                likeness, first = self._best_run(
                    words, size, begin, end, key[1], int(at[i]), int(at[j - 1]), start[i:j], similarity)
                if likeness >= similarity and likeness > best.get(key, (0.0, 0))[0]:
                    best[key] = likeness, first
        for (text, item), (likeness, first) in best.items():
            yield text, self.items[item][0], likeness, first, self.items[item][1]

    def _best_run(self, words: np.ndarray, size: int, begin: int, end: int, item: int, first: int, last: int,
                  aligned: np.ndarray, similarity: float) -> tuple[float, int]:
        """The likeness and first word of the run most like the item, among those that
        hold a shingle between ``first`` and ``last``.

        The text has the shingles, of ``size`` words, from ``begin`` to ``end``. Runs are as long as the
        item, or the whole of a shorter text. A text may also begin or end within the
        item: then the run that starts where the item would (``aligned``) is cut there.
        """
        (own, times), total = self.shingles[item], int(self.totals[item])
        low = max(begin, first - total + 1)
        part = ngrams(words[low:min(end, last + total) + size - 1], size)
        kind = np.minimum(np.searchsorted(own, part), len(own) - 1)
        match = np.flatnonzero(own[kind] == part)
        if len(match) < similarity * total - 1e-9:
            return 0.0, 0
        # A shingle that the item has k times counts in a run unless k equal ones precede it there.
        kind = kind[match]
        order = np.argsort(kind, kind="stable")
        earlier = np.arange(len(order)) - times[kind[order]]
        full = (earlier >= 0) & (kind[order[earlier]] == kind[order])
        since = match - total + 1
        since[order[full]] = np.maximum(since[order[full]], match[order[earlier[full]]] + 1)
        # It counts for the runs that start from ``since`` up to itself.
        runs = len(part) + total
        shared = np.cumsum(np.bincount(since + total - 1, minlength=runs) - np.bincount(match + total, minlength=runs))[:-1]
        starts = np.arange(low - total + 1, low + len(part))
        length = np.minimum(starts + total, end) - np.maximum(starts, begin)
        allowed = (starts >= min(begin, end - total)) & (starts <= max(begin, end - total))
        allowed[aligned - starts[0]] = True
        likeness = np.where(allowed, shared / (length + total - shared), 0)
        top = int(likeness.argmax())
        return float(likeness[top]), max(int(starts[top]), begin) - begin


def _item_indexes(benchmark: DataFrame, similarity: float) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold all items of ``benchmark``; one, if it is empty."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(chars / SLICE_CHARS))
    for part in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()
        yield ItemIndex([row["item_id"] for row in rows], [row["text"] for row in rows], similarity)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the items of ``benchmark`` (item_id, text) in the texts of ``docs``.

    Returns one row for each document and item found in it: ``id_col``, item_id,
    similarity, first_word (the run's place in the document) and n_words. Words
    are compared without case and punctuation. Null or empty texts and items
    match nothing; an item under five words must occur as it is. The items are
    sent to the tasks in slices of bounded size, with one pass over the documents
    for each slice.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    schema = f"`{id_col}` bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
    result = None
    for index in _item_indexes(benchmark, similarity):

        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, found = batch["id"].to_list(), batch["text"].tolist()
                for start, end in groups_by_size(found):
                    yield pd.DataFrame([(ids[start + text], *rest) for text, *rest in
                                        index.matches(found[start:end], similarity)],
                                       columns=[id_col, "item_id", "similarity", "first_word", "n_words"])

        found = texts.mapInPandas(search, schema)
        result = found if result is None else result.unionByName(found)
    return result


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items in every document: doc_id, item_id, similarity, first_word, n_words."""
    return find_benchmark_items(read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark"))


def _holds_item(index: ItemIndex, similarity: float):
    """A column function: whether an item of ``index`` is found in a text."""

    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            held = np.zeros(len(texts), dtype=bool)
            for start, end in groups_by_size(texts):
                for text, *_ in index.matches(texts[start:end], similarity):
                    held[start + text] = True
            yield pd.Series(held)

    return holds


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in which no benchmark item is found."""
    for index in _item_indexes(read_corpus_table(spark, data_dir, "benchmark"), SIMILARITY):
        docs = docs.where(~_holds_item(index, SIMILARITY)("text"))
    return docs.select(*DOCUMENT_COLUMNS)
