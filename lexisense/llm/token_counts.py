"""Exact token counts for texts of any length.

A tokenizer run over one huge text holds every token of it in memory. Here such
a text is encoded in overlapping chunks instead. Two neighbouring chunks are
spliced at a position where both of them start a new pre-token: the pre-tokenizer
reads from left to right and never looks back, so from a true boundary on both
encodings are the encoding of the whole text. If an overlap holds no such
position (one very long run of letters, say), it is widened until it does.

Ordinary texts are counted with the same merges in an encoder that is several
times as fast but gives no offsets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import read_documents

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
# How the byte-level pre-tokenizer cuts a text.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
# How far past its end the pre-tokenizer looks to settle a pre-token: two more
# characters of a contraction, or one after a run of white space.
LOOK_AHEAD = 3


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    characters stand for themselves, the other bytes follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_encoder(spec: dict):
    """An encoder with the merges and special tokens of a byte-level BPE ``spec``."""
    import tiktoken

    byte_of = _byte_of_character()
    ranks = {bytes([byte]): byte for byte in range(256)}
    for merge in spec["model"]["merges"]:
        joined = "".join(merge.split(" ") if isinstance(merge, str) else merge)
        ranks.setdefault(bytes(byte_of[c] for c in joined), len(ranks))
    special = {token["content"]: len(ranks) + i for i, token in enumerate(spec.get("added_tokens") or [])}
    return tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


class ChunkedCounter:
    """Counts the tokens of whole texts while encoding a bounded chunk at a time."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        spec = json.loads(tokenizer_json)
        added = spec.get("added_tokens") or []
        self.reach = max([LOOK_AHEAD, *(len(token["content"]) for token in added)])
        split = spec.get("pre_tokenizer") or {}
        # Only this pre-tokenizer is known never to look back.
        self.can_splice = (
            spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(token.get(flag) for token in added
                        for flag in ("lstrip", "rstrip", "single_word", "normalized")))
        model = spec["model"]
        plain = model.get("type") == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
        self.fast = _fast_encoder(spec) if self.can_splice and plain else None

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if self.can_splice and len(text) > self.chunk_chars:
            return self.count_long(text)
        if self.fast:
            return len(self.fast.encode(text, allowed_special="all"))
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _boundaries(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Where pre-tokens start in ``text[start:end]``, with the number of tokens
        before each, and the number of tokens of the chunk."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        starts: dict[int, int] = {}
        previous = None
        for i, (word, (offset, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
            if i == 0 or word != previous:
                starts[start + offset] = i
            previous = word
        return starts, len(encoding)

    def count_long(self, text: str) -> int:
        """The tokens of one text, spliced from overlapping chunks."""
        total, cut, end = 0, 0, min(len(text), self.chunk_chars)
        left, tokens = self._boundaries(text, cut, end)
        overlap = self.overlap_chars
        while end < len(text):
            start = end - overlap
            if start <= cut:
                # The whole chunk is one overlap without a common boundary: make it longer.
                end = min(len(text), end + (end - cut))
                left, tokens = self._boundaries(text, cut, end)
                overlap = self.overlap_chars
                continue
            next_end = min(len(text), start + self.chunk_chars + overlap)
            right, next_tokens = self._boundaries(text, start, next_end)
            splice = next((p for p in right if p in left and p + self.reach <= end), None)
            if splice is None:
                overlap *= 2
                continue
            total += left[splice] - left[cut]
            cut, end, left, tokens = splice, next_end, right, next_tokens
            overlap = self.overlap_chars
        return total + tokens - left[cut]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, chunk_chars: int, overlap_chars: int) -> ChunkedCounter:
    """One counter for all tasks of a Python worker."""
    # One thread for each task: Spark already runs one task for each core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkedCounter(tokenizer_json, chunk_chars, overlap_chars)


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text",
                 count_col: str = "n_tokens", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``count_col``: the number of tokens of the whole ``text_col``.

    ``tokenizer_path`` is a tokenizers JSON file. It is read once here and sent
    with the job, so executors need no copy of it. No begin, end or padding
    token is added; strings of special tokens inside a text count as the
    tokenizer's default has it. A null or empty text has 0 tokens. A column
    already called ``count_col`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_json, chunk_chars, overlap_chars)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts.fillna("")], dtype="int64")

    return df.withColumn(count_col, tokens(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    1,024 tokens.

    Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit. The tokenizer file
    defaults to the byte-level BPE vocabulary in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return count_tokens(docs, path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
