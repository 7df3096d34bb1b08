"""Fill-in-the-middle examples from texts of any length.

A text is kept as independent zstandard frames with the number of code points up to
the end of each. To move a part of it, only the frames that a cut goes through are
decompressed; whole frames are taken over as they are. What needs all of a text, such
as a checksum, reads its frames in order, one at a time.

An example is the text itself (``plain``) or its parts behind marks: prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
# Of a hundred texts, so many are transformed, and of those so many begin with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20
FRAME_CHARS = 1 << 16
_LEVEL = 1

EXAMPLE = ("struct<n bigint, form string, prefix_chars bigint, middle_chars bigint, "
           "ends array<bigint>, frames array<binary>>")


class FramedText:
    """A text in compressed frames; ``ends`` counts the code points up to each one's end."""

    def __init__(self, ends: list[int] | None = None, frames: list[bytes] | None = None) -> None:
        self.ends = [] if ends is None else ends
        self.frames = [] if frames is None else frames

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def append(self, text: str, frame_chars: int = FRAME_CHARS) -> None:
        """Add ``text`` in frames of its own."""
        compress = zstandard.ZstdCompressor(level=_LEVEL).compress
        for start in range(0, len(text), frame_chars):
            part = text[start:start + frame_chars]
            self._add(compress(part.encode("utf-8", "surrogatepass")), len(part))

    def append_part(self, other: FramedText, start: int, end: int) -> None:
        """Add what ``other`` has between two places; only frames cut by them are decompressed."""
        for i, low, high in other._frames_between(start, end):
            if low <= start or high >= end:
                first = max(start - low, 0)
                if first or high > end:
                    self.append(other._read(i)[first:end - low])
                    continue
            self._add(other.frames[i], high - low)

    def read(self, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The text between two places, frame by frame."""
        end = len(self) if end is None else end
        for i, low, high in self._frames_between(start, end):
            part = self._read(i)
            yield part if start <= low and high <= end else part[max(start - low, 0):end - low]

    def find(self, mark: str) -> int:
        """The first place of ``mark``, also where it spans frames; -1 if there is none."""
        held, at = "", 0
        for part in self.read():
            place = (held + part).find(mark)
            if place >= 0:
                return at - len(held) + place
            at += len(part)
            held = (held + part)[1 - len(mark):]
        return -1

    def _add(self, frame: bytes, chars: int) -> None:
        self.ends.append(len(self) + chars)
        self.frames.append(frame)

    def _read(self, i: int) -> str:
        return zstandard.ZstdDecompressor().decompress(self.frames[i]).decode("utf-8", "surrogatepass")

    def _frames_between(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Number, first and last place of the frames that hold the text between two places."""
        i = bisect_right(self.ends, start)
        while i < len(self.frames) and start < end:
            low, high = int(self.ends[i - 1]) if i else 0, int(self.ends[i])
            if low >= end:
                break
            yield i, low, high
            i += 1


def choose_cuts(key: str, n: int) -> tuple[int, int, str]:
    """Where the prefix and the middle of a text of ``n`` code points end, and its form.

    All follow from a checksum of ``key``, so they are the same in every run.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, transform, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    cuts = sorted((one % (n + 1), two % (n + 1)))
    form = "plain" if not n or transform % 100 >= TRANSFORMED else "spm" if order % 100 < SUFFIX_FIRST else "psm"
    return cuts[0], cuts[1], form


def arrange(text: FramedText, first: int, second: int, form: str) -> FramedText:
    """The example that ``text``, cut at two places, becomes in ``form``."""
    if form == "plain":
        return text
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    example = FramedText()
    for mark in (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE):
        example.append(mark)
        example.append_part(text, *parts[mark])
    return example


def restore(example: FramedText, form: str) -> Iterator[str]:
    """The original text of an example, frame by frame."""
    if form == "plain":
        yield from example.read()
        return
    places = sorted((example.find(mark), mark) for mark in MARKS)
    parts = {mark: (place + len(mark), end) for (place, mark), (end, _) in pairwise([*places, (len(example), "")])}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from example.read(*parts[mark])


def fill_in_middle(df: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                   example_col: str = "example") -> DataFrame:
    """Replace ``text_col`` by ``example_col``, the text's training example.

    The example has the fields n (code points of the text), form, prefix_chars and
    middle_chars (null if plain), and its own text as ``frames`` with their ``ends``;
    :func:`example_text` reads it. Seed and id decide cuts and form. A text that holds a
    mark stays plain, as does an empty one; a null text counts as empty and a null id as
    an empty one. Rows that repeat an id and a text have equal examples. Another column
    called ``example_col`` is replaced.
    """

    @F.pandas_udf(EXAMPLE)
    def transform(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = []
            for key, text in zip(keys, texts.fillna(""), strict=True):
                first, second, form = choose_cuts(key, len(text))
                if any(mark in text for mark in MARKS):
                    form = "plain"
                framed = FramedText()
                framed.append(text)
                example = arrange(framed, first, second, form)
                sizes = (None, None) if form == "plain" else (first, second - first)
                rows.append((len(text), form, *sizes, example.ends, example.frames))
            frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "ends", "frames"])
            yield frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    return df.withColumn(example_col, transform(key, F.col(text_col))).drop(
        *({text_col} - {example_col}))


def _framed(frame: pd.DataFrame) -> Iterator[tuple[FramedText, str]]:
    for ends, frames, form in zip(frame["ends"], frame["frames"], frame["form"], strict=True):
        yield FramedText(list(ends), list(frames)), form


def example_text(example: str | Column) -> Column:
    """The text of an example column."""

    @F.pandas_udf("string")
    def read(frame: pd.DataFrame) -> pd.Series:
        return pd.Series(["".join(text.read()) for text, _ in _framed(frame)], dtype="object")

    return read(example)


def example_digests(example: str | Column) -> Column:
    """Lower-case hexadecimal SHA-256 of an example's text (``output``) and of the text
    restored from it (``restored``), in UTF-8."""

    def digest(parts: Iterator[str]) -> str:
        total = hashlib.sha256()
        for part in parts:
            total.update(part.encode("utf-8", "surrogatepass"))
        return total.hexdigest()

    @F.pandas_udf("struct<output string, restored string>")
    def digests(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(digest(text.read()), digest(restore(text, form))) for text, form in _framed(frame)],
                            columns=["output", "restored"])

    return digests(example)


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example made of every document, by its checksum, and that of the text restored from it.

    Columns: doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256.
    """
    examples = fill_in_middle(read_documents(spark, data_dir).select("doc_id", "text"))
    return examples.withColumn("digests", example_digests("example")).select(
        "doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
        F.col("digests.output").alias("output_sha256"), F.col("digests.restored").alias("restored_sha256"))
