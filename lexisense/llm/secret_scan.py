"""Secrets in texts: passwords, tokens and keys, found by form and by randomness.

Candidates are strings that look like an assignment to a secret's name, an access key
or a long hexadecimal value, and any other long run of key characters. A window slides
over each candidate's runs of hexadecimal and of key characters and measures their
Shannon entropy, counting only the character that enters and the one that leaves.
Candidates of a known form are reported with their entropy. Others are reported where it
is high, unless they are on a list of harmless forms such as words and identifiers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.tables import read_documents

# Known forms: the pattern, and which group must have at least how many characters.
# A run that is too short holds no longer one, so its least length stands in the pattern.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
KINDS = (*FORMS, RANDOM)
WINDOW = 20
# Character classes and the entropy in bits from which a window of each looks random.
CLASSES = (
    (re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0),
    (re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.6),
)
# Harmless strings: words and numbers, also joined, and universally unique identifiers.
# What a part has matched is never given back, so that no string takes long.
_WORD = r"(?:(?:[A-Z]?[a-z]++)++[0-9]{0,4}+|[A-Z]++|[0-9]++)"
ALLOWED = (
    rf"[-+/_=]*+{_WORD}(?:[-+/_=]++{_WORD})*+[-+/_=]*+",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
)
FINDING = "array<struct<kind string, start bigint, end bigint, entropy double>>"
# count * log2(count), the terms of a window's entropy.
_TERM = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def window_entropies(text: str) -> Iterator[float]:
    """The entropy in bits of every window of ``text``; of a shorter text, that of all of it."""
    width = min(WINDOW, len(text))
    counts: dict[str, int] = {}
    total = 0.0
    for i, entering in enumerate(text):
        if i >= width:
            leaving = text[i - width]
            n = counts[leaving]
            counts[leaving] = n - 1
            total += _TERM[n - 1] - _TERM[n]
        n = counts.get(entering, 0)
        counts[entering] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= width - 1:
            yield max(0.0, math.log2(width) - total / width)


def _random_runs(text: str, allowed: re.Pattern[str]) -> Iterator[tuple[int, int, float]]:
    """Start, end and highest entropy of the parts of ``text`` whose windows look random."""
    for characters, least in CLASSES:
        for run in characters.finditer(text):
            if allowed.fullmatch(run.group()):
                continue
            start = end = -1
            most = 0.0
            for i, entropy in enumerate(window_entropies(run.group()), run.start()):
                if entropy < least:
                    continue
                if start >= 0 and i > end:
                    yield start, end, most
                    start = -1
                start, most = (i, entropy) if start < 0 else (start, max(most, entropy))
                end = i + WINDOW
            if start >= 0:
                yield start, end, most


def secrets_of(text: str, allowed: re.Pattern[str]) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, entropy) of the secrets in ``text``, by start and kind."""
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((kind, *match.span(), max(window_entropies(match.group(group)))))
    known = sorted((start, end) for _, start, end, _ in found)
    reach = 0  # how far known secrets and random runs reported so far go
    for start, end, entropy in sorted(_random_runs(text, allowed), key=lambda run: (run[0], -run[1])):
        if end > reach and not any(a < end and start < b for a, b in known):
            found.append((RANDOM, start, end, entropy))
            reach = end
    return sorted(found, key=lambda secret: (secret[1], KINDS.index(secret[0])))


def find_secrets(df: DataFrame, text_col: str = "text", secrets_col: str = "secrets",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``secrets_col``: the secrets in every whole text.

    Each has a kind (``assign``, ``access``, ``hex`` or ``random``), start and end in
    code points (the end is exclusive) and the highest entropy of its windows. They are
    ordered by start. Strings that match a pattern of ``allowed`` as a whole are never
    ``random``; known forms are always reported. A null or empty text has none. A column
    called ``secrets_col`` is replaced.
    """
    harmless = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")

    @F.pandas_udf(FINDING)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "entropy"), secret, strict=True))
                              for secret in secrets_of(text, harmless)] for text in texts.fillna("")], dtype="object")

    return df.withColumn(secrets_col, find(F.col(text_col)))


def _spans(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (checksum of the spans of known
    forms), spans (all of them, as kind:start:end).
    """
    found = find_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(_spans(known), 256).alias("base_sha256"),
                        _spans(F.col("secrets")).alias("spans"))
