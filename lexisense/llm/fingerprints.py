"""Fingerprints of documents that tell how much of their content two of them share.

Every 32-byte window of a text has an entropy. Entropies that are rare in the
corpus mark improbable windows, which ordinary language seldom repeats. Where a
window is the most improbable one of its surroundings it becomes a feature.
Features are hashed into Bloom filters of 256 bytes, a new one whenever the last
is full. Two fingerprints are compared by the bits that their filters share,
measured between what chance would give and full agreement.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexisense.llm.words import groups_by_size, mix, powers

WINDOW = 32
# A feature is the most improbable of the windows up to this far on either side.
REACH = 16
FILTER_BYTES = 256
HASHES = 5
FILTER_FEATURES = 160
LEVELS = 1024  # entropies are told apart in so many levels
# Below this share of the highest entropy a window is mere repetition, no feature.
LEAST_ENTROPY = 0.25
_SLICE = 1 << 17
_BITS = FILTER_BYTES * 8
_STEP = np.uint64(0x2545F4914F6CDD1D)
_UNIT = 1 << 10
# count * log2(count), in whole units, so that equal windows have exactly equal sums.
_TERM = np.array([round(c * np.log2(c) * _UNIT) if c else 0 for c in range(WINDOW + 1)])
_GAIN = np.diff(_TERM).astype(np.int32)  # by one more of a byte that occurs so often
_HIGHEST = int(_TERM[WINDOW])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every 32-byte window of ``data``."""
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int32)
    before, after = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for lag in range(1, WINDOW):  # how often each byte occurs in the 31 before and after it
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    first = int(_TERM[np.bincount(data[:WINDOW])].sum())
    change = _GAIN[before[WINDOW:]] - _GAIN[after[:len(data) - WINDOW]]
    repeated = first + np.concatenate(([0], np.cumsum(change, dtype=np.int64)))
    return ((_HIGHEST - repeated) * (LEVELS - 1) // _HIGHEST).astype(np.int32)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text.encode("utf-8", "replace") for text in texts]
    return np.frombuffer(b"".join(encoded), dtype=np.uint8), np.cumsum([0, *map(len, encoded)])


def _windows_of_texts(data: np.ndarray, offsets: np.ndarray, margin: int = 0) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The windows in slices, so that memory doesn't grow with a text: the position of the first
    window, that of the first after the ``margin``, the windows' levels, and which lie
    within one text. Slices overlap by the margin on either side."""
    count = max(len(data) - WINDOW + 1, 0)
    for start in range(0, count, _SLICE):
        first, last = max(start - margin, 0), min(start + _SLICE + margin, count)
        ends = np.repeat(offsets[1:], np.diff(np.clip(offsets, first, last)))
        yield first, start, entropy_levels(data[first:last + WINDOW - 1]), np.arange(first, last) + WINDOW <= ends


def learn_rarity(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """How rare every entropy level is: its rank among all windows of all texts, the
    rarest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for i, j in groups_by_size(texts):
                for _, _, levels, inside in _windows_of_texts(*_joined(texts[i:j])):
                    total += np.bincount(levels[inside], minlength=LEVELS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"level": found, "n": total[found]})

    rows = (df.select(F.col(text_col).alias("text")).mapInPandas(count, "level int, n bigint")
            .groupBy("level").agg(F.sum("n").alias("n")).collect())  # at most LEVELS rows
    seen = np.zeros(LEVELS, dtype=np.int64)
    for row in rows:
        seen[row["level"]] = row["n"]
    rank = np.empty(LEVELS, dtype=np.uint64)
    rank[np.argsort(seen, kind="stable")] = np.arange(LEVELS, dtype=np.uint64)
    return rank


def select_features(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the improbable windows of all texts, and where each text's begin."""
    worst = np.uint64(np.iinfo(np.uint64).max)
    gap = np.full(REACH, worst)
    place = powers(_STEP, _SLICE + 2 * REACH + WINDOW)
    back = powers(np.uint64(pow(int(_STEP), -1, 1 << 64)), _SLICE + 2 * REACH + WINDOW)
    positions, features = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for first, start, levels, inside in _windows_of_texts(data, offsets, margin=REACH):
        part = data[first:first + len(levels) + WINDOW - 1].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(part * place[:len(part)])))
        hashes = mix((sums[WINDOW:] - sums[:-WINDOW]) * back[:len(levels)])
        good = inside & (levels >= LEAST_ENTROPY * LEVELS)
        # Rarity first, then the window's hash: the same choice wherever the text stands.
        keys = np.where(good, (rarity[levels] << np.uint64(53)) | (hashes >> np.uint64(11)), worst)
        # The least key within REACH on either side, by doubling. Windows of other texts are
        # at least WINDOW away, as none spans two texts.
        least, width = np.concatenate((gap, keys, gap)), 1
        while width < REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        around = np.minimum(np.minimum(least[:len(keys)], least[REACH:REACH + len(keys)]), keys)
        chosen = np.flatnonzero((keys == around) & (keys != worst))
        chosen = chosen[(chosen >= start - first) & (chosen < start - first + _SLICE)]
        positions.append(chosen + first)
        features.append(mix(keys[chosen]))
    return np.concatenate(features), np.searchsorted(np.concatenate(positions), offsets)


def digest(features: np.ndarray) -> str:
    """The Bloom filters of a text's features as text: for each the number of features
    (two bytes) and the bits, in base64."""
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    parts = []
    for start in range(0, len(features), FILTER_FEATURES):
        own = features[start:start + FILTER_FEATURES]
        bits = np.zeros(_BITS, dtype=bool)
        for k in range(HASHES):
            bits[((own >> np.uint64(11 * k)) & np.uint64(_BITS - 1)).astype(np.int64)] = True
        parts.append(len(own).to_bytes(2, "big") + np.packbits(bits).tobytes())
    return base64.b64encode(b"".join(parts)).decode()


def digests(texts: list[str], rarity: np.ndarray) -> list[str]:
    """The fingerprints of ``texts``."""
    result = []
    for i, j in groups_by_size(texts):
        features, starts = select_features(*_joined(texts[i:j]), rarity)
        for text, a, b in zip(texts[i:j], starts[:-1], starts[1:], strict=True):
            result.append(digest(features[a:b] if b > a or not text else _whole_text(text)))
    return result


def _whole_text(text: str) -> np.ndarray:
    """A text too short or repetitive for features is one itself."""
    return np.frombuffer(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), dtype=np.uint64)


def _filters(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, FILTER_BYTES + 2)
    return data[:, 0].astype(np.int64) * 256 + data[:, 1], np.ascontiguousarray(data[:, 2:]).view(np.uint64)


def likeness(one: str | None, other: str | None) -> float:
    """How much two fingerprints share, from 0 to 1.

    Each filter of the shorter one counts by its best match in the longer one.
    Equal fingerprints have likeness 1, also if they are empty; an empty and a
    filled one have 0.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    (n, a), (m, b) = sorted((_filters(one), _filters(other)), key=lambda f: int(f[0].sum()))
    score = 0.0
    for count, bits in zip(n, a, strict=True):
        shared = np.bitwise_count(bits[None, :] & b).sum(axis=1, dtype=np.int64)
        own, others = int(np.bitwise_count(bits).sum()), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
        chance = own * others / _BITS
        best = np.minimum(own, others)
        score += count * float(np.clip((shared - chance) / np.maximum(best - chance, 1e-9), 0, 1).max())
    return score / int(n.sum())


def fingerprint_batches(batches: Iterator[pd.DataFrame], columns: dict[str, str], rarity: np.ndarray) -> Iterator[pd.DataFrame]:
    """Replace each text column of ``columns`` by its fingerprint under the given name, batch by batch.

    For jobs that also do other things with the rows in Python: one process for each task
    then does it all, which takes less memory than one for each step.
    """
    for batch in batches:
        result = batch.drop(columns=list(columns))
        for text, name in columns.items():
            result[name] = digests(batch[text].fillna("").tolist(), rarity)
        yield result


def add_fingerprints(df: DataFrame, columns: dict[str, str], rarity: np.ndarray) -> DataFrame:
    """Replace each text column of ``columns`` by its fingerprint under the given name.

    A null text has the fingerprint of an empty one, the empty string. The order of
    the rows within their partitions is kept. Other columns may not carry the new
    names.
    """
    kept = [field for field in df.schema.fields if field.name not in columns]
    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in kept),
                        *(f"`{name}` string" for name in columns.values())])

    return df.mapInPandas(lambda batches: fingerprint_batches(batches, columns, rarity), schema)
