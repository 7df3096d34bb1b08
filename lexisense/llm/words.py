"""Hashed words and word n-grams of many texts at once, as numpy arrays.

A word is a run of letters, digits or underscores, compared in lower case. Punctuation,
symbols and spaces of any script separate words, so typographic and plain quotes or
dashes make no difference. In scripts written without spaces between words, every
character is a word. Hashes have 64 bits and depend on the word alone, so they agree
between tasks and runs.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np

NGRAM_WORDS = 5
# Texts are hashed in groups of about this many characters, to bound memory.
GROUP_CHARS = 1 << 20

_random = np.random.default_rng(20240501)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.array([i >= 128 or chr(i).isalnum() or chr(i) == "_" for i in range(256)])
_BYTE_VALUES[~_IN_WORD] = 0
_PLACE_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)

# Scripts without spaces between words: Thai to Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def _separators() -> str:
    """The members of a character class: punctuation, symbols, spaces and control characters beyond ASCII."""
    inside = np.array([unicodedata.category(chr(i))[0] in "PSZC" and not 0xD800 <= i < 0xF900 for i in range(128, 1 << 16)])
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)) + 128
    return "".join(rf"\u{a:04x}-\u{b - 1:04x}" for a, b in zip(edges[::2], edges[1::2], strict=True)) + "\U0001f000-\U0001faff"


_APART = re.compile(f"([{_UNSPACED}])|[{_separators()}]")


def plain_words(text: str) -> str:
    """``text`` in lower case, with spaces wherever words end at other than ASCII characters."""
    if not text.isascii():
        text = _APART.sub(r" \1 ", unicodedata.normalize("NFKC", text))
    return text.lower()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def powers(step: np.uint64, n: int) -> np.ndarray:
    """``step`` to the powers 1..n, modulo 2^64."""
    return np.multiply.accumulate(np.full(n, step, dtype=np.uint64))


def groups_by_size(texts: list[str], most: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into slices of about ``most`` characters; a longer text stands alone."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > most:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: list[str], stem_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all ``texts`` in order, and where each text's words
    begin in them (one more entry marks the end). With ``stem_bytes`` only the
    first so many UTF-8 bytes of a word count."""
    encoded = [plain_words(text).encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    offsets = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), offsets
    place = powers(_PLACE_STEP, int((ends - starts).max()) + 1)
    if stem_bytes:
        place[stem_bytes:] = 0
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # in slices, so that a huge text needs little extra memory
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + GROUP_CHARS)))
        low, high = starts[first], ends[last - 1]
        begins = starts[first:last] - low
        within = np.arange(high - low) - np.repeat(begins, np.diff(begins, append=high - low))
        values = _BYTE_VALUES[data[low:high]] * place[np.minimum(within, len(place) - 1)]
        hashes[first:last] = np.add.reduceat(values, begins)
        first = last
    return mix(hashes), offsets


def ngrams(words: np.ndarray, n: int = NGRAM_WORDS) -> np.ndarray:
    """Hashes of all runs of ``n`` words of one text, in order and with repeats.

    A text of fewer words has one n-gram, all of it; a text without words has none.
    """
    if len(words) == 0:
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i, factor in enumerate(powers(_GRAM_STEP, n)):
        total = total + words[i:len(words) - n + 1 + i] * factor
    return mix(total)
