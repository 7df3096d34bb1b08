"""Secrets found in texts, against plain searches and direct entropies."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexisense.llm.secret_scan import ALLOWED, WINDOW, document_secrets, find_secrets, secrets_of, window_entropies
from lexisense.llm.tables import read_documents

HARMLESS = re.compile("|".join(f"(?:{pattern})" for pattern in ALLOWED))
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m.group(2)) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


@pytest.mark.parametrize("length", [1, 5, WINDOW, 200])
def test_entropy_is_that_of_each_window(length):
    text = "".join(random.Random(length).choices("abcdef01", k=length))
    width = min(length, WINDOW)
    expected = [-sum(n / width * math.log2(n / width) for n in Counter(text[i:i + width]).values())
                for i in range(length - width + 1)]
    assert list(window_entropies(text)) == pytest.approx(expected, abs=1e-9)


def test_random_strings_are_found_and_harmless_ones_are_not():
    draw = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    # Made-up keys that no service has issued.
    keys = ["".join(draw.choices(letters, k=40)) for _ in range(200)]
    found = [secrets_of(f"see {key} there", HARMLESS) for key in keys]
    assert sum(bool(f) and f[0][0] == "random" for f in found) >= 198
    for text in ("Donaudampfschifffahrtsgesellschaft", "a-long-path/with-many-parts/2024/index", "x" * 50, "=" * 80,
                 "123e4567-e89b-12d3-a456-426614174000", "12345678901234567890123", "getUserAccountSettingsPage2"):
        assert secrets_of(f"see {text} there", HARMLESS) == []


def test_secrets_of_odd_rows(spark):
    # Made-up credentials: too short, nested in one another, cased oddly, with letters that only fold to ASCII.
    texts = ['Password: "hunter22"', "secret: token: abcdef123", "paſsword=abcdefgh", "tOKEN='abc'", "AKIA" + "A1" * 8,
             "AKIAAKIA" + "B" * 11, "api_key=" + "0a" * 20, "é👍 apikey = deadbeef", None, "", "0a" * 11, "f" * 30, "passwd==abcdef"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("secrets", F.lit(1))
    rows = find_secrets(table).collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] != "random"] for r in rows] == [
        known_spans(t or "") for t in texts]
    assert find_secrets(table.limit(0)).count() == 0


def test_secrets_of_all_documents(spark, sf001):
    texts = {row["doc_id"]: row["text"] or "" for row in read_documents(spark, sf001).collect()}
    found = document_secrets(spark, sf001).collect()
    assert len(found) == len(texts) and sum(row["n_hex"] for row in found) > 0
    for row in found:
        expected = known_spans(texts[row["doc_id"]])
        listed = ",".join(":".join(map(str, span)) for span in expected)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [
            sum(kind == own for own, *_ in expected) for kind in ("assign", "access", "hex")]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random")] == [s for s in listed.split(",") if s]


def test_long_strings_take_no_longer_than_others():
    # Made-up strings that invite a pattern to try many ways to match them.
    for text in ("aA" * 50_000 + "!", "ab-" * 50_000 + "A1a", "Ab1_" * 50_000 + "AKIA", "token=" * 20_000):
        secrets_of(text, HARMLESS)
