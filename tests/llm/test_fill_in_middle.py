"""Fill-in-the-middle examples against the plain way to make them."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from lexisense.llm.fill_in_middle import FramedText, arrange, document_examples, example_text, fill_in_middle, restore
from lexisense.llm.tables import read_documents


def plain_way(seed: int, key, text: str | None) -> tuple[str, int, str, int | None, int | None, str]:
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i * 8:i * 8 + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return text, len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return text, len(text), form, a, b - a, output


@pytest.mark.parametrize("frame", [1, 2, 7, 1000])
def test_frames_are_cut_moved_and_restored(frame):
    # Made-up text with parts of the marks, also where parts meet.
    text = "<<S<M é👍 abc <P <S> no".replace("<S>", "<S") * 5
    framed = FramedText()
    framed.append(text, frame)
    assert len(framed) == len(text) and "".join(framed.read()) == text
    for first in range(0, len(text) + 1, 3):
        for second in range(first, len(text) + 1, 5):
            assert "".join(framed.read(first, second)) == text[first:second]
            for form in ("psm", "spm", "plain"):
                assert "".join(restore(arrange(framed, first, second, form), form)) == text


def test_whole_frames_are_moved_as_they_are():
    framed = FramedText()
    framed.append("abcdefghij" * 10, 10)
    example = arrange(framed, 25, 95, "psm")
    assert "".join(example.read()) == "<P>" + ("abcdefghij" * 10)[:25] + "<S>fghij<M>" + ("abcdefghij" * 10)[25:95]
    assert len(set(map(id, framed.frames)) & set(map(id, example.frames))) == 8


def test_examples_of_odd_rows(spark):
    # Made-up rows: marks in a text, missing ids and texts, a repeated row and columns with the added names.
    rows = [(i, f"text é {i} " * (i % 7 + 1)) for i in range(300)]
    rows += [(None, "no id"), (5, None), (6, ""), (7, "has <M> in it"), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"example": F.lit(1), "form": F.lit("x")})
    found = fill_in_middle(table).select(
        "doc_id", "form", "example.*", example_text("example").alias("output"), F.col("example.form").alias("own")).collect()
    expected = [plain_way(1, *row) for row in rows]
    assert [(r["n"], r["own"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found] == [e[1:] for e in expected]
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0


def test_digests_of_all_documents(spark, odd):
    texts = {row["doc_id"]: row["text"] for row in read_documents(spark, odd).collect()}
    found = document_examples(spark, odd).collect()
    assert len(found) == len(texts)
    for row in found:
        text, n, form, prefix, middle, output = plain_way(1, row["doc_id"], texts[row["doc_id"]])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text)]
        assert tuple(row) == (row["doc_id"], n, form, prefix, middle, *digests)
