"""Operators that look at one text at a time, without Spark: chunks, windows, features, markup."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from lexisense.llm import fingerprints
from lexisense.llm.decontamination import ItemIndex
from lexisense.llm.fingerprints import LEVELS, WINDOW, digests, entropy_levels, likeness
from lexisense.llm.main_text import read_page
from lexisense.llm.near_duplicates import choose_bands
from lexisense.llm.token_counts import TOKENIZER_FILE, ChunkedCounter
from lexisense.llm.toxicity import posterior_labels
from lexisense.llm.words import hash_words, ngrams


def test_words_do_not_depend_on_neighbours():
    together, offsets = hash_words(["One two, THREE", "", "two three", "!?"])
    assert offsets.tolist() == [0, 3, 3, 5, 5]
    assert together[1:3].tolist() == together[3:5].tolist() == hash_words(["two three"])[0].tolist()
    assert len(ngrams(together[:3], 5)) == 1 and len(ngrams(together[:0], 5)) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_spliced_chunks_count_like_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    spliced, fast = ChunkedCounter(spec, chunk_chars=40, overlap_chars=8), ChunkedCounter(spec)
    # Made-up pieces that pre-tokenizers treat differently at an end and in the middle.
    pieces = ["<|endoftext|>", "'re", " 's", "   ", "\n\n", " foo", "bar", "12", "!!", "é", "日本", "x" * 90, "'", "r", "<|endof"]
    draw = random.Random(1)
    for _ in range(500):
        text = "".join(draw.choices(pieces, k=50))
        expected = len(whole.encode(text, add_special_tokens=False))
        assert spliced.count_long(text) == fast.count(text) == expected


def test_entropy_is_that_of_each_window():
    data = np.frombuffer(b"the cat sat on the mat, and then it sat on the hat again" * 3, dtype=np.uint8)
    levels = entropy_levels(data)
    for i in (0, 7, len(levels) - 1):
        _, n = np.unique(data[i:i + WINDOW], return_counts=True)
        entropy = -(n / WINDOW * np.log2(n / WINDOW)).sum() / np.log2(WINDOW)
        assert levels[i] == pytest.approx(entropy * (LEVELS - 1), abs=1.5)


def test_fingerprints_tell_shared_content():
    draw = random.Random(3)
    a, b = ("".join(draw.choices("abcdefghij klmnop", k=3000)) for _ in range(2))
    rarity = np.arange(LEVELS, dtype=np.uint64)
    alone, other, mixed, again = digests([a, b, a[:1500] + b[:1500], a], rarity)
    assert alone == again == digests([a], rarity)[0]
    assert likeness(alone, again) == 1 and 0.3 < likeness(alone, mixed) < 0.8 and likeness(alone, other) < 0.2
    assert digests(["", "x"], rarity)[0] == "" != digests(["", "x"], rarity)[1]


def test_benchmark_items_are_found_inside_texts():
    items = ["alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi", "one two"]
    index = ItemIndex([7, 8], items)
    texts = ["words before " + items[0].upper() + ", and after", "one", "two", "", items[0].replace("alpha", "omega"),
             items[0].replace("eta theta", "other words")]
    found = {(text, item): round(score, 2) for text, item, score, _, _ in index.matches(texts, 0.8)}
    assert found == {(0, 7): 1.0, (4, 7): 0.82}
    assert not list(ItemIndex([], []).matches(texts, 0.8))


@pytest.mark.parametrize("vocabulary", [3, 4000])
def test_edited_benchmark_items_are_found_like_by_brute_force(vocabulary):
    # Made-up items of random words; with three words, shingles repeat within an item.
    draw = random.Random(2)
    words = [f"w{i}" for i in range(vocabulary)]
    items, texts, expected = [], [], {}
    for number in range(60):
        item = draw.choices(words, k=draw.choice([30, 100, 180]))
        run, edited = list(item), (len(item) - 4) // 9 - 4 if number % 2 else len(item) // 50
        for place in range(at := draw.randrange(len(item) - 20), at + edited) if number % 2 else draw.sample(range(len(item)), edited):
            run[place] = "edited"
        text = draw.choices(words, k=20) + run + draw.choices(words, k=20)
        own = Counter(tuple(item[i:i + 5]) for i in range(len(item) - 4))
        for start in range(len(text) - len(item) + 1):
            held = Counter(tuple(text[i:i + 5]) for i in range(start, start + len(item) - 4))
            score = (held & own).total() / (held | own).total()
            if score >= 0.8:
                expected[number] = max(score, expected.get(number, 0))
        items.append(" ".join(item))
        texts.append(" ".join(text))
    found = {text: score for text, item, score, _, _ in ItemIndex(list(range(60)), items).matches(texts, 0.8) if text == item}
    assert len(expected) > 40 and found == pytest.approx(expected)


def test_benchmark_items_cut_by_the_end_of_a_text_are_found():
    item = [f"w{i}" for i in range(44)]
    found = ItemIndex([1], [" ".join(item)]).matches([" ".join(item[7:] + ["x"] * 50), " ".join(["x"] * 50 + item[:-7])], 0.8)
    assert [(text, round(score, 3), first) for text, _, score, first, _ in found] == [(0, 0.825, 0), (1, 0.825, 50)]


def test_page_blocks():
    # A made-up page with unclosed elements, markup in attributes and site elements.
    html = ("<html><head><title>T</title><script>a='</p>'</script></head><body><nav><p>menu</nav>"
            "<header>site</header><article><header><h1>Head &amp; tail</h1></header><p title='a > b'>One<b>two</b><br>three"
            "<p>four<!-- no --><aside>advert</aside></article><div class='post-comments'><p>nice</p></div><footer>end")
    blocks, arrangements = read_page(html)
    assert [block.text for block in blocks if not block.is_site] == ["Head & tail", "Onetwo three", "four"]
    assert [block.text for block in blocks if block.is_site] == ["menu", "site", "advert", "nice", "end"]
    assert dict(arrangements)["/html/body/article"] == "header p p aside"
    assert read_page("") == ([], []) and read_page("a < b")[0] == [("", "a < b", False, False)]


def test_band_choice_reaches_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 128


def test_label_model_finds_toxic_texts_that_annotators_missed():
    draw = np.random.default_rng(0)
    truth = draw.random(2000) < 0.2
    votes = np.column_stack([np.where(truth, draw.random(2000) < 0.7, draw.random(2000) < 0.02) for _ in range(12)])
    labels = np.where(draw.random(2000) < 0.1, ~truth, truth)
    found = posterior_labels(votes, labels.astype(float)) > 0.5
    assert found[truth].mean() > 0.98 > labels[truth].mean() and (found == truth).mean() > (labels == truth).mean()


def test_fingerprints_do_not_depend_on_slices(monkeypatch):
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcdefgh é", k=draw.choice([0, 5, 31, 32, 33, 400, 3000]))) for _ in range(60)]
    rarity = np.random.default_rng(4).permutation(LEVELS).astype(np.uint64)
    whole = digests(texts, rarity)
    assert whole == [digests([text], rarity)[0] for text in texts]
    monkeypatch.setattr(fingerprints, "_SLICE", 100)
    assert digests(texts, rarity) == whole
