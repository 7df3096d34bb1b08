"""Corpus operators on small tables with odd rows, checked by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexisense.llm import near_duplicates, toxicity
from lexisense.llm.chat_windows import SECTION_TURNS, TURN_TOKENS, format_windows, read_turns
from lexisense.llm.components import connected_components
from lexisense.llm.decontamination import drop_benchmark_leaks, find_benchmark_items
from lexisense.llm.fingerprints import LEVELS, add_fingerprints, learn_rarity
from lexisense.llm.language_mixture import identify_languages, learn_languages
from lexisense.llm.main_text import extract_main_text
from lexisense.llm.mixing import sample_copies
from lexisense.llm.near_duplicates import drop_near_duplicates, near_duplicate_join
from lexisense.llm.sharding import interleave_into_shards
from lexisense.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from lexisense.llm.toxicity import learn_toxicity, score_toxicity

DOCUMENTS = CORPUS_SCHEMAS["documents"]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: one large source, copies, near copies, empty and null texts."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    rows = []
    for i in range(120):
        words = draw.choices(vocabulary, k=draw.randint(1, 80))
        if i % 6 == 1:
            words = rows[-1][1].split()
            words[-1] = "changed" if i % 4 else words[-1]
        rows.append((i, " ".join(words), "en", "big" if i % 3 else f"s{i % 4}", None))
    return rows + [(120, None, None, None, None), (121, "", None, None, 5), (122, "?!", "en", "s1", 2), (123, "?!", "en", "s1", 2)]


@pytest.fixture
def docs(spark, corpus):
    # Columns with the names that operators add must not disturb them.
    return spark.createDataFrame(corpus, DOCUMENTS).withColumns({"size": F.lit("x"), "shard": F.lit("y"), "score": F.lit("z"), "_start": F.lit("s"), "_n": F.lit(0)})


def test_shards_keep_the_mixture(spark, docs, corpus):
    rows = interleave_into_shards(docs, 7).select("doc_id", "source", "shard", "slot").collect()
    assert sorted(row["doc_id"] for row in rows) == [row[0] for row in corpus]
    for source in {row["source"] for row in rows}:
        counts = [sum(r["shard"] == s and r["source"] == source for r in rows) for s in range(7)]
        assert max(counts) - min(counts) <= 3
    sizes = []
    for shard in range(7):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert max(sizes) - min(sizes) <= 1
    assert interleave_into_shards(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_mix_meets_its_targets(spark, docs):
    rows = sample_copies(docs).collect()
    sources = {row["source"] for row in rows}
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(
        1.5 * sum({r["source"]: r["source_size"] for r in rows}.values()))
    for source in sources:
        own = [row for row in rows if row["source"] == source]
        assert own[0]["source_size"] == sum(row["size"] for row in own)
        taken = sum(row["size"] * row["copies"] for row in own)
        assert abs(taken - own[0]["target"]) <= 1.2 * max(row["size"] for row in own)
        assert all(0 <= row["copies"] <= 2 for row in own)
    assert sample_copies(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("block_ngrams", [near_duplicates.BLOCK_NGRAMS, 20])
def test_near_duplicates_equal_brute_force(spark, docs, corpus, monkeypatch, block_ngrams):
    # With small blocks, near copies are dealt into more blocks than there are texts.
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", block_ngrams)
    sets, root = {}, {}
    for i, text, *_ in corpus:
        words = re.findall(r"\w+", (text or "").lower())
        n = min(5, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
        root[i] = i
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}
    found = {row["doc_id"]: (row["class_id"], row["links"]) for row in near_duplicate_join(docs).collect()}
    assert found == {i: (root[i], len(links[i])) for i in sets}
    assert any(links.values())
    assert near_duplicate_join(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_documents_with_repeated_and_missing_ids(spark, tmp_dir):
    # Made-up texts: copies and a near copy under one id and without an id, and another text under that id.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text), (7, text), (None, text), (None, text + " end"), (9, text + " more"), (7, "something else"), (None, "alone")]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)
    found = near_duplicate_join(table).collect()
    expected = [(7, 7, 4), (7, 7, 4), (None, 7, 4), (None, 7, 4), (9, 7, 4), (7, 7, 0), (None, None, 0)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    kept = drop_near_duplicates(spark, table, tmp_dir).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, text), (7, "something else"), (None, "alone")], key=str)

    spark.createDataFrame([(1, text)], CORPUS_SCHEMAS["benchmark"]).write.parquet(f"{tmp_dir}/benchmark.parquet")
    clean = drop_benchmark_leaks(spark, table, tmp_dir).select("doc_id", "text").collect()
    assert sorted(map(tuple, clean), key=str) == sorted(rows[5:], key=str)


def test_near_copies_and_items_in_any_script(spark):
    # Made-up texts: typographic marks for plain ones, and random Chinese and Thai characters.
    draw = random.Random(8)
    words = [f"it's word{i} - \"said\"" for i in range(30)]
    plain = " ".join(words)
    fancy = plain.replace("'", "\u2019").replace(" - ", "\u00a0\u2014\u2009").replace('"', "\u201d")
    chinese = "".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(300))
    thai = "".join(chr(draw.randint(0x0E01, 0x0E2E)) for _ in range(300))
    texts = [plain, fancy, chinese, chinese[:150] + "\u3002" + chinese[150:296], thai, thai[3:], "\uff0c\u3002"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_join(table).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6}
    items = spark.createDataFrame([(1, " ".join(words[5:20])), (2, chinese[40:90]), (3, thai[100:140])], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(table, items).collect()}
    assert found == {(0, 1), (1, 1), (2, 2), (3, 2), (4, 3), (5, 3)}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a bigint, b bigint")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {51: 50}


def test_benchmark_search_on_odd_tables(spark, docs, corpus):
    items = spark.createDataFrame([(1, corpus[2][1]), (2, None), (3, "")], "item_id bigint, text string")
    found = find_benchmark_items(docs, items).collect()
    assert (2, 1) in {(row["doc_id"], row["item_id"]) for row in found} and {row["item_id"] for row in found} == {1}
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_languages_of_mixed_and_empty_texts(spark):
    # Made-up languages with letters of their own.
    rows = [("ab ba aab bba " * 9, "x"), ("cd dc ccd ddc " * 9, "y"), (None, "x"), ("ab", None)]
    names, model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [("aab ba ab",), ("ab ba aab bba " * 20 + "cd dc ccd ddc " * 10,), (None,), ("12 !?",)]
    found = identify_languages(spark.createDataFrame(texts, "text string"), names, model).collect()
    assert [row["lang_pred"] for row in found] == ["x", "x", "und", "und"]
    assert found[1]["lang_shares"]["y"] == pytest.approx(1 / 3, abs=0.05) and found[2]["score"] == 0


def test_toxicity_without_examples_and_with(spark):
    labelled = "doc_id bigint, text string, toxic int"
    clean = [(i, f"plain words number{i} here", 0) for i in range(60)]
    toxic = [(None, f"plain rudeword number{i} here", 1) for i in range(20)]
    model = learn_toxicity(spark.createDataFrame(clean + toxic + [(1, None, 1), (2, "x", None)], labelled))
    texts = spark.createDataFrame([("some RUDEWORD there",), ("some words",), (None,)], "text string")
    scores = [row["score"] for row in score_toxicity(texts, model).collect()]
    assert scores[0] > 0.3 > max(scores[1:])
    nothing = learn_toxicity(spark.createDataFrame([], labelled))
    assert max(row["score"] for row in score_toxicity(texts, nothing).collect()) < 0.01


def test_the_toxicity_sample_is_bounded_when_one_text_is_common(spark, monkeypatch):
    # A third of the made-up labels are on one text.
    sizes = []
    fit = toxicity.posterior_labels
    monkeypatch.setattr(toxicity, "posterior_labels", lambda votes, labels: sizes.append(len(votes)) or fit(votes, labels))
    rows = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same plain text', concat('text ', id % 50, if(id % 7 = 0, ' rudeword', ''))) AS text",
        "int(id % 21 = 7) AS toxic")
    for seed in range(3):
        learn_toxicity(rows, documents=2000, seed=seed)
    assert len(sizes) == 3 and max(sizes) < 2300 and min(sizes) > 1700


def test_fingerprints_of_null_and_equal_texts(spark, docs):
    texts = docs.select("doc_id", "text")
    rarity = learn_rarity(texts)
    assert sorted(rarity.tolist()) == list(range(LEVELS)) and np.issubdtype(rarity.dtype, np.unsignedinteger)
    found = dict(map(tuple, add_fingerprints(texts, {"text": "fingerprint"}, rarity).collect()))
    assert found[120] == found[121] == "" != found[122] == found[123]


def test_conversations_survive_the_template(spark):
    # Made-up turns with control strings, repeated rows, null texts and a turn over the budget.
    rows = [(1, 0, "system", "be <|end|> brief"), (1, 1, "user", "<\\|turn|> a | b <"), (1, 2, "assistant", "<|text|>" * 3),
            (1, 3, "user", "word " * 90), (1, 4, "assistant", "fine"), (1, 5, "user", None), (1, 6, "assistant", "é👍 end"),
            (2, 0, None, "x"), (2, 0, None, "x"), (3, 1, "a<|text|>b", "y"), (3, None, "", "")]
    table = spark.createDataFrame(rows, CORPUS_SCHEMAS["conversations"])
    windows = format_windows(table, budget=60, history=20)
    assert windows.where("conv_id = 1").count() > 1
    found = {row["conv_id"]: row for row in read_turns(windows).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [(role, text or "") for _, _, role, text in rows[:7]]
    assert found[1]["learned"] == "<|text|>" * 3 + "fine" + "é👍 end"
    assert [tuple(t) for t in found[2]["turns"]] == [("", "x")] * 2 and found[2]["learned"] == ""
    assert [tuple(t) for t in found[3]["turns"]] == [("", ""), ("a<|text|>b", "y")]
    assert format_windows(table.limit(0)).count() == 0


def windows_by_hand(turns: list[tuple[str, int]], budget: int, history: int) -> list[tuple[int, int, int]]:
    """(first new turn, turns, repeated turns) of each window, from the role and tokens of each turn."""
    system = int(turns[0][0] == "system")
    head = turns[0][1] if system else 0
    starts = []
    for i in range(len(turns)):
        room = budget if starts in ([], [0]) else budget - history - head
        if i % SECTION_TURNS == 0 or (i > system and sum(n for _, n in turns[starts[-1]:i + 1]) > room):
            starts.append(i)
    found = []
    for first, after in zip(starts, [*starts[1:], len(turns)], strict=True):
        early = first
        while early > system and first and sum(n for _, n in turns[early - 1:first]) <= history:
            early -= 1
        repeated = first - early + system if first else 0
        found.append((first, after - first + repeated, repeated))
    return found


def test_windows_equal_those_chosen_by_hand(spark):
    # Made-up conversations of 1 to 400 turns, some with a system turn, with gaps in the turn numbers.
    draw = random.Random(6)
    rows, expected = [], {}
    for conv, size in enumerate([1, 2, 30, 64, 65, 129, 400, 250]):
        turns = [("system" if i == 0 and conv % 2 else draw.choice(["user", "assistant"]), draw.randint(0, 50)) for i in range(size)]
        rows += [(conv, i * (conv + 1), role, "w " * n) for i, (role, n) in enumerate(turns)]
        expected |= {(conv, first): rest for first, *rest in windows_by_hand([(r, n + TURN_TOKENS) for r, n in turns], 300, 60)}
    draw.shuffle(rows)
    found = format_windows(spark.createDataFrame(rows, CORPUS_SCHEMAS["conversations"]), budget=300, history=60).collect()
    assert {(r["conv_id"], r["window"]): [r["text"].count("<|turn|>"), r["repeated"]] for r in found} == expected
    assert len(found) == len(expected)


def test_a_very_long_conversation_is_spread_over_tasks(spark):
    turns = spark.range(100_100).selectExpr(
        "id div 100000 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "repeat(concat('w', id, ' '), 20) AS text")
    # As with large data: nothing is broadcast or put together again.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in large}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        windows = format_windows(turns).where("conv_id = 0").withColumn("task", F.spark_partition_id())
        sizes = windows.groupBy("task").agg(F.sum(F.size("loss")).alias("learned")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(row["learned"] for row in sizes) == 50_000
    assert len(sizes) == 8 and max(row["learned"] for row in sizes) < 10_000


def test_main_text_keeps_headings_and_drops_what_surrounds_the_article(spark):
    # Made-up pages. Those of a.example mark nothing: only the tree tells their article from the rest.
    rows, expected = [], {}
    for i in range(80):
        paragraphs = [f"text {i} part {j}" for j in range(i % 9 + 1)]
        body = "<h2>References</h2>" + "".join(f"<p>{p}</p>" for p in paragraphs)
        rows.append((i, "http://a.example/x", f"<body><div class='top'><b>Site {i}</b></div><div id='post-{i}'>{body}</div><div>Imprint</div>"))
        expected[i] = " ".join(["References", *paragraphs])
    rows += [(80, None, None), (81, "http://b.example/", "<nav>menu</nav><article><h2>References</h2><p>text</p></article>"),
             (82, "http://b.example/", "<article><p>one <span class='advert'>buy <span>now</span></span>two</p></article><p>three")]
    expected |= {80: "", 81: "References text", 82: "one two three"}
    pages = spark.createDataFrame(rows, CORPUS_SCHEMAS["pages"])
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == expected
    assert extract_main_text(pages.limit(0)).count() == 0


def test_the_style_tree_finds_the_articles_alone(spark, sf001):
    pages = read_corpus_table(spark, sf001, "pages").withColumn("url", F.lit("http://one.example/"))
    marked = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    alone = {r["page_id"]: r["text"] for r in extract_main_text(pages, use_marks=False).collect()}
    assert len(marked) > 200 and all(marked.values()) and alone == marked
