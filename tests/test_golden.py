"""Golden cases for comment filtering and nested listings, and a randomized
check of the tokenizer against a plain-Python statement of its rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexisense.functions.text import PUNCTUATION, STOP_WORDS, standard_tokens
from lexisense.operators import comments as ops
from lexisense.sources.tables import SCHEMAS


def test_filter_comments_cases(spark):
    # Comments made up for the test.
    rows = [
        ("t", "a", 0, "u", "body", 1), ("t", "b", 0, "u", "body", 0), ("t", "c", 0, "u", "body", -1),
        ("t", "d", 0, "u", "body", None), ("t", "e", 0, "u", "[removed]", 5),
        ("t", "f", 0, "u", "[deleted]", 5), ("t", "g", 0, "u", None, 5), ("t", "h", 0, None, "body", 5),
        ("t", "i", 0, "[deleted]", "", 5),
    ]
    comments = spark.createDataFrame(rows, "thread_id string, comment_id string, depth int, "
                                           "author string, body string, score int")
    kept = {r.comment_id for r in ops.filter_comments(comments).collect()}
    assert kept == {"a", "f", "i"}


def _node(cid, score, replies=None, level=0):
    fields = [cid, "u", "body", score, 1, 0, 0, 0, 1.0, f"/p/{cid}", "r/x"]
    return tuple(fields + ([replies] if level < 3 else []))


def test_flatten_keeps_replies_of_filtered_nodes(spark):
    # A chain four levels deep whose top comment has score 0 (not kept).
    leaf = _node("d3", 2, level=3)
    level2 = _node("d2", 2, [leaf], level=2)
    level1 = _node("d1", 2, [level2], level=1)
    top = _node("d0", 0, [level1], level=0)
    empty = _node("e0", 3, None, level=0)
    trees = spark.createDataFrame([("t1", "x", [top, empty]), ("t2", "x", [])],
                                  SCHEMAS["comment_trees"])
    got = sorted((r.comment_id, r.level) for r in ops.flatten_comment_tree(trees).collect())
    assert got == [("d1", 1), ("d2", 2), ("d3", 3), ("e0", 0)]


def java_split_tokens(text):
    """The standard tokens, stated directly in Python."""
    if text is None:
        return None
    cleaned = "".join(c for c in text if c not in PUNCTUATION).lower()
    if cleaned == "":
        words = [""]
    else:
        words = cleaned.split(" ")
        while words and words[-1] == "":
            words.pop()
    return [w for w in words if w not in STOP_WORDS]


def test_tokenizer_matches_its_rules_on_random_texts(spark):
    rng = random.Random(7)
    alphabet = list("aAbB iIsStThHeE.") + list(PUNCTUATION) + ["  ", "\t", "\n", "é", "Ü", "¿", "’"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(400)]
    texts += ["the", " the ", "a.", "I", "is is", "   ", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", standard_tokens(F.col("t")).alias("w")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == java_split_tokens(text), repr(text)


def test_scoring_matches_a_brute_force_count(spark):
    from collections import Counter

    from lexisense.operators import lexicon as lex
    from lexisense.operators import scoring

    rng = random.Random(11)
    vocab = ["good", "bad", "fine", "the", "is", "ok.", "", "Great!", "awful,", "I"]

    def text():
        if rng.random() < 0.1:
            return None
        return " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 6)))

    # Labelled texts and messages made up for the test, with null, empty and stop-word-only rows.
    training = [(text(), rng.choice([0, 1, 1, 2, None])) for _ in range(60)]
    messages = [(rng.choice(["J1", "j1", "J2", "J3"]), text()) for _ in range(80)]
    pos, neg = Counter(), Counter()
    for t, label in training:
        if label in (0, 1) and t is not None:
            (pos if label == 1 else neg).update(java_split_tokens(t))
    known = set(pos) | set(neg)
    job_score: dict[str, int] = {}
    row_scores = []
    for guid, body in messages:
        words = [w for w in (java_split_tokens(body) or []) if w in known]
        score = sum(pos[w] - neg[w] for w in words) if words else None
        row_scores.append((guid.upper(), score))
        if words:
            job_score[guid.upper()] = job_score.get(guid.upper(), 0) + score

    lexicon = lex.train_lexicon(spark.createDataFrame(training, "text string, score int"))
    msgs = spark.createDataFrame(messages, "job_guid string, body string") \
        .withColumn("permalink", F.lit("p")).withColumn("created", F.current_timestamp())
    got = {r.jobid: (r.score, r.results) for r in scoring.predict_sentiment(msgs, lexicon).collect()}
    assert got == {j: (s, int(s >= 0)) for j, s in job_score.items()}
    per_row = Counter((r.jobid, r.score) for r in scoring.score_each_message(msgs, lexicon).collect())
    assert per_row == Counter(row_scores)
