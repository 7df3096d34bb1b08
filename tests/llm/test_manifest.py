"""The manifest's hash tree against one built level by level."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lexisense.llm.manifest import BLOCK_LEVELS, add_witnesses, document_witnesses, fold_witness, witness_checksum
from lexisense.llm.tables import read_documents


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def level_by_level(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``leaves`` and the nodes left and right of each one's path."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = level[i // 3 * 3:i // 3 * 3 + 3]
            path.append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        at = [i // 3 for i in at]
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def manifest_of(rows: list[tuple]) -> dict:
    """(group, id, leaf) to the leaf's path, subroot and root."""
    groups = defaultdict(list)
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups[group].append((key, leaf))
    trees = {group: level_by_level([leaf for _, leaf in own]) for group, own in groups.items()}
    root, above = level_by_level([subroot for subroot, _ in trees.values()])
    found = {}
    for (group, (subroot, paths)), upper in zip(trees.items(), above, strict=True):
        for (key, leaf), path in zip(groups[group], paths, strict=True):
            found.setdefault((group, key, leaf), []).append((path + upper, subroot, root))
    return found


@pytest.mark.parametrize("levels", [1, 2, BLOCK_LEVELS])
def test_witnesses_equal_the_tree(spark, levels):
    # Made-up rows: groups of 1 to 100, one without a key, repeated and missing ids.
    sizes = {None: 4, "": 1, "a": 100, "b": 9, "é": 10, "\U0001f44d": 2, "￮": 3}
    rows = [(group, i * 7 % size or None, digest(str(group), str(i // 2))) for group, size in sizes.items() for i in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "source string, doc_id bigint, leaf string").withColumn("root", F.lit("old"))
    found = defaultdict(list)
    for row in add_witnesses(table, block_levels=levels).withColumn("folded", fold_witness("leaf")).collect():
        path = [(step["left"], step["right"]) for step in row["witness"]]
        found[row["source"], row["doc_id"], row["leaf"]].append((path, row["subroot"], row["root"]))
        assert row["folded"] == row["root"]
    expected = manifest_of(rows)
    assert {key: sorted(own) for key, own in found.items()} == {key: sorted(own) for key, own in expected.items()}
    assert add_witnesses(table.limit(0)).count() == 0


def test_a_single_row_is_its_own_root(spark):
    row = add_witnesses(spark.createDataFrame([("s", 1, "ab")], "source string, doc_id bigint, leaf string")).withColumn(
        "proof", witness_checksum()).first()
    assert (row["witness"], row["subroot"], row["root"], row["proof"]) == ([], "ab", "ab", digest(""))


def test_changed_documents_fail_the_check(spark, odd):
    def leaf(row, text) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (
            row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))

    docs = {row["doc_id"]: row for row in read_documents(spark, odd).collect()}
    tree = manifest_of([(row["source"], key, leaf(row, row["text"])) for key, row in docs.items()])
    from zlib import crc32
    failed = 0
    for row in document_witnesses(spark, odd).collect():
        doc = docs[row["doc_id"]]
        own = leaf(doc, doc["text"])
        (path, subroot, root), = tree[doc["source"], row["doc_id"], own]
        folded = own
        if crc32(str(row["doc_id"]).encode()) % 2 == 0 and doc["text"] is not None:
            folded = leaf(doc, doc["text"].replace("\n", ""))
        for left, right in path:
            folded = digest(left, folded, right)
        proof = digest(*(left + right for left, right in path))
        assert tuple(row) == (row["doc_id"], own, subroot, root, proof, folded, folded == root)
        failed += not row["verified"]
    assert failed
