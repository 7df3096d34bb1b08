"""Stored tables: a write counts as a whole or not at all."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexisense.sources import stored
from lexisense.sources.stored import StoredTable, read_stored


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(list(values), "k string, v int")


def stop_before_completion(path: str) -> None:
    """Leave a folder as a write does that is stopped just before its end."""
    os.remove(os.path.join(path, "_SUCCESS"))


def test_a_stopped_replacement_leaves_the_old_table(spark, frame, tmp_dir):
    table = StoredTable(spark, tmp_dir)
    table.replace(frame(("a", 1)))
    table.replace(table.read().withColumn("v", F.col("v") + 1))
    stop_before_completion(f"{tmp_dir}/version=1")
    assert rows(read_stored(spark, tmp_dir)) == {("a", 1): 1}
    assert rows(StoredTable(spark, tmp_dir).replace(frame(("b", 1)))) == {("b", 1): 1}


@pytest.mark.parametrize("stopped", ["replaced_in=1", "added_in=1"])
def test_a_stopped_change_leaves_the_old_rows(spark, frame, tmp_dir, stopped):
    table = StoredTable(spark, tmp_dir)
    table.replace(frame(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    changed = table.add(frame(("a", 5)), replaced=frame(("a", 0), (None, 0), ("c", 0)).select("k"))
    assert rows(changed) == {("a", 5): 1, ("b", 3): 1}
    stop_before_completion(f"{tmp_dir}/{stopped}")
    if stopped == "replaced_in=1":  # written first, so the new rows are not there yet either
        stop_before_completion(f"{tmp_dir}/added_in=1")
    assert rows(read_stored(spark, tmp_dir)) == {("a", 1): 1, ("a", 2): 1, ("b", 3): 1, (None, 4): 1}
    again = StoredTable(spark, tmp_dir).add(frame(("a", 6)), replaced=frame(("a", 0)).select("k"))
    assert rows(again) == {("a", 6): 1, ("b", 3): 1, (None, 4): 1}


def test_changes_are_folded_into_the_table(spark, frame, tmp_dir, monkeypatch):
    monkeypatch.setattr(stored, "MOST_PARTS", 2)
    table = StoredTable(spark, tmp_dir)
    for i in range(7):
        table.add(frame(("a", i), (f"k{i}", i)), replaced=frame(("a", 0)).select("k"))
        assert rows(read_stored(spark, tmp_dir)) == {("a", i): 1} | {(f"k{j}", j): 1 for j in range(i + 1)}
    assert len([f for f in os.listdir(tmp_dir) if f.startswith("version=")]) == 2


def test_numbered_writes_replace_themselves_and_old_versions_go(spark, frame, tmp_dir):
    for table in (StoredTable(spark, tmp_dir), StoredTable(spark, tmp_dir)):  # as after a restart
        for i in (0, 1, 2, 2, 3, 4, 4):
            before = table.read(before=i).first()["v"] if table.exists(before=i) else 0
            table.replace(frame(("a", before + 1)), number=i)
    assert rows(table.read()) == {("a", 5): 1}
    assert len([f for f in os.listdir(tmp_dir) if f.startswith("version=")]) <= 4


def test_there_is_no_table_before_the_first_write(spark, frame, tmp_dir):
    assert not StoredTable(spark, f"{tmp_dir}/t").exists()
    with pytest.raises(FileNotFoundError):
        read_stored(spark, f"{tmp_dir}/t")
    assert rows(StoredTable(spark, f"{tmp_dir}/t").replace(frame().limit(0))) == Counter()
