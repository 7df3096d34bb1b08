"""The corpus pipeline: what each stage keeps, and how a stopped run goes on."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from lexisense.llm.decontamination import find_benchmark_items
from lexisense.llm.mixing import sample_copies
from lexisense.llm.near_duplicates import near_duplicate_join
from lexisense.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from lexisense.sources.stored import read_stored


def ids(df) -> Counter:
    return Counter(row["doc_id"] for row in df.select("doc_id").collect())


def test_every_stage_does_its_work(spark, sf001, tmp_dir):
    result = corpus_pipeline.run(spark, sf001, tmp_dir)
    docs = read_documents(spark, sf001)
    toxic = {r["doc_id"]: r["toxic"] for r in read_corpus_table(spark, sf001, "labels").where("toxic IS NOT NULL").collect()}
    stages = {name: read_stored(spark, f"{tmp_dir}/{name}") for name, _ in corpus_pipeline.STAGES}
    assert all(stages[name].columns == DOCUMENT_COLUMNS for name in list(stages)[:-1])

    clean = ids(stages["toxicity"])
    gone = ids(docs) - clean
    assert not clean - ids(docs)
    # Clean documents stay. Of the 51 toxic ones, those in languages with few examples are hard to learn.
    assert sum(i in gone for i, label in toxic.items() if not label) <= 1
    assert sum(i in gone for i, label in toxic.items() if label) > 0.7 * sum(toxic.values())

    groups = near_duplicate_join(stages["toxicity"]).select("class_id").distinct()
    assert ids(stages["near_duplicates"]) == Counter(r["class_id"] for r in groups.collect())

    leaked = find_benchmark_items(stages["near_duplicates"], read_corpus_table(spark, sf001, "benchmark"))
    assert ids(stages["decontamination"]) == ids(stages["near_duplicates"]) - Counter(set(ids(leaked)))

    copies = {r["doc_id"]: r["copies"] for r in sample_copies(stages["decontamination"]).collect() if r["copies"]}
    assert ids(stages["mixing"]) == Counter(copies) == ids(result)
    places = Counter((r["shard"], r["slot"]) for r in result.collect())
    assert max(places.values()) == 1 and len({shard for shard, _ in places}) == 40


def test_a_stopped_run_goes_on_after_its_last_complete_stage(spark, sf001, tmp_dir, monkeypatch):
    ran = []

    def stage(name, fails=False):
        def work(spark, docs, data_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.where("doc_id % 2 = 0") if name == "a" else docs
        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True)])
    try:
        corpus_pipeline.run(spark, sf001, tmp_dir)
    except RuntimeError:
        pass
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b")])
    result = corpus_pipeline.run(spark, sf001, tmp_dir)
    assert ran == ["a", "b", "b"] and ids(result) == ids(read_documents(spark, sf001).where("doc_id % 2 = 0"))
    assert sorted(os.listdir(tmp_dir)) == ["a", "b"]
