"""From raw documents to shards of training data, in five stages.

Each stage takes (spark, documents, data_dir) and returns what it keeps; the
benchmark and the toxicity labels are read from ``data_dir``. Every stage is
written as Parquet and read back by the next. A run into a folder of its own goes on
after the last stage that an earlier run there completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexisense.llm.decontamination import drop_benchmark_leaks
from lexisense.llm.mixing import mix_documents
from lexisense.llm.near_duplicates import drop_near_duplicates
from lexisense.llm.sharding import shard_documents
from lexisense.llm.tables import read_documents
from lexisense.llm.toxicity import drop_toxic
from lexisense.session import scratch_path
from lexisense.sources.stored import StoredTable

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_documents),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages over the documents of ``data_dir``; returns the sharded corpus.

    The stages are stored tables in ``folder``, by default a new one. Those that are
    complete there are read instead of run, so use a folder for one ``data_dir`` only.
    """
    docs = read_documents(spark, data_dir)
    folder = folder or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{folder}/{name}")
        docs = table.read() if table.exists() else table.replace(stage(spark, docs, data_dir))
    return docs
