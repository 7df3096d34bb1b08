"""Shards that each hold the whole mixture of sources.

Rows are shuffled by a seeded hash within their source. A row's place there,
divided by the source's size, is its fractional rank; sorted by it, the sources
interleave in proportion everywhere. Cutting that order into equal runs gives
shards whose sizes differ by at most one row and whose mixtures agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.numbering import cell_starts, group_key, number_rows
from lexisense.llm.tables import DOCUMENT_COLUMNS, read_documents

SHARDS = 40
CELL_BITS = 12
# Bytes that a row takes in a shard besides its text.
ROW_BYTES = 16


def interleave_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 11,
                           source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in it, from 0).

    A null source is a source like any other. Rows that repeat an id are copies
    and may swap places with each other. Columns named shard or slot are
    replaced; names starting with ``_shard`` are reserved. An empty table stays empty.
    """
    rows = (df.drop("shard", "slot").withColumn("_shard_source", group_key(source_col))
            .withColumn("_shard_draw", F.xxhash64(F.lit(seed), F.col(id_col)))
            .withColumn("_shard_cell", F.shiftright("_shard_draw", 64 - CELL_BITS)))
    cells = rows.groupBy("_shard_source", "_shard_cell").agg(F.count("*").alias("_n"))
    sizes = cells.groupBy("_shard_source").agg(F.sum("_n").alias("_shard_size"))
    starts = cell_starts(cells, "_shard_source", "_shard_cell", "_shard_start").drop("_n").join(sizes, "_shard_source")
    ranked = number_rows(rows, starts, "_shard_source", "_shard_cell",
                         [F.col("_shard_draw"), F.col(id_col)], "_shard_rank", "_shard_start")

    # A phase of its own for each source keeps sources of equal size from moving in step.
    phase = F.pmod(F.xxhash64(F.lit(seed), F.col("_shard_source")), F.lit(1 << 20)) / float(1 << 20)
    fraction = (F.col("_shard_rank") + phase) / F.col("_shard_size")
    placed = (ranked.withColumn("_shard_fraction", fraction).withColumn("_shard_all", F.lit(0))
              .withColumn("_shard_cell", F.floor(F.col("_shard_fraction") * (1 << CELL_BITS))))
    # Without a group there are at most 2^CELL_BITS cells: a bounded table.
    steps = placed.groupBy("_shard_all", "_shard_cell").agg(F.count("*").alias("_n"))
    total = steps.agg(F.sum("_n").alias("_shard_total"))
    steps = cell_starts(steps, "_shard_all", "_shard_cell", "_shard_start").drop("_n").join(F.broadcast(total))
    ordered = number_rows(placed, steps, "_shard_all", "_shard_cell",
                          [F.col("_shard_fraction"), F.col("_shard_source"), F.col("_shard_rank")], "_shard_place", "_shard_start")
    return (ordered.withColumn("shard", F.expr(f"int((_shard_place * {shards}) div _shard_total)"))
            .withColumn("slot", F.expr(f"_shard_place - (shard * _shard_total + {shards - 1}) div {shards}"))
            .drop(*[c for c in ordered.columns if c.startswith("_shard")]))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts and equal source mixture.

    Columns: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 (of the
    text; an absent text counts as empty), law (``rows``: shards differ by at
    most one row), shard, slot, grown_shard (null: shards are recut when their
    number changes).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and slot."""
    return interleave_into_shards(docs.select(*DOCUMENT_COLUMNS))
