"""Mixing sources to target weights by systematic sampling.

Every document of a source is wanted the same number of times on average: its
source's target over its source's size. Walking through the source, these
expected copies add up; starting from one random offset, a document is taken
once for every whole number that the sum passes. Documents are walked in order
of size, so what one large document takes too much the next one gives back, and
the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexisense.llm.numbering import cell_starts, group_key, number_rows
from lexisense.llm.tables import DOCUMENT_COLUMNS, read_documents

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# The mixture's size as a share of all words, and the most often a source is repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SALT_BITS = 8


def word_count(text: Column) -> Column:
    """The number of words of a text: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row for each source (source, source_size).

    Sources are weighted in order of name by code point, null last. Together
    they get ``share`` of all words. None gets more than ``most`` times its size;
    what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("_ratio", F.col("_cap") / F.col("_weight")))
    # Sources that reach their cap first come first; the rest share what is left.
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / left
    rows = rows.withColumn("_level", level)
    below = F.when(F.col("_ratio") > F.col("_level"), F.struct("_ratio", F.col("source").isNull(), "source", "_level"))
    rows = rows.withColumn("_open", F.min(below).over(everything)["_level"])
    target = F.least(F.col("_cap"), F.coalesce(F.col("_open") * F.col("_weight"), F.col("_cap")))
    return rows.withColumn("target", target).drop("_weight", "_cap", "_ratio", "_level", "_open")


def sample_copies(df: DataFrame, seed: int = 3, source_col: str = "source", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies``: how often the
    mixture takes each row.

    Null texts have size 0; a null source is a source like any other. Rows that
    repeat an id are copies and may swap places. The result depends on the rows
    and the seed alone. Columns with the added names are replaced; names
    starting with ``_mix`` are reserved.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    size_class = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    rows = (df.drop("source_size", "target", "copies").withColumn("size", word_count(F.col(text_col)))
            .withColumn("_mix_source", group_key(source_col)).withColumn("_mix_draw", draw)
            # Cells follow size, and within a size class the draw.
            .withColumn("_mix_cell", size_class * (1 << _SALT_BITS) + (1 << (_SALT_BITS - 1))
                        + F.shiftright("_mix_draw", 64 - _SALT_BITS)))
    cells = rows.groupBy("_mix_source", "_mix_cell").agg(
        F.count("*").alias("_n"), F.sum("size").alias("_words"), F.first(source_col).alias("source"))
    sizes = cells.groupBy("_mix_source").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(sizes).drop("source")
    starts = (cell_starts(cells, "_mix_source", "_mix_cell", "_mix_start").select("_mix_source", "_mix_cell", "_mix_start")
              .join(targets, "_mix_source"))
    ranked = number_rows(rows, starts, "_mix_source", "_mix_cell", [F.col("_mix_draw"), F.col(id_col)], "_mix_rank", "_mix_start")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "_mix_source"), F.lit(1 << 30)) / float(1 << 30)
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    copies = (F.floor((F.col("_mix_rank") + 1) * expected + offset)
              - F.floor(F.col("_mix_rank") * expected + offset))
    return ranked.withColumn("copies", copies.cast("int")).drop(
        "_mix_source", "_mix_draw", "_mix_cell", "_mix_rank")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mixture takes.

    Columns: doc_id, size, source_size, target (of the document's source), taken
    (words, repeats counted).
    """
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return sample_copies(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture itself: every document as often as it is taken."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return sample_copies(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS, copies.alias("_copy")).drop("_copy")
