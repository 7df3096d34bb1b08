"""Finding many phrases in many texts at once.

The phrases form a trie that is cut at the lengths 1, 2, 4, 8 and so on: each phrase hangs at
its longest such prefix, which is more than half of it. A text's fragments of these lengths
are looked up there, so a text meets a phrase only where it already holds most of it, never
all phrases of the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fragments are screened against so many hash buckets, however many phrases there are.
BUCKETS = 1 << 16


def _prefix_length(length: Column) -> Column:
    """The largest power of two up to ``length``; 0 for 0."""
    return F.when(length == 0, F.lit(0)).otherwise(F.expr("shiftleft(1, int(floor(log2(_length))))"))


def find_phrases(texts: DataFrame, phrases: DataFrame, text_col: str, phrase_col: str) -> DataFrame:
    """Pair every row of ``texts`` with the ``phrases`` (a column of distinct values) that its
    text contains, character by character.

    An empty phrase is in every text; null texts and phrases match nothing.
    """
    keyed = (phrases.select(phrase_col).where(F.col(phrase_col).isNotNull())
             .withColumn("_length", F.length(phrase_col)).withColumn("_size", _prefix_length(F.col("_length")))
             .withColumn("_fragment", F.left(F.col(phrase_col), F.col("_size"))))
    # One size for each doubling of the longest phrase.
    sizes = [row["_size"] for row in keyed.select("_size").distinct().collect()]

    def fragments(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text_col) - size + 1)
        cut = F.transform(starts, lambda i: F.substring(text_col, i, F.lit(size)))
        return F.when(F.length(text_col) >= size, cut).otherwise(F.array().cast("array<string>"))

    found = F.array_distinct(F.concat(
        F.array().cast("array<string>"), *[fragments(size) if size else F.array(F.lit("")) for size in sorted(sizes)]))
    bucket = F.pmod(F.xxhash64("_fragment"), F.lit(BUCKETS)).alias("_bucket")
    asked = keyed.select(bucket).distinct()
    pieces = (texts.where(F.col(text_col).isNotNull()).withColumn("_fragment", F.explode(found))
              .withColumn("_bucket", bucket).join(F.broadcast(asked), "_bucket", "left_semi"))
    return (pieces.join(keyed.select(phrase_col, "_fragment"), "_fragment")
            .where(F.contains(F.col(text_col), F.col(phrase_col))).select(*texts.columns, phrase_col))
