"""Lexicon training and maintenance.

A lexicon has one row per word: ``word``, ``posCount`` (occurrences in
positive texts) and ``negCount`` (occurrences in negative texts). Counts are
occurrences, not documents, and are 64-bit. The class with more text is not
normalised away: raw counts are the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexisense.functions.text import explode_words, standard_tokens

LEXICON_COLUMNS = ("word", "posCount", "negCount")


def labelled_only(texts: DataFrame, label_col: str = "score") -> DataFrame:
    """Keep rows labelled 1 (positive) or 0 (negative); other labels are ignored."""
    return texts.where(F.col(label_col).isin(0, 1))


def train_lexicon(texts: DataFrame, text_col: str = "text", label_col: str = "score") -> DataFrame:
    """Train a lexicon from labelled texts in one scan and one aggregation.

    Both classes are counted by one conditional aggregate, so the input is read
    once and no join between the class counts is needed. Frequent words are
    combined map-side before the shuffle.
    """
    words = explode_words(labelled_only(texts, label_col), text_col, keep=[label_col])
    return (words.groupBy("word")
            .agg(F.count_if(F.col(label_col) == 1).alias("posCount"),
                 F.count_if(F.col(label_col) == 0).alias("negCount")))


def merge_lexicons(base: DataFrame, increment: DataFrame) -> DataFrame:
    """Add the counts of ``increment`` into ``base``, word by word.

    Words new to the base enter with their increment counts; words absent
    from the increment keep theirs. Expressed as a union and re-aggregation,
    which needs one shuffle and no full outer join.
    """
    both = base.select(*LEXICON_COLUMNS).unionByName(increment.select(*LEXICON_COLUMNS))
    return (both.groupBy("word")
            .agg(F.sum("posCount").cast("bigint").alias("posCount"),
                 F.sum("negCount").cast("bigint").alias("negCount")))


def word_document_frequency(texts: DataFrame, text_col: str = "text",
                            label_col: str = "score") -> DataFrame:
    """Per word: texts of each class containing it, and its occurrences.

    Each text's words are sorted, so a word that differs from the one before it
    is the text's first of its kind. One aggregation by word then counts both
    texts and occurrences; repeated rows count as separate texts.
    """
    ordered = labelled_only(texts, label_col).select(
        F.col(label_col).alias("label"), F.array_sort(standard_tokens(F.col(text_col))).alias("word"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("word")).alias("before")
    words = (ordered.select("label", "word", before)
             .select("label", F.inline(F.arrays_zip("word", "before")))
             .where(F.col("word").isNotNull()))
    first = F.col("before").isNull() | (F.col("before") != F.col("word"))
    pos, neg = F.col("label") == 1, F.col("label") == 0
    return words.groupBy("word").agg(
        F.count_if(pos & first).alias("pos_docs"), F.count_if(neg & first).alias("neg_docs"),
        F.count_if(pos).alias("pos_occ"), F.count_if(neg).alias("neg_occ"))


def neighbouring_words(texts: DataFrame, text_col: str = "text", label_col: str = "score") -> DataFrame:
    """Per pair of neighbouring words, in order, its occurrences in texts of each class:
    first_word, second_word, posCount, negCount. Empty tokens don't separate neighbours."""
    words = F.filter(standard_tokens(F.col(text_col)), lambda w: w != "")
    texts = labelled_only(texts, label_col).select(F.col(label_col).alias("label"), words.alias("first_word"))
    # A word with the one after it; the last has none.
    pairs = texts.select("label", "first_word", F.slice("first_word", F.lit(2), F.greatest(
        F.size("first_word"), F.lit(0))).alias("second_word")).select("label", F.inline(F.arrays_zip("first_word", "second_word")))
    return pairs.where(F.col("second_word").isNotNull()).groupBy("first_word", "second_word").agg(
        F.count_if(F.col("label") == 1).alias("posCount"), F.count_if(F.col("label") == 0).alias("negCount"))


def word_collocations(pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` that occur more often than their words would by chance, with an
    association (log-likelihood ratio) of ``least`` or more.

    ``pairs`` is read several times and should be stored. A word's totals come from
    the distinct pairs, so a frequent word is no more than one row for each neighbour.
    """
    n = (F.col("posCount") + F.col("negCount")).alias("n")
    firsts = pairs.groupBy("first_word").agg(F.sum(n).alias("r"))
    seconds = pairs.groupBy("second_word").agg(F.sum(n).alias("c"))
    total = pairs.agg(F.sum(n).alias("t"))
    found = pairs.select("*", n).join(firsts, "first_word").join(seconds, "second_word").join(F.broadcast(total))

    def term(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * F.col("t").cast("double") / (row * column))).otherwise(0.0)

    exact = {x: F.col(x).cast("decimal(18,0)") for x in ("n", "r", "c", "t")}
    both, r, c, t = (F.col(x).cast("double") for x in exact)
    ratio = 2 * (term(both, r, c) + term(r - both, r, t - c) + term(c - both, t - r, c) + term(t - r - c + both, t - r, t - c))
    return (found.where(exact["n"] * exact["t"] > exact["r"] * exact["c"]).withColumn("association", ratio).where(F.col("association") >= least)
            .select("first_word", "second_word", "n", "association", "posCount", "negCount"))


def top_polar_words(lexicon: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most positive and ``k`` most negative words by posCount - negCount.

    A two-level top-k: each partition keeps its own best ``k`` per side (a
    bounded heap in Spark's take-ordered), so only ``k`` rows per partition
    reach the final ranking, never the whole lexicon.
    """
    net = lexicon.withColumn("net", F.col("posCount") - F.col("negCount"))
    cols = ["word", "posCount", "negCount", "net"]
    positive = _top_k(net, k, [F.col("net").desc(), F.col("word").asc()], "positive", cols)
    negative = _top_k(net, k, [F.col("net").asc(), F.col("word").asc()], "negative", cols)
    return positive.unionByName(negative)


def _top_k(df: DataFrame, k: int, order: list, side: str, cols: list[str]) -> DataFrame:
    from pyspark.sql import Window

    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.lit(side).alias("side"), F.col("rank").cast("int"), *cols)
