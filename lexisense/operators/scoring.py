"""Scoring text against a lexicon.

    score  = sum over words w known to the lexicon of  n(w) * (posCount(w) - negCount(w))
    result = 1 if score >= 0 else 0        (a tie is positive)

where ``n(w)`` counts the occurrences of ``w`` in the scored text. Scores are
exact 64-bit integers. A text (or job) without any lexicon word has no score;
it is never coalesced to 0, which would read as positive.

Word counts are aggregated per (job, word) before the lexicon join, so the
join sees one row per distinct word of a job instead of one per occurrence,
and frequent words are combined map-side. The lexicon join is a plain equi-join:
adaptive execution broadcasts the lexicon once its measured size is below the
broadcast threshold and otherwise sort-merges, splitting skewed word partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexisense.functions.text import explode_words
from lexisense.operators.ranking import running_within_groups
from lexisense.session import cut_lineage


def job_key(guid: Column) -> Column:
    """The job a stored id belongs to: ids differing only in case are one job."""
    return F.upper(guid)


def verdict(score: Column) -> Column:
    """1 for a score >= 0, 0 below, null for no score."""
    return F.when(score >= 0, F.lit(1)).when(score < 0, F.lit(0)).cast("int")


def contribution(n: Column, pos: Column, neg: Column) -> Column:
    return n.cast("bigint") * (pos.cast("bigint") - neg.cast("bigint"))


def word_counts(df: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """Occurrences ``n`` of each standard word per group of ``key_cols``."""
    words = explode_words(df, text_col, keep=key_cols)
    return words.groupBy(*key_cols, "word").agg(F.count(F.lit(1)).alias("n"))


def filter_jobs(messages: DataFrame, job_ids: list[str]) -> DataFrame:
    """Only the messages of the given jobs (ids compared ignoring case)."""
    return messages.where(job_key(F.col("job_guid")).isin([i.upper() for i in job_ids]))


def job_word_counts(messages: DataFrame) -> DataFrame:
    """Per job (upper-cased ``job_guid``) and word, its occurrences ``n``."""
    keyed = messages.select(job_key(F.col("job_guid")).alias("jobid"), "body")
    return word_counts(keyed, ["jobid"], "body")


def match_lexicon(counts: DataFrame, lexicon: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the words the lexicon knows, with their counts and contribution."""
    joined = counts.join(lexicon.select("word", "posCount", "negCount"), "word", "inner")
    return joined.select(
        *key_cols, "word", "n", "posCount", "negCount",
        contribution(F.col("n"), F.col("posCount"), F.col("negCount")).alias("contribution"))


def score_groups(counts: DataFrame, lexicon: DataFrame, key_cols: list[str]) -> DataFrame:
    """Sum contributions per group; groups without a lexicon word get no row."""
    matched = match_lexicon(counts, lexicon, key_cols)
    return matched.groupBy(*key_cols).agg(F.sum("contribution").alias("score"))


def predict_sentiment(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One verdict per job having at least one lexicon word: jobid, score, results."""
    scores = score_groups(job_word_counts(messages), lexicon, ["jobid"])
    return scores.select("jobid", "score", verdict(F.col("score")).alias("results"))


def predict_shared_sentiment(holders: DataFrame, texts: DataFrame, lexicon: DataFrame, group: str) -> DataFrame:
    """:func:`predict_sentiment` for jobs that hold whole groups of texts in common.

    ``holders`` has a row for each ``job_guid`` and ``group`` of texts that is the job's. A
    group is scored once, however many jobs hold it, and a job's score is the sum of its groups'.
    """
    held = texts.join(holders.select(group).distinct(), group, "left_semi")
    groups = score_groups(word_counts(held, [group], "body"), lexicon, [group])
    scores = holders.join(groups, group).groupBy(job_key(F.col("job_guid")).alias("jobid")).agg(F.sum("score").alias("score"))
    return scores.select("jobid", "score", verdict(F.col("score")).alias("results"))


def attach_group_scores(groups: DataFrame, texts: DataFrame, lexicon: DataFrame, text_col: str,
                        key_cols: list[str], sums: dict[str, Column] | None = None) -> DataFrame:
    """Add ``score``, the summed score of each group's ``texts``, to one row per group, or
    the ``sums`` over word counts ``n`` and lexicon columns.

    Words are counted per group before they meet the lexicon, so the join sees a
    word once per group. Groups without a known word get a null score; null keys
    form a group like any other.
    """
    sums = {"score": contribution(F.col("n"), F.col("posCount"), F.col("negCount"))} if sums is None else sums
    scores = word_counts(texts, key_cols, text_col).join(lexicon, "word").groupBy(
        *[F.col(k).alias(f"_{k}") for k in key_cols]).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    same_group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key_cols]
    return groups.join(scores, same_group, "left").select(*groups.columns, *sums)


def balanced_lexicon(lexicon: DataFrame) -> DataFrame:
    """Add ``balance``: each word's posCount * N - negCount * P.

    P and N are the sums of the counts, so a class with more training text weighs no more
    than the other. Exact, in decimals of 38 digits.
    """
    totals = lexicon.agg(*[F.sum(c).cast("decimal(19,0)").alias(f"_{c}") for c in ("posCount", "negCount")])
    balance = (F.col("posCount").cast("decimal(18,0)") * F.col("_negCount")
               - F.col("negCount").cast("decimal(18,0)") * F.col("_posCount"))
    return lexicon.join(F.broadcast(totals)).select("word", "posCount", "negCount", balance.cast("decimal(38,0)").alias("balance"))


def score_rows(df: DataFrame, lexicon: DataFrame, text_col: str, carry: list[str],
               sums: dict[str, Column] | None = None) -> DataFrame:
    """Score every row of ``df`` alone; repeated rows stay separate.

    Only the row's id travels with its words to the lexicon. The scores are summed by id in a
    hash aggregate and then meet the ``carry`` columns, which are read without the text.
    ``df`` is read twice and must have its rows in the same order both times, as a scan or
    a checkpoint does. Rows without a known word, and null texts, get a null score.
    Returns ``carry`` columns plus ``score``, or the sums over lexicon columns in ``sums``.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    sums = {"score": F.col("posCount") - F.col("negCount")} if sums is None else sums
    scores = explode_words(rows, text_col, keep=["_row"]).join(lexicon, "word").groupBy("_row").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()])
    return rows.select(*carry, "_row").join(scores, "_row", "left").drop("_row")


def score_each_message(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per stored message: jobid, permalink, created, score, verdict."""
    keyed = messages.select(job_key(F.col("job_guid")).alias("jobid"),
                            "permalink", "created", "body")
    scored = score_rows(keyed, lexicon, "body", ["jobid", "permalink", "created"])
    return scored.select("jobid", "permalink", "created", "score",
                         verdict(F.col("score")).alias("verdict"))


def coverage(counts: DataFrame, lexicon: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per group: tokens, known tokens, distinct words and the unknown share."""
    known = counts.join(lexicon.select("word").withColumn("_known", F.lit(True)), "word", "left")
    agg = known.groupBy(*key_cols).agg(
        F.sum("n").cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("n"))), F.lit(0)).cast("bigint").alias("known"),
        F.count(F.lit(1)).alias("distinct_words"))
    return agg.withColumn("unknown_rate",
                          F.lit(1.0) - F.col("known").cast("double") / F.col("tokens").cast("double"))


def balanced_verdicts(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per job, a verdict that doesn't favour the class with more training text, and how few
    messages it hangs on.

    ``flip_messages`` is the fewest scored messages whose removal turns the verdict of
    the rest around: those that speak most for it go first. Null if that is impossible.
    """
    keyed = messages.select(job_key(F.col("job_guid")).alias("jobid"), "body")
    rows = cut_lineage(score_rows(keyed, balanced_lexicon(lexicon), "body", ["jobid"], {
        "balance": F.col("balance"), "score": F.col("posCount") - F.col("negCount")}).where("balance IS NOT NULL"))
    jobs = rows.groupBy("jobid").agg(F.count("*").alias("messages"), F.sum("balance").cast("decimal(38,0)").alias("balanced_score"),
                                     F.sum("score").alias("score"))
    # Equal messages are taken together; each group says how many of it would do.
    values = rows.groupBy("jobid", "balance").agg(F.count("*").alias("n")).join(jobs, "jobid")
    positive = F.col("balanced_score") >= 0
    support = F.when(positive, F.col("balance")).otherwise(-F.col("balance")).cast("decimal(38,0)")
    values = values.withColumn("support", support).where("support > 0").select(
        "jobid", "messages", "balanced_score", "support", "n", F.col("n").alias("taken"),
        (F.col("support") * F.col("n")).cast("decimal(38,0)").alias("removed"))
    values = running_within_groups(values, ["jobid"], [F.col("support").desc()], {"taken": "sum", "removed": "sum"})
    # What must go so that the rest turns: more than a positive score, or all of a negative one.
    needed = F.when(positive, F.col("balanced_score") + 1).otherwise(-F.col("balanced_score"))
    missing = needed - (F.col("removed") - F.col("support") * F.col("n"))
    flips = F.col("taken") - F.col("n") + F.ceil(missing / F.col("support"))
    flips = values.where((F.col("removed") >= needed) & (missing > 0) & (flips < F.col("messages"))).groupBy("jobid").agg(
        F.min(flips).cast("bigint").alias("flip_messages"))
    return jobs.join(flips, "jobid", "left").select(
        "jobid", "messages", "balanced_score", verdict(F.col("balanced_score")).alias("balanced_result"),
        verdict(F.col("score")).alias("result"), "flip_messages")
