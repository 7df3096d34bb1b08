"""Conversations as training windows of bounded size, with a loss mask.

The template puts ``<|turn|>role<|text|>`` before each text and ``<|end|>`` after
it. Control strings inside a text or role are escaped: ``<|`` becomes ``<\\|``, and each
such escape gets one more backslash, so both can be read back exactly.

A conversation over the budget is cut between turns. Running sums of the turns'
tokens say how many turns fit. Every further window repeats the system turn and
a little history for context; the loss covers only the assistant texts that are
new in a window, so each is learned from once.

A long conversation is worked on in sections of 64 turns, each with the system turn and
the turns before it that may serve as history. So its windows are spread over many
tasks, and their cost grows in proportion to its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexisense.llm.numbering import cell_starts, number_rows

BUDGET = 1024
HISTORY = 256
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What a turn takes besides the tokens of its text.
TURN_TOKENS = 4
SECTION_TURNS = 64
# Words, numbers and marks: close to the tokens of common vocabularies.
TOKEN_PATTERN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    """Keep control strings of the template out of a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _sections(turns: DataFrame, history: int) -> DataFrame:
    """The turns (conv_id, turn, role, text, tokens) of each conv_id and section in one row.

    A turn's place in its conversation decides its section. The system turn goes to all
    sections, and the last turns of a section to the next one if there is one.
    """
    order = [F.col("turn"), F.col("role"), F.col("text")]
    turns = turns.withColumn("cell", F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(-1 << 62)))
    cells = turns.groupBy("conv_id", "cell").agg(F.count("*").alias("_n"))
    sizes = cells.groupBy("conv_id").agg(F.sum("_n").alias("size"))
    starts = cell_starts(cells, "conv_id", "cell", "start").drop("_n").join(sizes, "conv_id")
    turns = number_rows(turns, starts, "conv_id", "cell", order, "place", "start")

    own, last = (F.floor(F.col(c) / SECTION_TURNS) for c in ("place", "final"))
    is_system = (F.col("place") == 0) & (F.col("role") == "system")
    # Each turn takes some tokens besides its text, so no more turns than this fit the history.
    is_late = (F.col("place") % SECTION_TURNS >= SECTION_TURNS - history // TURN_TOKENS - 1) & (own < last)
    sections = F.when(is_system, F.sequence(F.lit(0).cast("bigint"), last)).when(is_late, F.array(own, own + 1)).otherwise(F.array(own))
    return (turns.withColumn("final", F.col("size") - 1)
            .select("conv_id", F.explode(sections).alias("section"), F.struct("place", "role", "text", "tokens").alias("t"))
            .groupBy("conv_id", "section").agg(F.sort_array(F.collect_list("t")).alias("turns")))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) into windows.

    Returns one row for each window: conv_id, window (the place of its first new turn in the
    conversation, from 0), text, loss (start and length, in code points, of every text under
    the loss mask), repeated (how many turns at its start were in earlier windows) and tokens
    (estimated). A window holds at most ``budget`` tokens unless a single turn is longer:
    turns are never cut. A null text or role counts as empty; repeated rows are turns like
    any other. Turns of equal number are ordered by role and text, and turns without a
    number come first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    tokens = (F.regexp_count(text, F.lit(TOKEN_PATTERN)) + TURN_TOKENS).cast("bigint")
    whole = _sections(conversations.select(
        "conv_id", "turn", escape(role).alias("role"), escape(text).alias("text"), tokens.alias("tokens")), history)

    # The system turn at the head of every window, and what is left for the others.
    first = F.col("turns")[0]
    system = F.when((first["place"] == 0) & (first["role"] == "system"), F.lit(1)).otherwise(F.lit(0))
    earlier = F.size(F.filter("turns", lambda t: t["place"] < F.col("section") * SECTION_TURNS))
    sums = F.aggregate(
        "turns", F.array(F.lit(0).cast("bigint")),
        lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + t["tokens"])))
    # Values that come out of a generator are computed once, not once for each turn that uses them.
    whole = whole.select("conv_id", "turns", F.inline(F.array(F.struct(
        system.alias("system"), earlier.alias("own"), F.when(system == 1, first["tokens"]).otherwise(0).alias("head"),
        sums.alias("sums")))))  # sums[i]: tokens before turn i

    # A turn opens a window when the turns since the last opening would not fit with it.
    # The first window has no history, later ones keep room for it.
    def open_windows(starts: Column, i: Column) -> Column:
        first = F.element_at(starts, -1)
        size = F.element_at("sums", i + 2) - F.element_at("sums", first + 1)
        room = F.when(first == 0, F.lit(budget)).otherwise(F.lit(budget - history) - F.col("head"))
        return F.when((size > room) & (i > F.greatest("system", "own")), F.concat(starts, F.array(i))).otherwise(starts)

    last = F.size("turns") - 1
    starts = F.aggregate(F.sequence("own", last), F.array("own"), open_windows)
    whole = whole.withColumn("starts", starts)
    windows = whole.select("*", F.posexplode_outer("starts").alias("nth", "first")).withColumn(
        "next", F.coalesce(F.get("starts", F.col("nth") + 1), F.size("turns"))).withColumn(
        "window", F.get("turns", F.col("first"))["place"])
    # History: the longest run of turns before the window that fits its allowance.
    early = F.filter(F.sequence(F.col("system"), F.greatest("first", "system")), lambda j: (
        F.element_at("sums", F.col("first") + 1) - F.element_at("sums", j + 1) <= history))
    windows = windows.withColumn("from", F.when(F.col("window") == 0, F.lit(0)).otherwise(
        F.coalesce(F.get(early, F.lit(0)), F.col("first"))))
    repeated = F.when(F.col("window") == 0, F.lit(0)).otherwise(F.col("system") + F.col("first") - F.col("from"))
    shown = F.concat(F.when(F.col("window") == 0, F.slice("turns", 1, 0)).otherwise(F.slice("turns", 1, F.col("system"))),
                     F.slice("turns", F.col("from") + 1, F.col("next") - F.col("from")))
    windows = windows.select("conv_id", "window", repeated.alias("repeated"), shown.alias("shown"))

    opening = F.transform("shown", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT)))
    windows = windows.withColumn("opening", opening)
    ends = F.aggregate(
        F.arrays_zip("opening", "shown"), F.array(F.lit(0)),
        lambda done, t: F.concat(done, F.array(
            F.element_at(done, -1) + F.length(t["opening"]) + F.length(t["shown"]["text"]) + len(END))))
    windows = windows.withColumn("ends", ends)  # ends[i]: characters before turn i
    spans = F.transform("shown", lambda t, i: F.struct(
        (F.element_at("ends", i + 1) + F.length(F.element_at("opening", i + 1))).alias("start"),
        F.length(t["text"]).alias("length"), ((t["role"] == "assistant") & (i >= F.col("repeated"))).alias("new")))
    loss = F.transform(F.filter(spans, lambda s: s["new"]), lambda s: F.struct(s["start"], s["length"]))
    pieces = F.transform(F.arrays_zip("opening", "shown"), lambda t: F.concat(t["opening"], t["shown"]["text"], F.lit(END)))
    return windows.select("conv_id", "window", F.array_join(pieces, "").alias("text"), loss.alias("loss"), "repeated",
                          _sum(F.transform("shown", lambda t: t["tokens"])).alias("tokens"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read the conversations back from their windows.

    Returns one row for each conversation: conv_id, turns (role and text of each),
    learned (all texts under the loss mask in order) and formatted_chars.
    """
    marked = F.filter(F.split("text", r"<\|turn\|>"), lambda part, i: i > F.col("repeated"))
    turns = F.transform(marked, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    each = windows.select("conv_id", F.struct(
        "window", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
        F.length("text").cast("bigint").alias("chars")).alias("w"))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.learned", "").alias("learned"),
                        _sum(F.col("w.chars")).alias("formatted_chars"))
