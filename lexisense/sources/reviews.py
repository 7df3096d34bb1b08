"""Review exports: one JSON object per line, parsed without trusting the line.

Lines are parsed into Spark's VARIANT type, which keeps each value's JSON
type, so "a key with a number", "a key with a string", "a key with null" and
"no such key" stay distinguishable, and a malformed line yields null instead
of failing the load. Everything is JVM-side and per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Longest review text (in characters) the clean table keeps.
MAX_REVIEW_CHARS = 8000

# Reasons a line is quarantined; lines with a null text or a text over
# MAX_REVIEW_CHARS are dropped without a reject row.
REJECT_REASONS = ("malformed", "missing_key", "overall_not_number", "text_not_string")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _field(parsed: Column, key: str) -> Column:
    return F.variant_get(parsed, f"$.{key}", "variant")


def _as_number(value: Column) -> Column:
    return F.when(F.schema_of_variant(value).rlike(_NUMBER_TYPES),
                  F.variant_get(value, "$", "double"))


def _as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _only_value(line: Column) -> Column:
    """The JSON value that makes up the whole line, else null.

    The parser stops after the first complete value. Within an object and within
    a list anything after the value is an error, or a second element of the list.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = listed.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(inside, "$.k", "variant"))


def _parse(lines: DataFrame, review_source: str | None, extra_keys: tuple[str, ...]) -> DataFrame:
    # Each line is parsed once. The parsed value and then the derived fields
    # come out of one-element generators: filters on them cannot be pushed
    # below a generator, so the optimizer never re-inlines the JSON parse into
    # a filter (where it would run again for every reference).
    staged = lines.select("line_no", "line",
                          F.explode(F.array(_only_value(F.col("line")))).alias("_v"))
    v = F.col("_v")
    obj = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    overall = _field(v, "overall")
    text = _field(v, "reviewText")
    fields = [
        F.col("line_no").alias("line_no"),
        F.when(obj, _as_number(overall)).alias("overall"),
        F.when(obj, _as_string(text)).alias("review_text"),
        F.lit(review_source).cast("string").alias("review_source"),
        F.when(~obj, F.lit("malformed"))
         .when(overall.isNull() | text.isNull(), F.lit("missing_key")).alias("reason"),
        F.coalesce(F.is_variant_null(text), F.lit(False)).alias("_text_null"),
    ]
    fields += [F.when(obj, _as_string(_field(v, k))).alias(k) for k in extra_keys]
    return staged.select(F.inline(F.array(F.struct(*fields))))


def parse_review_lines(lines: DataFrame, review_source: str | None = "reviews",
                       extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``(line_no, line)`` rows into rating, text, source tag and a reason.

    ``overall`` is the rating when it is a JSON number, else null;
    ``review_text`` the text when it is a JSON string, else null, decoded and
    otherwise unchanged. ``reason`` is 'malformed' for a line that is not one
    JSON object, 'missing_key' when ``overall`` or ``reviewText`` is absent,
    else null (a key holding null or another type is present). Malformed lines
    have null fields. ``extra_keys`` adds string-valued keys such as ``asin``.
    """
    return _parse(lines, review_source, extra_keys).drop("_text_null")


def tag_loadable(lines: DataFrame, review_source: str | None = None,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Parse lines and add ``status``: null for a line that loads, else why not.

    A line loads when it is one JSON object whose ``overall`` is a number and
    whose ``reviewText`` is a string of at most ``MAX_REVIEW_CHARS``
    characters (code points, after decoding escapes); an empty text loads.
    """
    parsed = _parse(lines, review_source, extra_keys)
    status = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("overall").isNull(), F.lit("overall_not_number"))
              .when(F.col("review_text").isNull() & F.col("_text_null"), F.lit("null_text"))
              .when(F.col("review_text").isNull(), F.lit("text_not_string"))
              .when(F.length("review_text") > MAX_REVIEW_CHARS, F.lit("text_too_long")))
    return parsed.withColumn("status", status).drop("_text_null")


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines export files as ``(line_no, line)`` rows.

    Lines are numbered 0, 1, 2 and so on through all files in name order, empty
    lines included, however the files are split for reading. A first pass counts
    the lines of every split; its result, a row of some 100 bytes per scan split,
    is broadcast to the second pass, so the lines themselves are never shuffled.
    """
    split = ["_file", "_start"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select(*split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first"))
                      .alias("_shift")))
    return lines.join(F.broadcast(shifts), split).select(
        (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def cap_lines(lines: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Keep lines whose ``line_no`` lies in [first, last]; an open bound keeps everything
    on that side. Pushed into the Parquet scan as a range filter."""
    keep = F.lit(True)
    if first is not None:
        keep = keep & (F.col("line_no") >= F.lit(first))
    if last is not None:
        keep = keep & (F.col("line_no") <= F.lit(last))
    return lines.where(keep)


def loaded_rows(tagged: DataFrame) -> DataFrame:
    """The lines that load: line_no, overall, review_text, review_source (+ extras)."""
    return tagged.where(F.col("status").isNull()).drop("status", "reason")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """The quarantined lines: line_no, reason."""
    return (tagged.where(F.col("status").isin(*REJECT_REASONS))
            .select("line_no", F.col("status").alias("reason")))
