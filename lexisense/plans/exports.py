"""Comment export lines: a positional field filter and CSV parsing into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.sources.tables import read_table

# Columns of a comment export, in header order.
EXPORT_COLUMNS = ("comment_id", "thread_id", "author", "ups", "downs", "score", "gilded",
                  "total_awards_received", "created_utc", "body")
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)


def text_field_filter(spark: SparkSession, data_dir: str, field: int = 6) -> DataFrame:
    """Export lines whose seventh comma-separated field (quotes ignored) is one character."""
    lines = read_table(spark, data_dir, "comment_export_lines")
    value = F.get(F.split(F.col("line"), ",", -1), field)
    return lines.where(F.length(value) == 1).select("line_no", "line")


TEXT_FIELD_FILTER_SQL = """
SELECT line_no, line FROM comment_export_lines
WHERE len(string_split(line, ',')) >= 7 AND length(string_split(line, ',')[7]) = 1"""


def csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines as CSV records into the header's ten string columns.

    Header lines (one per export) are skipped. A quoted field may hold commas,
    and a doubled quote inside it stands for one quote; an empty unquoted
    field is null. Values stay strings, exactly as written.
    """
    lines = read_table(spark, data_dir, "comment_export_lines")
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    record = F.from_csv(F.col("line"), schema, {
        # No field holds this character, so a quoted empty field stays an empty text.
        "escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0001"})
    parsed = lines.where(F.col("line") != EXPORT_HEADER).select("line_no", record.alias("r"))
    return parsed.select("line_no", *[F.col(f"r.{c}").alias(c) for c in EXPORT_COLUMNS])
