"""Declared schemas of the service's tables and a reader for a folder of them.

Tables are read with a fixed schema, never inferred. Timestamps stored
without a zone are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexisense.sources.stored import is_stored, read_stored

_COMMENT_FIELDS = (
    "comment_id string, author string, body string, score int, ups int, downs int, "
    "gilded int, total_awards_received int, created_utc double, permalink string, "
    "subreddit_name_prefixed string")


def _tree_level(depth: int) -> str:
    """DDL of one level of a nested comment listing, ``depth`` levels of replies below."""
    if depth == 0:
        return f"struct<{_ddl_to_struct(_COMMENT_FIELDS)}>"
    return f"struct<{_ddl_to_struct(_COMMENT_FIELDS)}, replies: array<{_tree_level(depth - 1)}>>"


def _ddl_to_struct(ddl: str) -> str:
    return ", ".join(f"{name}: {typ}" for name, typ in
                     (part.strip().split(" ", 1) for part in ddl.split(",")))


# Schemas of the tables the library reads, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "review_lines": "line_no bigint, line string",
    "training_texts": "text_id bigint, text string, score int",
    "job_requests": ("request_id bigint, received_at timestamp, subreddit string, "
                     "topic string, min_messages int"),
    "jobs": ("id bigint, guid string, created_datetime timestamp, ended_datetime timestamp, "
             "job_status string, subreddit string, topic string, min_messages int"),
    "job_status_log": "guid string, seq bigint, job_status string, logged_at timestamp",
    "threads": ("thread_id string, subreddit string, title string, created_utc double, "
                "num_comments int"),
    "comments": ("thread_id string, comment_id string, parent_id string, depth int, "
                 "author string, body string, score int, ups int, downs int, gilded int, "
                 "total_awards_received int, created_utc double, permalink string, "
                 "subreddit_name_prefixed string"),
    "comment_trees": f"thread_id string, subreddit string, comments array<{_tree_level(3)}>",
    "messages": ("job_guid string, total_awards_received int, ups int, downs int, score int, "
                 "gilded int, created timestamp, body string, permalink string, "
                 "subreddit_name_prefixed string"),
    "job_results": "jobid string, results int, scored_at timestamp",
    "comment_export_lines": "line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables with its declared schema.

    A stored table is read as its last complete write left it.
    """
    path = table_path(data_dir, name)
    if is_stored(spark, path):
        rows = read_stored(spark, path)
        return rows.to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(path)
