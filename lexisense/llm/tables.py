"""Readers for the corpus tables: documents, labels, pages, benchmark and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexisense.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Schemas of the corpus tables, in Spark DDL.
CORPUS_SCHEMAS: dict[str, str] = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read corpus table ``name`` of a folder of Parquet tables with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
