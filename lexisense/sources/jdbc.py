"""Relational databases over JDBC: partitioned reads, batched parallel writes.

Connection settings always come from the caller (``url`` and a properties
dict holding user, password and driver); nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per JDBC batch insert.
DEFAULT_BATCH_SIZE = 10_000


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` it is read by parallel range queries.

    Filters and column selections on the result are pushed into the queries.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "errorifexists", num_partitions: int | None = None,
               batch_size: int = DEFAULT_BATCH_SIZE,
               column_types: str | None = None) -> None:
    """Write ``df`` to a table in parallel batches.

    ``mode`` 'errorifexists' creates the table and fails if it exists,
    'append' adds rows, 'overwrite' replaces the table. ``num_partitions``
    caps the number of concurrent connections; ``column_types`` sets the
    created table's column types (e.g. "word VARCHAR(2000)").
    """
    writer_df = df.coalesce(num_partitions) if num_partitions else df
    writer = (writer_df.write.mode(mode).format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def publish_lexicon(lexicon: DataFrame, url: str, table: str, properties: dict[str, str],
                    replace: bool = False, num_partitions: int | None = None,
                    word_type: str | None = None) -> DataFrame:
    """Copy a lexicon to a database table and return the table as read back.

    Fails if the table exists unless ``replace`` is set. Words are stored in a
    character column as wide as the longest word (in UTF-8 bytes) unless
    ``word_type`` names another type, so every word round-trips exactly.
    """
    if word_type is None:
        longest = lexicon.agg(F.max(F.octet_length("word"))).first()[0] or 1
        word_type = f"VARCHAR({max(longest, 1)})"
    write_jdbc(lexicon.select("word", "posCount", "negCount"), url, table, properties,
               mode="overwrite" if replace else "errorifexists",
               num_partitions=num_partitions, column_types=f"word {word_type}")
    return read_jdbc(lexicon.sparkSession, url, table, properties)
