"""Writing results: whole tables, merges by key and appends.

Tables that change are stored tables (``stored.py``): every write adds a folder and counts
as a whole or not at all, so each function here can be stopped at any point and run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the cluster's file system API)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as part files)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the folders ``name=N`` in ``path``; none if there is no such path."""
    if not table_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=")]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table; fails if there is one."""
    df.write.mode("errorifexists").parquet(path)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table with ``df`` (created if absent) and return it as read back."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def insert_into_table(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows into an existing catalog table, by column position and with the
    table's types (values are cast explicitly, never spliced into SQL text)."""
    target = df.sparkSession.table(name).schema
    typed = df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                        for c, f in zip(df.columns, target.fields)])
    typed.write.insertInto(name, overwrite=overwrite)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as plain text files, one value per line."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
