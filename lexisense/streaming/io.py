"""Streaming sources and an exactly-once, per-batch sink.

Sources are Parquet file streams: new files dropped into a folder become new
micro-batches. The query's checkpoint holds its progress, so a restarted query
resumes where it stopped.

``BatchLog`` writes every micro-batch to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces its own output and
nothing is counted twice. Appended results are the union of the batches;
``PartialResults`` merges keyed results from one partial aggregate per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexisense.sources.sinks import numbered_folders, table_exists
from lexisense.sources.tables import SCHEMAS

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    ``file_pattern`` picks the table's files when the folder holds other
    tables too (for example ``messages.parquet``). With
    ``max_files_per_trigger`` set, each micro-batch takes at most that many
    new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class BatchLog:
    """A ``foreachBatch`` writer storing each micro-batch under ``batch_id=N``."""

    def __init__(self, path: str, prepare=None):
        self.path = path.rstrip("/")
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                        query_name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop. Rerunning with the same checkpoint processes only new input."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All logged rows with their ``batch_id`` (empty if nothing was logged yet)."""
    full = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
    if not table_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def all_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every logged row: the current state of an append-mode result."""
    return read_log(spark, path, schema).drop(BATCH_COLUMN)


class PartialResults:
    """A keyed result stored as one partial aggregate per micro-batch.

    ``summarise`` turns a batch into one row per key with the columns of
    ``schema``; ``merges`` are the aggregates that combine the rows of a key, such
    as a sum of sums. Partials can be combined in any order and grouping, so the
    stream itself keeps no state. ``compact`` folds finished batches into one
    table, after which readers take that table and the batches behind it.
    """

    def __init__(self, path: str, schema: str, keys: list[str], merges: list[Column], summarise):
        self.path = path.rstrip("/")
        self.compacted = f"{self.path}-compacted"
        self.schema = StructType.fromDDL(schema)
        self.keys = keys
        self.merges = merges
        self.log = BatchLog(self.path, summarise)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log(batch, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The result over everything that has arrived."""
        return self._merged(spark, None)

    def compact(self, spark: SparkSession) -> None:
        """Fold all batches but the newest into the compacted table.

        The newest batch may still be written, or written again after a failure;
        a batch with a successor is final. Folders of batches up to the number in
        the newest compacted table's name are not read again and may be deleted.
        """
        finished = max(numbered_folders(spark, self.path, BATCH_COLUMN), default=0) - 1
        if finished > self._compacted_up_to(spark):
            self._merged(spark, finished).write.mode("overwrite").parquet(
                f"{self.compacted}/upto={finished}")

    def _compacted_up_to(self, spark: SparkSession) -> int:
        complete = [n for n in numbered_folders(spark, self.compacted, "upto")
                    if table_exists(spark, f"{self.compacted}/upto={n}/_SUCCESS")]
        return max(complete, default=-1)

    def _merged(self, spark: SparkSession, last: int | None) -> DataFrame:
        start = self._compacted_up_to(spark)
        batches = read_log(spark, self.path, self.schema).where(F.col(BATCH_COLUMN) > start)
        if last is not None:
            batches = batches.where(F.col(BATCH_COLUMN) <= last)
        partials = batches.drop(BATCH_COLUMN)
        if start >= 0:
            partials = partials.unionByName(
                spark.read.schema(self.schema).parquet(f"{self.compacted}/upto={start}"))
        return partials.groupBy(*self.keys).agg(*self.merges)
