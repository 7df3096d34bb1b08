"""Stored tables that a stopped write can't damage.

Every write goes to a folder of its own below the table's path, and counts once Spark has
marked it as complete. Until then readers find the table as it was. A write holds
the whole table, or rows to add to it; with these go the keys whose earlier rows they
replace, so changing one job's rows costs as much as that job has rows.

    version=N       the whole table
    added_in=N      rows added by a later write
    replaced_in=N   keys whose rows from before that write no longer count

Folders with a lower number than the last complete version are not read any more. A run
deletes those versions that it wrote itself; the owner may delete the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.sources.sinks import delete_folder, numbered_folders, table_exists

WHOLE, ADDED, REPLACED = "version", "added_in", "replaced_in"
# After so many partial writes the next one also stores the whole table.
MOST_PARTS = 32


class StoredTable:
    """A table below ``path``. One process writes to it at a time; any number may read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._own: list[int] = []  # versions written by this object

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}={number}"

    def _complete(self, kind: str, before: int | None = None) -> list[int]:
        return sorted(n for n in numbered_folders(self.spark, self.path, kind)
                      if (before is None or n < before) and table_exists(self.spark, f"{self._folder(kind, n)}/_SUCCESS"))

    def _next(self) -> int:
        """A number that no write has used, not even one that was stopped."""
        used = [n for kind in (WHOLE, ADDED, REPLACED) for n in numbered_folders(self.spark, self.path, kind)]
        return max(used, default=-1) + 1

    def exists(self, before: int | None = None) -> bool:
        return bool(self._complete(WHOLE, before) or self._complete(ADDED, before))

    def read(self, before: int | None = None) -> DataFrame:
        """The table as the last complete write left it, or the last one numbered under ``before``."""
        whole = max(self._complete(WHOLE, before), default=-1)
        parts = [n for n in self._complete(ADDED, before) if n > whole]
        if whole < 0 and not parts:
            raise FileNotFoundError(f"no stored table at {self.path}")
        rows = self.spark.read.parquet(self._folder(WHOLE, whole)).withColumn(ADDED, F.lit(whole)) if whole >= 0 else None
        if not parts:
            return rows.drop(ADDED)
        added = self._read_numbered(ADDED, parts)
        rows = added if rows is None else rows.unionByName(added)
        changed = [n for n in parts if n in self._complete(REPLACED, before)]
        if not changed:
            return rows.drop(ADDED)
        keys = self._read_numbered(REPLACED, changed)
        key = next(c for c in keys.columns if c != REPLACED)
        last = keys.groupBy(F.col(key).alias("_key")).agg(F.max(REPLACED).alias(REPLACED))
        outdated = rows[key].eqNullSafe(last["_key"]) & (rows[ADDED] < last[REPLACED])
        return rows.join(last, outdated, "left_anti").drop(ADDED)

    def _read_numbered(self, kind: str, numbers: list[int]) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(*[self._folder(kind, n) for n in numbers])

    def replace(self, df: DataFrame, number: int | None = None, rows_per_file: int | None = None) -> DataFrame:
        """Store ``df`` as the whole table; it may read the table itself. Returns the table.

        A ``number`` that increases with every write, such as that of a micro-batch, makes a
        repeated write replace its own outcome. Earlier versions stay for readers that
        still use them; of those that this object wrote only the last one is kept.
        """
        version = self._next() if number is None else number
        writer = df.write.mode("errorifexists" if number is None else "overwrite")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self._folder(WHOLE, version))
        for old in self._own[:-1]:
            delete_folder(self.spark, self._folder(WHOLE, old))
        self._own = [*self._own[-1:], version] if version not in self._own else self._own
        return self.read()

    def add(self, df: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        """Add rows, and drop the earlier rows of all keys in ``replaced``, a frame of one column
        of the table. Returns the table."""
        number = self._next()
        if replaced is not None:
            replaced.distinct().write.parquet(self._folder(REPLACED, number))
            # Rows of a key lie together, so that readers can skip the files of others.
            df = df.hint("rebalance", F.col(replaced.columns[0])).sortWithinPartitions(replaced.columns[0])
        df.write.parquet(self._folder(ADDED, number))
        table = self.read()
        whole = max(self._complete(WHOLE), default=-1)
        return self.replace(table) if sum(n > whole for n in self._complete(ADDED)) > MOST_PARTS else table


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a stored table."""
    return bool(numbered_folders(spark, path, WHOLE) or numbered_folders(spark, path, ADDED))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the stored table at ``path``."""
    return StoredTable(spark, path).read()


def _current(table: StoredTable, like: DataFrame) -> DataFrame:
    return table.read() if table.exists() else table.spark.createDataFrame([], like.schema)


def replace_rows_by_key(updates: DataFrame, path: str, key: Column, replaced: DataFrame | None = None) -> DataFrame:
    """Replace every stored row whose key occurs in ``updates`` by the new rows.

    ``key`` is an expression evaluated on both sides, for example an upper-cased job id.
    ``replaced`` has one column of further keys whose stored rows go. The whole table is
    written anew, so this is for small tables; :meth:`StoredTable.add` is for large ones.
    """
    table = StoredTable(updates.sparkSession, path)
    keys = updates.select(key.alias("_key"))
    keys = keys if replaced is None else keys.union(replaced)
    kept = _current(table, updates).join(keys.distinct(), key == F.col("_key"), "left_anti")
    return table.replace(kept.unionByName(updates))


def merge_by_key(updates: DataFrame, path: str, keys: list[str], combine: list[Column]) -> DataFrame:
    """Merge ``updates`` into the table by ``keys`` with the aggregates ``combine``.

    For counts, ``combine`` sums; for "latest wins", it takes a max over a struct. Rows of
    both sides are aggregated together, so the merge is one shuffle by key.
    """
    table = StoredTable(updates.sparkSession, path)
    return table.replace(_current(table, updates).unionByName(updates).groupBy(*keys).agg(*combine))


def append_new_keys(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append only rows whose key is not yet in the table; returns the table.

    Running it again with the same input appends nothing.
    """
    table = StoredTable(rows.sparkSession, path)
    return table.add(rows.join(_current(table, rows).select(*keys), keys, "left_anti"))


def truncate_table(spark: SparkSession, path: str) -> DataFrame:
    """Drop every row of a stored table but keep its columns."""
    table = StoredTable(spark, path)
    return table.replace(table.read().limit(0))
