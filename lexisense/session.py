"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on. AQE re-plans joins from measured
# shuffle sizes (so a lexicon is broadcast only once its real size is known),
# coalesces small partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # A join side is broadcast at run time only when its measured size is below this.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (per job, word, comment or hour window) lives in RocksDB:
    # off the JVM heap and spilled to local disk, checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lexisense", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and let the submitter decide; pass
    ``spark.checkpoint.dir`` pointing at shared storage in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder, set on the session so
    that later calls agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = _LOCAL_FOLDERS.get(sc.applicationId)
        if folder is None:
            folder = tempfile.mkdtemp(prefix="lexisense-")
            _LOCAL_FOLDERS[sc.applicationId] = folder
            sc.setCheckpointDir(os.path.join(folder, "rdd"))
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "that every executor can reach")


# Private folders of local sessions that started without a checkpoint dir.
_LOCAL_FOLDERS: dict[str, str] = {}


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    Used between rounds of iterative jobs so plans stay short and a lost
    executor never forces a replay from the first round.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
