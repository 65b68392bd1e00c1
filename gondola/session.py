"""Spark session helpers, and the shared directory for data that must survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Keep the last value when a JSON object has duplicate keys. Spark only exposes this as a session setting.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_LOCAL_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    # Reuse Python workers and compiled code across successive streaming queries to avoid cold starts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without its native library, Hadoop spawns several processes for each checkpoint file on a local disk.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def local_session(
    cores: int = 8, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local development session. On a cluster, use the session configured by spark-submit."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("gondola")
        .config(map=_LOCAL_SETTINGS)
    )
    return (
        builder.config("spark.sql.shuffle.partitions", cores)
        .config(map=settings or {})
        .getOrCreate()
    )


def configure(spark: SparkSession) -> None:
    """Apply the only session setting the jobs require. Called when opening a lakehouse, snapshot or landing zone."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gondola-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/gondola/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, truncating its lineage to avoid recomputation on executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[None]:
    """Persist ``frame`` to executor disks for the duration of the block, so that it is computed only once.

    Unlike ``materialize``, this preserves partitioning. An already cached DataFrame is left unchanged.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield
        return
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        frame.unpersist()


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed for ``total_size`` at ``max_per_task`` each, with at least one per core."""
    return max(
        math.ceil(total_size / max_per_task), spark.sparkContext.defaultParallelism
    )


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan has at most one file split per core, without reading any data."""
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across all cores to parallelize expensive per-row work.

    A small input may consist of a single row group, which only one task would read. Large scans are returned unchanged.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small_scan(df)
        else df
    )
