"""Run streaming queries with the ``availableNow`` trigger: process all available data, then stop."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gondola.session import default_settings
from gondola.sources import files, tables
from gondola.sources.landing import UNLIMITED_FILE_AGE

DEFAULT_BYTES_PER_BATCH = 1 << 40

_STREAM_ID_PROPERTY = "gondola.stream"

# Default streaming settings, applied unless the session overrides them.
_STREAM_DEFAULTS = {
    # RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse compiled code and Python workers across successive streams.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Caps the file source's per-batch listing job, which would otherwise launch one task per file.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_LISTING_PARALLELISM = 32


class MissingCheckpointError(RuntimeError):
    """The checkpoint of the stream that populated a table is missing, so reprocessing would double-count the input."""


def stream_table(
    spark: SparkSession,
    table: str,
    max_bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
    *,
    skip_purged: bool = False,
) -> DataFrame:
    """Stream the rows appended to a table. Purging already processed rows neither fails the stream nor emits events.

    A file deleted while its batch is in progress fails the stream, unless ``skip_purged`` allows the data loss.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.option("ignoreMissingFiles", skip_purged).table(table)


def drain(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    name: str,
    checkpoint: str,
) -> None:
    """Pass all new data since the checkpoint to ``write_batch``. Delivery is at-least-once: batches may be replayed."""
    _run_stream(
        stream,
        lambda writer: writer.foreachBatch(write_batch).start(),
        name,
        checkpoint,
    )


def run_stateful_stream(
    stream: DataFrame, table: str, name: str, checkpoint: str
) -> StreamingQuery:
    """Append the output of a stateful stream to a table with exactly-once semantics."""
    tables.create(stream.sparkSession, table, stream.schema)
    validate_checkpoint(stream.sparkSession, table, checkpoint)
    return _run_stream(
        stream, lambda writer: writer.toTable(table, format="parquet"), name, checkpoint
    )


def validate_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Bind a table to its first checkpoint and reject any other, for tables that cannot deduplicate replays by key."""
    stream_id = files.read_or_create_text(
        spark, f"{checkpoint}/identity", lambda: uuid.uuid4().hex
    )
    if (
        tables.get_or_set_property(spark, table, _STREAM_ID_PROPERTY, stream_id)
        != stream_id
    ):
        raise MissingCheckpointError(
            f"{checkpoint} is not the checkpoint that fed {table}; restore it or use a new table."
        )


def _run_stream(
    stream: DataFrame,
    start_query: Callable[[DataStreamWriter], StreamingQuery],
    name: str,
    checkpoint: str,
) -> StreamingQuery:
    spark = stream.sparkSession
    # Active query names must be unique within a session, so append a hash of the checkpoint path.
    checkpoint_hash = hashlib.sha256(checkpoint.encode()).hexdigest()[:8]
    writer = stream.writeStream.queryName(f"{name}_{checkpoint_hash}").option(
        "checkpointLocation", checkpoint
    )
    listing_parallelism = max(
        spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM
    )
    with default_settings(
        spark,
        {**_STREAM_DEFAULTS, _LISTING_PARALLELISM_SETTING: str(listing_parallelism)},
    ):
        query = start_query(writer.trigger(availableNow=True))
        query.awaitTermination()
    return query
