"""Streaming insert-only merge of new keys from a bronze table into a silver table.

The stream is stateless and deduplicates against the silver table itself. Streaming state would grow without bound and
be lost with the checkpoint. The merge is idempotent, so a replayed batch or lost checkpoint only costs time.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gondola.operators.dedup import first_per_key
from gondola.operators.merge import insert_if_absent
from gondola.silver.products import without_control_columns
from gondola.sources import tables
from gondola.sources.lakehouse import BRONZE, SILVER, Lakehouse
from gondola.streaming.runner import DEFAULT_BYTES_PER_BATCH, drain, stream_table

_PROGRESS_PROPERTY = "gondola.progress"


def merge_table(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    key_fields: Sequence[str],
    carried_fields: Sequence[str] = (),
    *,
    reset: bool = False,
    stamp: Mapping[str, Column] | None = None,
    max_bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> None:
    """Insert keys added to ``source`` since the last run that are missing from ``target``, then stop.

    If the target does not exist, it is created with ``key_fields`` and ``carried_fields``. The ``carried_fields``
    values come from the key's first row, ordered by those fields, in the batch where it first appears. ``reset``
    truncates the target and resets the checkpoint for a full refresh. ``stamp`` adds audit columns to inserted rows.
    """
    source_df = without_control_columns(
        stream_table(spark, source, max_bytes_per_batch, skip_purged=True)
    )
    projected_df = source_df.select(*key_fields, *carried_fields)
    tables.create(
        spark,
        target,
        projected_df.schema,
        comment=f"One row per {', '.join(key_fields)} of {source}",
    )
    if reset:
        # Rotate first so a crash in between causes a harmless replay, not an empty table that appears up to date.
        _rotate_checkpoint(spark, target)
        tables.empty(spark, target)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        insert_if_absent(
            first_per_key(batch_df, key_fields).withColumns(dict(stamp or {})),
            target,
            key_fields,
        )

    checkpoint_id = tables.get_or_set_property(
        spark, target, _PROGRESS_PROPERTY, uuid.uuid4().hex
    )
    drain(
        projected_df, merge_batch, "merge_into_silver", f"{checkpoint}/{checkpoint_id}"
    )


def merge_into_silver(
    spark: SparkSession,
    lakehouse: Lakehouse,
    *,
    key_fields: Sequence[str] = ("product",),
    **options,
) -> None:
    """Merge bronze offers into the silver products table. ``options`` are passed to ``merge_table``."""
    bronze_table = lakehouse.table(BRONZE)
    silver_table = lakehouse.table(SILVER)
    merge_table(
        spark,
        bronze_table,
        silver_table,
        lakehouse.checkpoint(SILVER),
        key_fields,
        **options,
    )


def reset_silver_checkpoint(spark: SparkSession, lakehouse: Lakehouse) -> None:
    """Reset the checkpoint so that the next run reprocesses all of bronze."""
    _rotate_checkpoint(spark, lakehouse.table(SILVER))


def _rotate_checkpoint(spark: SparkSession, target: str) -> None:
    """Assign a new checkpoint directory for the next run."""
    tables.set_properties(spark, target, {_PROGRESS_PROPERTY: uuid.uuid4().hex})
