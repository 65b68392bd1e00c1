"""Idempotent insert and upsert operations for Parquet tables, which do not support MERGE."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.operators.joins import find_new_rows, anti_join
from gondola.session import materialize
from gondola.sources import tables

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def insert_if_absent(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    *,
    partition_by: str | None = None
) -> None:
    """Append the ``source`` rows (one per key) whose key is not in the table, evolving the schema for new columns.

    If the table's partition column is derived from the key, pass it as ``partition_by`` to scan only the
    affected partitions.
    """
    source, target = _load_merge_inputs(source, table, partition_by)
    new_rows = (
        source
        if target is None
        else find_new_rows(target, source, keys, rescan=partition_by is not None)
    )
    tables.append(
        new_rows.hint("rebalance", partition_by) if partition_by else new_rows,
        table,
        evolve=True,
    )


def upsert(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    *,
    partition_by: str | None = None,
    combine: CombineFn | None = None
) -> None:
    """Upsert ``source`` (one row per key) into the table, replacing existing rows with the same key.

    ``combine(target, source)`` overrides the merge logic and returns the rows to write in place of both inputs.
    ``partition_by`` is the table's partition column, which must be derived from the key; only the affected
    partitions are rewritten.
    """
    source, target = _load_merge_inputs(source, table, partition_by)
    if target is not None:
        source = (
            combine(target, source)
            if combine
            else source.unionByName(anti_join(target, source, keys))
        )
    if partition_by:
        tables.replace_partitions(source, table, partition_by)
    else:
        tables.replace(source, table)


def _load_merge_inputs(
    source: DataFrame, table: str, partition_by: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the source and the partition-pruned target, which is None for an empty partitioned table."""
    spark = source.sparkSession
    if partition_by is None:
        return source, tables.read(spark, table)
    if not tables.partitions(spark, table):
        return source, None
    source = materialize(source)
    partition_values = [
        row[0] for row in source.select(partition_by).distinct().collect()
    ]
    partition_filter = col(partition_by).isin(
        [value for value in partition_values if value is not None]
    )
    if None in partition_values:
        partition_filter |= col(partition_by).isNull()
    return source, tables.read(spark, table).where(partition_filter)
