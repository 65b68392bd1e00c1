"""Deduplication by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` and then the non-key columns, ascending with nulls last.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    sort_cols = [*order_by, *map(col, value_cols)]
    sort_key = struct(
        *(
            field
            for i, column in enumerate(sort_cols)
            for field in (column.isNull(), column.alias(f"value_{i}"))
        )
    )
    deduped = df.groupBy(*keys).agg(F.min(sort_key).alias("first"))
    return deduped.select(
        *keys,
        *(
            col(f"first.value_{i}").alias(c)
            for i, c in enumerate(value_cols, len(order_by))
        ),
    )


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[str], held_bytes: int = 16 << 20
) -> DataFrame:
    """Deduplicate by key within each partition, without a shuffle, in buffers of about ``held_bytes``.

    Streaming deduplication has no map-side step, so it would otherwise shuffle every row of a hot key to one task.
    """
    keys = list(keys)

    def deduplicate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        indexed = table.select(keys).append_column(
            "_row", pa.array(np.arange(table.num_rows))
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return table.take(first_indices["_row_min"]).to_batches()

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for deduped in (
            chunk for batch in batches for chunk in deduplicate_batches([batch])
        ):
            buffer.append(deduped)
            buffer_bytes += deduped.nbytes
            if buffer_bytes >= held_bytes:
                yield from deduplicate_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from deduplicate_batches(buffer)

    return df.mapInArrow(deduplicate_partition, df.schema)
