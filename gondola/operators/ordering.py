"""Distributed row numbers and running totals for data too large for one task.

A window moves a whole group, or the whole table if unpartitioned, into one task. These operators instead split the
data into evenly sized range partitions, compute totals within each, and add the preceding ranges' totals as an offset.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    split,
    struct,
    zeroifnull,
)

from gondola.session import materialize, new_scratch_dir

_RANGE_COLUMN = "_range"
_BATCH_COLUMN = "_wave"
# monotonically_increasing_id() starts at a multiple of this value in each partition.
_ROW_IDS_PER_TASK = 1 << 33


def partition_by_range(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Range-partition ``df`` into roughly equal partitions and add the ascending range ID as column ``name``.

    Each range gets its own task, which can also run windows partitioned by that column.
    """
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(*order_by)
        .withColumn(name, spark_partition_id())
        .repartitionById(num_ranges, name)
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    *,
    group_by: Sequence[str] = (),
    group_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``amounts``.

    Amounts must be non-negative integers, and ``order_by`` must be unique within a group. ``group_totals`` maps
    additional output columns to running totals; each holds that total's final value for the row's group.
    """
    group_totals = group_totals or {}
    segment_window = Window.partitionBy(_RANGE_COLUMN, *group_by)
    running_window = segment_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both branches of the plan.
    local_totals = materialize(
        partition_by_range(df, [*group_by, *order_by], _RANGE_COLUMN)
        .withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .withColumns(
            {
                name: F.max(total).over(segment_window)
                for name, total in group_totals.items()
            }
        )
    )
    if group_by or group_totals:
        global_totals = _add_range_offsets_by_group(
            local_totals, list(amounts), group_by, group_totals
        )
    else:
        global_totals = _add_range_offsets(local_totals, list(amounts))
    return global_totals.select(*df.columns, *amounts, *group_totals)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, *, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive, 1-based row numbers within each group as column ``name``."""
    if group_by:
        return add_running_totals(df, order_by, {name: lit(1)}, group_by=group_by)
    # Without groups no window is needed, and the sort is the only shuffle.
    local_row_no = monotonically_increasing_id() % _ROW_IDS_PER_TASK + 1
    numbered = materialize(
        df.sort(*order_by).withColumns(
            {_RANGE_COLUMN: spark_partition_id(), name: local_row_no}
        )
    )
    return _add_range_offsets(numbered, [name]).drop(_RANGE_COLUMN)


def compute_exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the non-null value ``count`` and exact ``median`` per key, averaging the middle two for an even count.

    Spark's built-in ``median`` keeps all distinct values of a key in one task's memory.
    """
    histogram = (
        df.where(col(value).isNotNull())
        .groupBy(key, value)
        .agg(count("*").alias("copies"))
    )
    ranked = add_running_totals(
        histogram,
        [value],
        {"last_place": col("copies")},
        group_by=[key],
        group_totals={"count": "last_place"},
    )
    middle = ranked.where(
        col("count").between(
            2 * (col("last_place") - col("copies")), 2 * col("last_place")
        )
    )
    return middle.groupBy(key).agg(
        F.max("count").alias("count"),
        (F.min(value) / 2 + F.max(value) / 2).alias("median"),
    )


def iter_batches(
    df: DataFrame, row_no_col: str, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches spanning ``batch_size`` consecutive 1-based row numbers, for jobs that commit incrementally.

    The input should be sorted by row number; otherwise every task writes a file for every batch.
    """
    max_row_no = df.agg(zeroifnull(F.max(row_no_col))).first()[0]
    batched = df.withColumn(
        _BATCH_COLUMN, col(row_no_col) - pmod(col(row_no_col) - 1, lit(batch_size))
    )
    if max_row_no > batch_size:
        # Partition by each batch's first row number so that a batch reads only its own files.
        scratch_dir = new_scratch_dir(batched.sparkSession, "waves")
        batched.write.parquet(scratch_dir, partitionBy=_BATCH_COLUMN)
        batched = batched.sparkSession.read.schema(batched.schema).parquet(scratch_dir)
    for batch_start in range(1, max_row_no + 1, batch_size):
        yield batched.where(col(_BATCH_COLUMN) == batch_start).drop(_BATCH_COLUMN)


def _add_range_offsets(df: DataFrame, totals: Sequence[str]) -> DataFrame:
    """Offset per-range running totals by the totals of preceding ranges. Collects one row per range to the driver."""
    maxima = {
        row[0]: row
        for row in df.groupBy(_RANGE_COLUMN)
        .agg(*(F.max(name).alias(name) for name in totals))
        .collect()
    }

    def range_offset(name: str) -> Column:
        range_totals = (
            maxima[i][name] if i in maxima else 0 for i in range(max(maxima, default=0))
        )
        # Pass a single string, because a list would be sent to the JVM one element at a time.
        offsets = split(
            lit(",".join(map(str, accumulate(range_totals, initial=0)))), ","
        ).cast("array<long>")
        return offsets[col(_RANGE_COLUMN)]

    return df.withColumns({name: col(name) + range_offset(name) for name in totals})


def _add_range_offsets_by_group(
    df: DataFrame,
    totals: Sequence[str],
    group_by: Sequence[str],
    group_totals: Mapping[str, str],
) -> DataFrame:
    """Like ``_add_range_offsets``, but per group. A segment is the part of a group that falls in one range."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {name: F.sum(name).over(preceding_window) for name in totals}
    offsets |= {
        name: F.sum(total).over(group_window) - col(total)
        for name, total in group_totals.items()
    }
    segment_key = struct(_RANGE_COLUMN, *group_by)
    # Only a range's first and last groups can span ranges, so at most two rows per range are broadcast.
    segment_offsets = (
        df.groupBy(_RANGE_COLUMN, *group_by)
        .agg(*(F.max(name).alias(name) for name in totals))
        .select(
            segment_key.alias("_piece"),
            struct(*(offset.alias(name) for name, offset in offsets.items())).alias(
                "_shift"
            ),
            count("*").over(group_window).alias("_pieces"),
        )
        .where(col("_pieces") > 1)
    )
    return df.join(
        broadcast(segment_offsets), segment_key == col("_piece"), "left"
    ).withColumns({name: col(name) + zeroifnull(f"_shift.{name}") for name in offsets})
