"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark expressions.

Each source's documents are shuffled, concatenated, repeated if needed, and split into fixed-size token blocks. Each
source gets a proportional share of the unit interval. Slot ``j`` is assigned to the source whose share contains the
fractional part of ``j`` times the golden ratio, and a source's ``r``th slot holds its ``r``th block. The golden-ratio
sequence covers every interval evenly, so any contiguous range of slots matches the target proportions to within a few
blocks. With random sampling, the error would grow with the square root of the range length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gondola.llm.frames import join_annotations, save, temp_column_name, with_row_ids
from gondola.operators.ordering import add_row_numbers, add_running_totals

_GOLDEN_FRACTION = Decimal("0.618033988749894848")
_FEWEST_CELLS, _MOST_CELLS = 1 << 12, 1 << 22


@dataclass(frozen=True)
class MixPlan:
    """The schedule and source targets of a data mix.

    ``schedule`` has one row per document segment in a block: ``slot``, ``source``, ``block``, ``offset`` in the block,
    ``doc_id``, ``epoch``, ``first_token`` and ``n_tokens``. Sorting by the first four gives the training order.
    """

    schedule: DataFrame
    _sources: DataFrame
    _rows: DataFrame
    _row_id: str

    def usage(self) -> DataFrame:
        """Return the input with ``source_size``, the source's ``target``, and tokens ``taken``, including repeats.

        ``first_slot`` is the first slot that contains the document, or null if the document is unused.
        """
        doc_usage = self.schedule.groupBy("key").agg(
            F.sum("n_tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = join_annotations(
            self._rows,
            col(self._row_id),
            doc_usage,
            lambda annotation: {
                "taken": zeroifnull(annotation["taken"]),
                "first_slot": annotation["first_slot"],
            },
        )
        sources = self._sources.select(
            col("stream").alias("key"), "source_size", "target"
        )
        return join_annotations(
            rows,
            _source_key(),
            sources,
            lambda annotation: {
                name: annotation[name] for name in ("source_size", "target")
            },
        ).drop(self._row_id)

    def documents(self) -> DataFrame:
        """Return each input row once per scheduled copy, ordered by where the copy first appears in the schedule.

        A copy truncated by its source's quota is included if at least half of its tokens are scheduled.
        """
        position_col = temp_column_name()
        copies = self.schedule.groupBy("key", "epoch").agg(
            F.min(struct("slot", "source", "block", "offset")).alias("place"),
            (2 * F.sum("n_tokens") >= F.max("size")).alias("is_given"),
        )
        positions = (
            copies.where("is_given")
            .groupBy("key")
            .agg(collect_list("place").alias("places"))
        )
        annotated = join_annotations(
            self._rows,
            col(self._row_id),
            positions,
            lambda annotation: {position_col: annotation["places"]},
        )
        return (
            annotated.withColumn(position_col, explode(position_col))
            .orderBy(position_col)
            .drop(position_col, self._row_id)
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select(col("source").isNull().alias("is_null"), "source").distinct()
    cycle_index = (col("place") - 1) % len(cycle)
    weight = lit([float(value) for value in cycle])[cycle_index.cast("int")]
    return add_row_numbers(sources, ["is_null", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: str = "size",
    budget: int | None = None,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens, defaulting to the sum of the ``size`` column.

    The budget is allocated to sources by ``weight``. Each source is capped at ``max_epochs`` times its size, and any
    excess is redistributed to the others. Each contributes its target rounded to a whole token: its last block may be
    partial, its later slots stay empty, and the few blocks that were not assigned a slot share a final one.

    Null is treated as a regular source. Sources without a positive weight and rows with a null or zero size contribute
    nothing. The plan depends on ids, sources, sizes and ``seed``, but not on partitioning or row order.
    """
    if max_epochs < 1 or block_tokens < 1:
        raise ValueError("max_epochs and block_tokens must be at least 1.")
    rows, row_id = with_row_ids(docs, "mix-input")
    doc_sizes = rows.select(
        col(row_id).alias("key"),
        "doc_id",
        "source",
        _source_key().alias("stream"),
        greatest(col(size), lit(0)).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    total_tokens, n_sources = sources.agg(
        zeroifnull(F.sum("quota")), count("*")
    ).first()
    n_slots = -(-total_tokens // block_tokens)
    slots = _assign_slots(
        sources,
        n_slots,
        total_tokens,
        cells=min(max(n_sources, _FEWEST_CELLS), _MOST_CELLS),
    )
    schedule = _split_into_blocks(doc_sizes, sources, max_epochs, block_tokens).join(
        slots, ["stream", "block"], "left"
    )
    return MixPlan(
        schedule.fillna({"slot": n_slots}).drop("stream"), sources, rows, row_id
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's token ``target`` and its rounded value, ``quota``.

    The rate of tokens per unit weight is raised until the excess from capped sources has been redistributed.
    """
    source_weights = weights.groupBy(_source_key().alias("stream")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    weight = greatest(col("weight"), lit(0.0))
    capacity = col("source_size") * max_epochs
    sources = save(source_sizes.join(source_weights, "stream", "left"), "mix-sources")
    total_budget = F.sum("source_size") if budget is None else lit(budget)
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (weight * rate >= capacity)
        remaining_budget = total_budget - zeroifnull(F.sum(when(is_capped, capacity)))
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            target = least(weight * rate, capacity.cast("double"))
            return sources.withColumns(
                {"target": target, "quota": F.round(target).cast("long")}
            ).drop("weight")
        rate = next_rate


def _assign_slots(
    sources: DataFrame, n_slots: int, total_tokens: int, cells: int
) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, its zero-based rank among that source's slots.

    The point-in-interval range join is binned on grid cells, and the points are spread evenly across the cells.
    """
    cell_width = total_tokens // cells + 1
    cumulative_quotas = add_running_totals(
        sources.where(col("quota") > 0), ["stream"], {"end": col("quota")}
    )
    start = col("end") - col("quota")
    last = col("end") - 1
    intervals = cumulative_quotas.withColumn(
        "cell",
        explode(
            sequence(
                _integer_divide(start, cell_width), _integer_divide(last, cell_width)
            )
        ),
    )
    fraction = (col("slot").cast("decimal(18,0)") * lit(_GOLDEN_FRACTION) % 1).cast(
        "double"
    )
    points = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn(
            "point", least(floor(fraction * total_tokens), lit(total_tokens - 1))
        )
        .withColumn("cell", _integer_divide(col("point"), cell_width))
    )
    assignments = (
        points.join(intervals, "cell")
        .where(col("point").between(start, last))
        .select("stream", "slot")
    )
    return add_row_numbers(
        assignments, ["slot"], "block", group_by=["stream"]
    ).withColumn("block", col("block") - 1)


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Split documents into segments at block boundaries, up to each source's quota."""
    shuffled = add_running_totals(
        doc_sizes.where(col("size") > 0),
        ["draw", "size", "key"],
        {"reach": col("size")},
        group_by=["stream"],
    )
    start = col("start")
    stop = col("stop")
    block_start = col("block") * block_tokens
    copies = (
        shuffled.join(sources, "stream")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "start", col("epoch") * col("source_size") + col("reach") - col("size")
        )
        .withColumn("stop", least(start + col("size"), col("quota")))
        .where(start < stop)
    )
    blocks = sequence(
        _integer_divide(start, block_tokens), _integer_divide(stop - 1, block_tokens)
    )
    segment_start = greatest(start, block_start)
    return copies.withColumn("block", explode(blocks)).select(
        *("stream", "block", "source", "key", "doc_id", "size", "epoch"),
        (segment_start - block_start).alias("offset"),
        (segment_start - start).alias("first_token"),
        (least(stop, block_start + block_tokens) - segment_start).alias("n_tokens"),
    )
