"""Column sketches: Bloom filters and heavy-hitter detection."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from gondola.operators.joins import fits_broadcast
from gondola.session import materialize

# These settings give a false positive rate of about 0.1%.
_FILTER_BITS_PER_VALUE = 24
_BITS_SET_PER_VALUE = 7


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame of 64-bit words, so it can scale beyond one machine.

    All bits for a value fall in the same word, so probing is a plain equi-join.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from the non-null values of a column."""
        values = df.where(col(column).isNotNull())
        word_count = values.count() * _FILTER_BITS_PER_VALUE // 64 + 1
        words = values.groupBy(_bloom_word_index(column, word_count)).agg(
            bit_or(_bits(column)).alias("bits")
        )
        return cls(words, word_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load a saved filter from ``path``."""
        saved = spark.read.schema("word_no long, bits long, word_count long").parquet(
            path
        )
        first_row = saved.first()
        return cls(saved.drop("word_count"), first_row.word_count if first_row else 1)

    def save(self, path: str) -> None:
        """Write the filter to ``path``, which must not already exist."""
        self.words.withColumn(
            "word_count", lit(self.word_count).cast("long")
        ).write.parquet(path)

    def count_absent(self, df: DataFrame, column: str) -> DataFrame:
        """Return each non-null value of a column that is definitely not in the filter, with its ``count``."""
        values = df.select(column).dropna()
        if fits_broadcast(self.words):
            return (
                self._absent(values, column, broadcast(self.words))
                .groupBy(column)
                .count()
            )
        return self._absent(values.groupBy(column).count(), column, self.words)

    def _absent(self, df: DataFrame, column: str, words: DataFrame) -> DataFrame:
        missing_bits = _bits(column).bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
        probed = df.select("*", _bloom_word_index(column, self.word_count)).join(
            words, "word_no", "left"
        )
        return probed.where(missing_bits != 0).select(*df.columns)


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return each value that occurs in more than ``share`` of the non-null rows, with its exact ``count``.

    The first pass builds a Misra-Gries summary per partition, which undercounts by less than ``share / 2`` of its
    rows. The merged summaries have no false negatives and yield at most ``2 / share`` candidates. The second pass
    counts those candidates exactly and treats all other rows as one group.
    """
    values = df.select(column).dropna()
    capacity = int(2 / share) + 1

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's Misra-Gries counters, followed by its row count keyed by a null value."""
        summaries, row_count = [], 0
        for batch in batches:
            row_count += len(batch)
            batch_counts = pa.table(
                batch[0].value_counts().flatten(), ["value", "count"]
            )
            merged = pa.concat_tables([*summaries, batch_counts]).group_by(
                "value", use_threads=False
            )
            merged = merged.aggregate([("count", "sum")])
            counts = merged["count_sum"].to_numpy()
            cutoff = np.sort(counts)[-capacity - 1] if len(counts) > capacity else 0
            summaries = [
                pa.table({"value": merged["value"], "count": counts - cutoff}).filter(
                    counts > cutoff
                )
            ]
        for summary in summaries:
            yield from summary.to_batches()
            yield pa.record_batch(
                {"value": [None], "count": [row_count]}, schema=summary.schema
            )

    summaries = values.mapInArrow(summarize, f"value {values.dtypes[0][1]}, count long")
    lower_bounds = materialize(
        summaries.groupBy("value").agg(F.sum("count").alias("count"))
    )
    threshold = (
        lower_bounds.where(col("value").isNull())
        .select(F.max("count") * share / 2)
        .scalar()
    )
    candidates = lower_bounds.where(col("count") > threshold).select(
        col("value").alias("candidate")
    )
    joined = values.join(broadcast(candidates), col(column) == col("candidate"), "left")
    counts = joined.groupBy("candidate").count()
    totals = counts.agg(
        F.sum("count").alias("total"),
        collect_list(struct("candidate", "count")).alias("counts"),
    )
    return (
        totals.select("total", inline("counts"))
        .where(col("candidate").isNotNull() & (col("count") > col("total") * share))
        .select(col("candidate").alias(column), "count")
    )


def _bloom_word_index(column: str, word_count: int) -> Column:
    return pmod(xxhash64(column), lit(word_count)).alias("word_no")


def _bits(column: str) -> Column:
    value_hash = xxhash64(lit("bits"), column)
    positions = (
        shiftright(value_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_VALUE)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
