"""Many-to-one joins that handle data skew, where a single join key may account for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from gondola.session import is_small_scan, materialize

BROADCAST_BYTES_SETTING = "spark.gondola.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot if it has at least this share of the rows and enough rows to slow a task. Both are estimated by sampling.
_HOT_KEY_MIN_SHARE = 1e-4
_HOT_KEY_MIN_ROWS = 10_000
_SAMPLE_FRACTION = 0.01
_SALT_COLUMN = "_salt"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    rescan: bool = False,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, which must have one row, or a small fixed number of rows, per join key.

    The lookup is broadcast if its measured size is within the limit. Otherwise the join uses a single shuffle with hot
    keys salted: their lookup rows are replicated per salt, and their fact rows are salted by input partition ID.
    Detecting hot keys takes an extra pass over ``fact_df``, so it is materialized unless ``rescan`` marks it as cheap
    to read again. ``how`` must be left, inner, semi or anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), keys, how)
    if not rescan:
        fact_df = materialize(fact_df)
    is_hot = has_hot_key(fact_df, keys)
    num_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = fact_df.withColumn(
        _SALT_COLUMN, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN,
        explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df`` in bytes, summed over all rows, is within the session's broadcast limit."""
    conf = df.sparkSession.conf
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    if max_bytes <= 0 or conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes = reduce(add, map(_column_size_bytes, df.schema))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def has_hot_key(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches the hot keys in ``fact_df``.

    If there are none, the predicate is a literal false, so Spark optimizes away the branches that depend on it.
    """
    hash_literals = ", ".join(
        f"{key_hash}L" for key_hash in find_hot_key_hashes(fact_df, keys)
    )
    return (
        expr(f"xxhash64({', '.join(keys)}) IN ({hash_literals})")
        if hash_literals
        else lit(False)
    )


def find_hot_key_hashes(fact_df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys. The minimum row share per key limits the result to 10,000 hashes."""
    counts_df = (
        fact_df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    threshold = counts_df.select(
        greatest(
            F.sum("count") * _HOT_KEY_MIN_SHARE,
            lit(_HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION),
        )
    ).scalar()
    return [
        row.key_hash for row in counts_df.where(col("count") >= threshold).collect()
    ]


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, which must have one row per key.

    With ``null_safe``, null keys match each other. Without it, inputs already grouped by the key need no extra shuffle.

    This deliberately uses an outer join. Spark pushes an anti join below the aggregation that produced ``left_df`` if
    it expects to broadcast ``right_df``. If that side turns out too large, all rows of a hot key shuffle to one task.
    """
    flagged_df = right_df.select(*keys, lit(True).alias("_is_taken"))
    joined_df = (
        _null_safe_join(left_df, flagged_df, keys, "left")
        if null_safe
        else left_df.join(flagged_df, list(keys), "left")
    )
    return joined_df.where(col("_is_taken").isNull()).drop("_is_taken")


def find_new_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    *,
    rescan: bool = False,
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose key is not in the table scan ``existing_df``, using null-safe equality.

    ``incoming_df`` must have one row per key. An incremental run checks a small batch against a very large table. If
    the incoming keys fit the broadcast limit, they are broadcast to filter the table without shuffling it. ``rescan``
    marks ``incoming_df`` as cheap to read again, which skips materializing it.
    """
    existing_keys_df = existing_df.select(*keys)
    if not is_small_scan(existing_keys_df):
        incoming_df = incoming_df if rescan else materialize(incoming_df)
        if fits_broadcast(incoming_df.select(*keys)):
            existing_keys_df = _null_safe_join(
                existing_keys_df, broadcast(incoming_df.select(*keys)), keys, "semi"
            )
    return anti_join(incoming_df, existing_keys_df.distinct(), keys)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _column_size_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(column.name), lit(0)).cast("long") + 16
    if isinstance(column.dataType, AtomicType):
        return lit(16)
    raise ValueError(
        f"The size of nested column {column.name} cannot be measured; flatten it first."
    )
