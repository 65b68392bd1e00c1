"""Column expressions and DataFrame helpers shared by the corpus operators. Nothing here runs Python on executors."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    unhex,
)

from gondola.session import default_settings, new_scratch_dir

WORD = r"[^\x20\x09-\x0D]+"

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Return a 16-byte hash of ``text``, for grouping duplicates and joining results back without the full text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the ``words`` in ``text``."""
    return size(words(text)).cast("long")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back, releasing its shuffle files.

    Unlike a checkpoint, the copy is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    with default_settings(spark, _DROP_SHUFFLE_FILES):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Materialize ``df`` with a unique row id column, and return the result and that column's name."""
    row_id_col = temp_column_name()
    return (
        save(df.withColumn(row_id_col, monotonically_increasing_id()), purpose),
        row_id_col,
    )


def split_join(
    many: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed keys on the ``many`` side across tasks.

    Skew join optimization applies only if both sides are shuffled for the join, and a side already aggregated by the
    join key would not be. The ``few`` side's keys are therefore wrapped in a no-op that hides its partitioning.
    """
    join_keys = [on] if isinstance(on, str) else on
    return many.join(
        few.withColumns({key: greatest(key, key) for key in join_keys}), join_keys, how
    )


def join_annotations(
    df: DataFrame,
    join_key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` to ``df`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the annotation as a struct, which is null for unmatched rows. ``annotations`` must have
    one row per ``key``, which may match ``join_key`` in any number of rows of ``df``.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    packed = annotations.select(
        col("key").alias(key_col),
        struct(*annotations.drop("key").columns).alias(struct_col),
    )
    joined = split_join(df.withColumn(key_col, join_key), packed, key_col, "left")
    return joined.withColumns(dict(build_columns(col(struct_col)))).drop(
        key_col, struct_col
    )
