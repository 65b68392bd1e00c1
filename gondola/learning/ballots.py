"""Skew-aware join of term votes to the texts that contain each term.

The join fans out to many times more votes than a text has terms, mostly from a few high-frequency terms. Their votes
are broadcast and joined in the task that aggregates them, so only the votes of rare terms are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    desc,
    explode,
    explode_outer,
)

from gondola.operators.joins import fits_broadcast, lookup_join
from gondola.session import materialize, task_count

_COMMON_TERMS = 1 << 15
# Common terms are identified from a sample. Sampling affects only the join strategy, never the result.
_SAMPLED_MENTIONS = 2_000_000
_MENTIONS_PER_TASK = 500_000


def join_term_votes(texts_df: DataFrame, votes_df: DataFrame, key: str) -> DataFrame:
    """Join each text to the votes whose ``term`` is in its ``terms``, returning the remaining columns of both.

    Both inputs are scanned several times, and each term is assumed to have only a few votes. The result is split into
    bounded-size partitions by the texts' unique ``key``, so aggregating per text takes bounded memory and no shuffle.
    """
    num_occurrences = texts_df.agg(F.sum(array_size("terms"))).first()[0] or 1
    num_partitions = task_count(
        texts_df.sparkSession, num_occurrences, _MENTIONS_PER_TASK
    )
    term_counts_df = (
        _explode_terms(
            texts_df.sample(min(_SAMPLED_MENTIONS / num_occurrences, 1.0), seed=0)
        )
        .groupBy("term")
        .count()
    )
    common_terms_df = broadcast(
        materialize(
            term_counts_df.sort(desc("count"), "term")
            .limit(_COMMON_TERMS)
            .select("term")
        )
    )
    common_votes_df = materialize(votes_df.join(common_terms_df, "term", "semi"))
    if not fits_broadcast(common_votes_df):
        return (
            lookup_join(
                _explode_terms(texts_df), votes_df, "term", "inner", rescan=True
            )
            .drop("term")
            .repartition(num_partitions, key)
        )

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the exploded side.
    rare_votes_df = (
        _explode_terms(texts_df)
        .join(common_terms_df, "term", "anti")
        .join(votes_df.hint("merge"), "term")
        .drop("term")
    )
    vote_columns = votes_df.drop("term").columns
    return (
        texts_df.unionByName(rare_votes_df, allowMissingColumns=True)
        .repartition(num_partitions, key)
        .withColumn("term", explode_outer("terms"))
        .join(
            broadcast(
                common_votes_df.withColumnsRenamed(
                    {name: f"common_{name}" for name in vote_columns}
                )
            ),
            "term",
            "left",
        )
        .select(
            *texts_df.drop("terms").columns,
            *(coalesce(name, f"common_{name}").alias(name) for name in vote_columns),
        )
        .dropna(how="all", subset=vote_columns)
    )


def _explode_terms(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("term", explode("terms")).drop("terms")
