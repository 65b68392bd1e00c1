"""Register, publish and look up feature tables with a primary key.

A feature table is a view over a change log, so publishing writes only the changed rows.
"""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    desc,
    struct,
    when,
)

from gondola.functions.keys import content_key
from gondola.operators.change_log import ChangeLog
from gondola.operators.dedup import first_per_key
from gondola.operators.joins import lookup_join
from gondola.session import kept_on_disk, materialize
from gondola.sources import tables
from gondola.sources.lakehouse import CLASSIFIED, FEATURES, Lakehouse
from gondola.sources.schemas import ANSWER_FIELDS

PRIMARY_KEY = "id"
DESCRIPTION = "Attributes of each classified product, keyed by the MD5 of its text"
TAGS = {"team": "analytics"}

# Table property recording the last write operation and the digest of the classified files it read.
_SOURCE_DIGEST_PROPERTY = "gondola.madeFrom"


class PrimaryKeyError(ValueError):
    """Raised when the rows to publish have a null or duplicate primary key."""


def build_feature_rows(classified: DataFrame) -> DataFrame:
    """Deduplicate classified rows by id, keeping the smallest row on conflict so the result is deterministic."""
    keyed_df = classified.where(col(PRIMARY_KEY).isNotNull()).select(
        PRIMARY_KEY, *ANSWER_FIELDS
    )
    return first_per_key(keyed_df, [PRIMARY_KEY])


def key_violations(rows: DataFrame) -> DataFrame:
    """Return null, conflicting and duplicate ids with their total and distinct row counts."""
    violation = (
        when(col(PRIMARY_KEY).isNull(), "null_id")
        .when(col("versions") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    return (
        rows.groupBy(*rows.columns)
        .count()
        .groupBy(PRIMARY_KEY)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .select(PRIMARY_KEY, violation.alias("violation"), "row_count", "versions")
        .where(col("violation").isNotNull())
    )


def validate_primary_key(
    rows: DataFrame, primary_key: Sequence[str] = (PRIMARY_KEY,)
) -> DataFrame:
    """Check that the primary key is unique and non-null, then return ``rows``. Reads only the key columns."""
    key = struct(*primary_key)
    has_null = array_contains(
        array(*(col("key")[name].isNull() for name in primary_key)), True
    )
    invalid_keys_df = (
        rows.groupBy(key.alias("key")).count().where(has_null | (col("count") > 1))
    )
    # Without the sort, head() would scan a few partitions at a time, launching a separate job for each batch.
    if examples := invalid_keys_df.orderBy(desc("count")).head(5):
        raise PrimaryKeyError(
            f"Null or repeated keys, for example {[tuple(row.key) for row in examples]}."
        )
    return rows


def register_table(
    table: str,
    primary_key: Sequence[str],
    rows: DataFrame,
    description: str,
    tags: Mapping[str, str] = TAGS,
) -> None:
    """Create or overwrite a feature table and record its primary key, description and tags."""
    change_log = ChangeLog(rows.sparkSession, table, primary_key)
    with kept_on_disk(rows):
        change_log.create(validate_primary_key(rows, primary_key).schema)
        change_log.replace(rows)
    tables.set_properties(
        rows.sparkSession,
        table,
        {
            **_table_properties(primary_key, description, tags),
            _SOURCE_DIGEST_PROPERTY: "",
        },
    )


def upsert_rows(table: str, rows: DataFrame) -> None:
    """Upsert rows into a feature table on its registered primary key."""
    spark = rows.sparkSession
    change_log = ChangeLog(
        spark, table, tables.get_properties(spark, table)["primary_key"].split(",")
    )
    published_df = change_log.read()
    rows = validate_primary_key(
        tables.conform_to_schema(rows, published_df.schema), change_log.keys
    )
    changed_df = materialize(rows.subtract(published_df))
    if not changed_df.isEmpty():
        tables.set_properties(spark, table, {_SOURCE_DIGEST_PROPERTY: ""})
        change_log.change(changed_df)


def register_features(
    spark: SparkSession,
    lakehouse: Lakehouse,
    description: str = DESCRIPTION,
    tags: Mapping[str, str] = TAGS,
) -> None:
    """Create or replace the product features from the classified table. Writes no rows if the source is unchanged."""
    table = lakehouse.table(FEATURES)
    classified_df = lakehouse.read(spark, CLASSIFIED)
    source_digest = f"registered {_files_digest(classified_df)}"
    if _get_source_digest(spark, table) != source_digest:
        register_table(
            table, [PRIMARY_KEY], build_feature_rows(classified_df), description, tags
        )
    tables.set_properties(
        spark,
        table,
        {
            **_table_properties([PRIMARY_KEY], description, tags),
            _SOURCE_DIGEST_PROPERTY: source_digest,
        },
    )


def publish_features(spark: SparkSession, lakehouse: Lakehouse) -> None:
    """Upsert the classified table into the product features, unless it is unchanged since the last write."""
    table = lakehouse.table(FEATURES)
    classified_df = lakehouse.read(spark, CLASSIFIED)
    digest = _files_digest(classified_df)
    if not _get_source_digest(spark, table).endswith(digest):
        publish_answers(build_feature_rows(classified_df), table)
        tables.set_properties(
            spark, table, {_SOURCE_DIGEST_PROPERTY: f"published {digest}"}
        )


def publish_answers(rows: DataFrame, table: str) -> None:
    """Upsert classified rows into the product feature table, initializing it if it is missing or a plain table."""
    spark = rows.sparkSession
    ChangeLog(spark, table, [PRIMARY_KEY]).create(
        rows.select(PRIMARY_KEY, *ANSWER_FIELDS).schema
    )
    if "primary_key" not in tables.get_properties(spark, table):
        tables.set_properties(
            spark, table, _table_properties([PRIMARY_KEY], DESCRIPTION, TAGS)
        )
    upsert_rows(table, rows)


def publish_preview(classified: DataFrame, published: DataFrame) -> DataFrame:
    """Return stale ids and the ids that publishing would insert or update, with the changed fields of each update."""
    new_df, old_df = (
        df.select(PRIMARY_KEY, struct(*ANSWER_FIELDS).alias(side))
        for df, side in ((build_feature_rows(classified), "new"), (published, "old"))
    )
    changed_fields = (
        when(~col("new")[name].eqNullSafe(col("old")[name]), name)
        for name in ANSWER_FIELDS
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "stale")
        .otherwise("update")
    )
    return (
        new_df.join(old_df, PRIMARY_KEY, "full")
        .where(~col("new").eqNullSafe(col("old")))
        .select(
            PRIMARY_KEY,
            change_type.alias("change_type"),
            when(change_type == "update", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
        )
    )


def attach_features(
    rows: DataFrame,
    features: DataFrame,
    columns: Sequence[str],
    how: str = "left",
    *,
    rescan: bool = False,
) -> DataFrame:
    """Derive ``id`` from ``product`` and join the given feature columns on it. See ``lookup_join`` for the options."""
    keyed_df = rows.withColumn(PRIMARY_KEY, content_key("product"))
    return lookup_join(
        keyed_df,
        features.select(PRIMARY_KEY, *columns),
        PRIMARY_KEY,
        how,
        rescan=rescan,
    )


def _table_properties(
    primary_key: Sequence[str], description: str, tags: Mapping[str, str]
) -> dict[str, str]:
    tag_properties = {f"tag.{name}": value for name, value in tags.items()}
    return {
        "comment": description,
        "primary_key": ",".join(primary_key),
        **tag_properties,
    }


def _files_digest(df: DataFrame) -> str:
    """Hash the input file paths. Data files are immutable, so the digest changes whenever the table does."""
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()


def _get_source_digest(spark: SparkSession, table: str) -> str:
    return (
        tables.get_properties(spark, table).get(_SOURCE_DIGEST_PROPERTY, "")
        if spark.catalog.tableExists(table)
        else ""
    )
