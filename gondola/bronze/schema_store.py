"""Infer and persist the schema of landed offers so that every run parses files consistently."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from gondola.bronze.records import MIXED, OFFER_SCHEMA, explode_offer_fields
from gondola.functions import strict_json
from gondola.sources import files as storage

_TYPES_BY_KIND = {
    "string": StringType(),
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
    "struct": MapType(StringType(), StringType()),
    "array": ArrayType(StringType()),
}
_RESERVED_COLUMNS = frozenset(
    {"datasource", "processed_time", "_rescued_data", "load_id"}
)


def profile_fields(files: DataFrame) -> DataFrame:
    """Return the inferred ``data_type`` and the ``offers`` and ``null_values`` counts for each top-level offer field.

    A mix of longs and doubles widens to double. Other mixed-type fields and all-null fields fall back to string and
    are flagged with ``is_mixed``.
    """
    is_null = col("kind") == "null"
    kinds = col("kinds")
    common_type = when(size(kinds) == 1, kinds[0]).when(
        kinds == lit(["double", "long"]), "double"
    )
    return (
        explode_offer_fields(files)
        .groupBy("field_name", strict_json.kind(col("value")).alias("kind"))
        .count()
        .groupBy("field_name")
        .agg(
            sort_array(collect_list(when(~is_null, col("kind")))).alias("kinds"),
            F.sum("count").alias("offers"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_values"),
        )
        .select(
            "field_name",
            coalesce(common_type, lit("string")).alias("data_type"),
            "offers",
            "null_values",
            common_type.isNull().alias("is_mixed"),
        )
    )


def get_or_create_profile(files: DataFrame, schema_store: str) -> DataFrame:
    """Return the stored field profile, creating it if missing. Only the first call reads the files."""

    def write_profile() -> str:
        name = f"profile-{uuid.uuid4().hex}"
        profile_fields(files).write.parquet(f"{schema_store}/{name}")
        return name

    spark = files.sparkSession
    return spark.read.parquet(
        f"{schema_store}/{storage.read_or_create_text(spark, f'{schema_store}/profile', write_profile)}"
    )


def schema_from_profile(profile: DataFrame) -> StructType:
    """Extend the offer schema, whose types downstream jobs rely on, with a column for every other profiled field.

    Column names are case-insensitive, so only the more frequent of ``stock`` and ``Stock`` becomes a column. Ingestion
    rescues the other, along with fields whose names are unusable in SQL: empty names and those containing ``${``.
    """
    fields = profile.sort(desc("offers"), "field_name").collect()
    if not fields:
        raise ValueError("There are no offers to infer a schema from.")
    schema = StructType(list(OFFER_SCHEMA))
    used_names = {"", *OFFER_SCHEMA.names, *_RESERVED_COLUMNS}
    for field in fields:
        if field.field_name.lower() not in used_names and "${" not in field.field_name:
            used_names.add(field.field_name.lower())
            schema.add(
                field.field_name,
                _TYPES_BY_KIND[field.data_type],
                metadata={MIXED: field.is_mixed},
            )
    return schema


def get_or_create_schema(
    spark: SparkSession, schema_store: str, schema_factory: Callable[[], StructType]
) -> StructType:
    """Return the stored schema. The first call persists the result of ``schema_factory()`` for all later calls."""
    schema_json = storage.read_or_create_text(
        spark, f"{schema_store}/schema.json", lambda: schema_factory().json()
    )
    return StructType.fromJson(json.loads(schema_json))
