"""Parse landed files into typed offers, rescued fields and corrupt records.

A file whose body is a single JSON array has one record per element; any other file has one record per non-blank line.
Records that are JSON objects are treated as offers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    explode,
    explode_outer,
    forall,
    greatest,
    is_variant_null,
    lit,
    map_filter,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gondola.functions import strict_json
from gondola.functions.evaluation import let, evaluate_once
from gondola.functions.times import iso_instant, time_in_file_name
from gondola.session import is_small_scan

OFFER_SCHEMA = StructType(
    [
        StructField("product", StringType()),
        StructField("price", DoubleType()),
        StructField("store", StringType()),
        StructField("department", StringType()),
        StructField("scraped_at", TimestampType()),
    ]
)

# Metadata key marking a string column whose source field has mixed JSON types, all of which are stored as text.
MIXED = "mixed"

_FILE_COLUMNS = ("file_name", "modified_at", "processed_time")
_NON_BLANK_LINE = r"(?dm)^[ \t]*+.+"
# Files above this size are split into chunks that can be parsed in parallel.
_LARGE_FILE_BYTES = 1 << 20
_RECORDS_PER_CHUNK = 2000
# An object this large may exceed the variant size limit, so a parse failure does not imply invalid JSON.
_HUGE_RECORD_BYTES = 16 << 20


def read_records(
    files: DataFrame, schema: StructType = OFFER_SCHEMA, *, rebalance: bool = False
) -> DataFrame:
    """Parse files into one row per record, with a 1-based ``record_no`` and the file metadata columns.

    JSON objects populate ``offer`` (a struct matching ``schema``) and ``unmatched`` (non-conforming fields as JSON).
    Other records populate ``reason`` and ``raw_text``. A file with no records yields one row with all of these null.
    Set ``rebalance`` to even out partitions for large inputs too, at the cost of shuffling the raw text.
    """
    value, string_fields, offer, unmatched = map(
        col, ("value", "strings", "offer", "unmatched")
    )
    typed_offer = struct(
        *(
            _cast_field(value, string_fields[field.name], field).alias(field.name)
            for field in schema
        )
    )
    non_null_names = array(
        *(when(offer[name].isNotNull(), name).otherwise("") for name in schema.names)
    )
    has_extra_fields = size(string_fields) > size("filled")
    reason = when(value.isNotNull(), "not_object").when(
        _is_huge_object(col("line")), "too_large"
    )
    is_corrupt = col("record_no").isNotNull() & offer.isNull()
    return (
        _parse_records(files, rebalance)
        .withColumn("strings", strict_json.string_fields(value))
        .withColumn("offer", when(string_fields.isNotNull(), typed_offer))
        .withColumn("filled", array_remove(non_null_names, ""))
        .withColumn(
            "unmatched",
            when(has_extra_fields, _unmatched_fields(value, col("filled"), schema)),
        )
        .select(
            *_FILE_COLUMNS,
            "record_no",
            "offer",
            when(
                size(unmatched) > 0, strict_json.fields_as_json(col("line"), unmatched)
            ).alias("unmatched"),
            when(is_corrupt, reason.otherwise("not_json")).alias("reason"),
            when(is_corrupt, col("line")).alias("raw_text"),
        )
    )


def explode_offer_fields(files: DataFrame) -> DataFrame:
    """Return one row per top-level field of each offer, with its ``field_name`` and variant ``value``."""
    return _parse_records(files).select(
        explode(strict_json.fields(col("value"))).alias("field_name", "value")
    )


def corrupt_records(records: DataFrame) -> DataFrame:
    """Return records that did not parse as JSON objects, with their file, record number and failure reason."""
    return records.where(col("reason").isNotNull()).select(
        "file_name", "record_no", "reason", "raw_text"
    )


def unmatched_fields(records: DataFrame) -> DataFrame:
    """Return one row per offer field that is not in the schema or has a type mismatch."""
    is_in_schema = col("field_name").isin(records.schema["offer"].dataType.names)
    # With a plain explode, Spark would first check that the map is non-empty and so evaluate it twice.
    return (
        records.select(
            "file_name",
            "record_no",
            explode_outer("unmatched").alias("field_name", "value"),
        )
        .where(col("field_name").isNotNull())
        .select(
            "file_name",
            "record_no",
            "field_name",
            when(is_in_schema, "type_mismatch")
            .otherwise("unknown_field")
            .alias("reason"),
            col("value").alias("value_json"),
        )
    )


def _parse_records(files: DataFrame, rebalance: bool = False) -> DataFrame:
    """Return one row per record, with the raw text in ``line`` and the parsed JSON in ``value`` (null if invalid)."""
    spark = files.sparkSession
    chunks = _split_large_files(files)
    if is_small_scan(files):
        chunks = chunks.repartition(spark.sparkContext.defaultParallelism)
    elif rebalance:
        chunks = chunks.hint("rebalance")
    records = posexplode_outer(coalesce("records", _split(spark, col("body")))).alias(
        "place", "line"
    )
    return (
        chunks.withColumn("processed_time", time_in_file_name(col("file_name")))
        .select(*_FILE_COLUMNS, "skipped", records)
        .select(
            *_FILE_COLUMNS,
            (col("skipped") + col("place") + 1).cast("long").alias("record_no"),
            "line",
        )
        .withColumn("value", evaluate_once(strict_json.parse(spark, col("line"))))
    )


def _split_large_files(files: DataFrame) -> DataFrame:
    """Split large files into chunks of ``records`` starting at offset ``skipped``. Small files keep their ``body``."""
    body = col("body")
    is_large = octet_length(body) > _LARGE_FILE_BYTES
    chunk_offsets = sequence(
        lit(0), greatest(size("records") - 1, lit(0)), lit(_RECORDS_PER_CHUNK)
    )
    return (
        files.withColumn("records", when(is_large, _split(files.sparkSession, body)))
        .withColumn("body", when(~is_large, body))
        .withColumn("skipped", explode(chunk_offsets))
        .withColumn(
            "records", F.slice("records", col("skipped") + 1, _RECORDS_PER_CHUNK)
        )
    )


def _split(spark: SparkSession, body: Column) -> Column:
    """Split a file body into raw record strings. JSON arrays are split before parsing, so they can be any size."""

    def null_unless_all_json(elements: Column) -> Column:
        all_json = forall(
            elements,
            lambda text: strict_json.parse(spark, text).isNotNull()
            | _is_huge_object(text),
        )
        return when(all_json, elements)

    lines = regexp_extract_all(
        replace(body, lit("\r\n"), lit("\n")), lit(_NON_BLANK_LINE), 0
    )
    return coalesce(
        let(strict_json.split_members(body, "[", "]"), null_unless_all_json), lines
    )


def _is_huge_object(text: Column) -> Column:
    return (octet_length(text) > _HUGE_RECORD_BYTES) & text.rlike(
        r"(?s)\A\s*+\{.*\}\s*+\z"
    )


def _cast_field(record: Column, string_value: Column, field: StructField) -> Column:
    """Cast a field to its schema type, or null on a type mismatch. ``string_value`` is set only for JSON strings."""
    field_text = strict_json.field_as(record, field.name, StringType())
    match field.dataType:
        case StringType():
            return field_text if field.metadata.get(MIXED) else string_value
        case TimestampType():
            return iso_instant(string_value)
        case DoubleType() | LongType():
            return when(string_value.isNull(), field_text.try_cast(field.dataType))
        case BooleanType():
            return when(
                string_value.isNull() & field_text.isin("true", "false"),
                field_text == "true",
            )
        case MapType() | ArrayType():
            return strict_json.field_as(record, field.name, field.dataType)
    raise ValueError(
        f"Column {field.name} has type {field.dataType.simpleString()}, which JSON cannot fill."
    )


def _unmatched_fields(
    record: Column, non_null_names: Column, schema: StructType
) -> Column:
    """Return the record's fields not listed in ``non_null_names``. A JSON null in a schema column counts as matched."""

    def is_unmatched(name: Column, value: Column) -> Column:
        return ~(
            array_contains(non_null_names, name)
            | (name.isin(schema.names) & is_variant_null(value))
        )

    return map_filter(strict_json.fields(record), is_unmatched)
