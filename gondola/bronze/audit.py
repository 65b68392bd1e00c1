"""Data quality reports on scraper output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_keys,
    sha2,
    struct,
    transform,
    trim,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from gondola.functions import strict_json
from gondola.functions.prices import is_usable_price, price_from_text
from gondola.operators.joins import has_hot_key, lookup_join
from gondola.operators.ordering import add_row_numbers
from gondola.session import materialize, task_count

_OFFERS_PER_TASK = 500_000
_ROW_HASH = "_row_hash"


def compute_landing_delays(ledger: DataFrame) -> DataFrame:
    """Return each ingested file's scrape timestamp and the delay in seconds between scraping and landing."""
    return ledger.select(
        col("file_name").alias("datasource"),
        "processed_time",
        (unix_seconds("modified_at") - unix_seconds("processed_time")).alias(
            "delay_seconds"
        ),
    )


def find_redelivered_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, with the original file name and a copy number.

    File bodies are read once, compared by SHA-256 and never shuffled.
    """
    digests = materialize(
        files.where(col("body") != "").select(
            "file_name", "modified_at", sha2("body", 256).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("modified_at", "file_name"))["file_name"].alias(
                "original_file"
            ),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
        .drop("n")
    )
    duplicates = lookup_join(digests, originals, "digest", "inner", rescan=True).where(
        "file_name != original_file"
    )
    numbered = add_row_numbers(
        duplicates.drop("digest"),
        ["modified_at", "file_name"],
        "copy_no",
        group_by=["original_file"],
    )
    return numbered.select("file_name", "original_file", "copy_no")


def quality_by_file(offers: DataFrame) -> DataFrame:
    """Count offers, duplicate rows, missing products, unusable prices and rescued rows per source file."""
    copies = col("copies")
    issue_conditions = {
        "missing_products": coalesce(trim("product"), lit("")) == "",
        "bad_prices": ~is_usable_price("price"),
        "rescued_rows": col("_rescued_data").isNotNull(),
    }
    return (
        _deduplicate_offers(offers)
        .groupBy("datasource")
        .agg(
            F.sum(copies).alias("offers"),
            F.sum(copies - 1).alias("repeated_rows"),
            *(
                F.sum(when(condition, copies).otherwise(0)).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def schema_drift(offers: DataFrame) -> DataFrame:
    """Return the offer count, store count, and first and last seen timestamps for each rescued field."""
    return (
        offers.where(col("_rescued_data").isNotNull())
        .select(
            explode(map_keys(_rescued_fields(offers))).alias("field_name"),
            "store",
            "scraped_at",
        )
        .groupBy("field_name")
        .agg(
            count("*").alias("offers"),
            count_distinct("store").alias("stores"),
            F.min("scraped_at").alias("first_seen_at"),
            F.max("scraped_at").alias("last_seen_at"),
        )
    )


def rescued_prices(offers: DataFrame) -> DataFrame:
    """Return offers whose price was scraped as text, with the raw text and the parsed amount if there is exactly one."""
    price_texts = array_compact(
        transform(array(_rescued_fields(offers)["price"]), strict_json.string)
    )
    return (
        offers.where(col("price").isNull() & col("_rescued_data").isNotNull())
        .select(
            "product", "store", "scraped_at", explode(price_texts).alias("price_text")
        )
        .withColumn("recovered_price", price_from_text("price_text"))
    )


def _deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``.

    Most rows are unique, so map-side aggregation would hold an entire file split in memory for no benefit. Rows are
    first repartitioned into tasks of bounded size. Only the few heavily duplicated rows are aggregated map-side.
    """
    # Nested columns may contain maps, which Spark can group by but not hash.
    atomic_columns = [
        field.name for field in offers.schema if isinstance(field.dataType, AtomicType)
    ]
    hashed = offers.withColumn(_ROW_HASH, xxhash64(*atomic_columns))
    is_hot_key = has_hot_key(hashed, [_ROW_HASH])
    num_partitions = task_count(offers.sparkSession, offers.count(), _OFFERS_PER_TASK)
    hot_key_counts, other_counts = (
        df.groupBy(*hashed.columns).agg(count("*").alias("copies"))
        for df in (
            hashed.where(is_hot_key),
            hashed.where(~is_hot_key).repartition(num_partitions, _ROW_HASH),
        )
    )
    return hot_key_counts.union(other_counts).drop(_ROW_HASH)


def _rescued_fields(offers: DataFrame) -> Column:
    return strict_json.fields(
        strict_json.parse(offers.sparkSession, col("_rescued_data"))
    )
