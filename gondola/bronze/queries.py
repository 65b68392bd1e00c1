"""Entry points that run the bronze jobs and reports against a snapshot directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from gondola.bronze import audit, ingest, records, schema_store
from gondola.control.load_control import LoadControl
from gondola.session import new_scratch_dir
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import BRONZE, LOAD_CONTROL, Lakehouse


def ingest_offers_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed files into a new bronze table and return its offers."""
    return tables.read(
        spark, _build_bronze_table(spark, sf_dir, ingest.ingest_offers)
    ).select(
        "datasource",
        *records.OFFER_SCHEMA.names,
        col("_rescued_data").isNotNull().alias("has_rescued")
    )


def ingest_with_inferred_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed files with an inferred schema and return each column's type and non-null count."""
    offers = tables.read(
        spark, _build_bronze_table(spark, sf_dir, ingest.ingest_offers, schema=None)
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(tables.quoted(name)).alias("filled_offers"),
        )
        for name, data_type in offers.dtypes
    )
    return offers.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def ingest_files_in_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed files oldest first and return the ledger of per-file offer counts."""
    ledger = ingest.ledger_table_name(
        _build_bronze_table(spark, sf_dir, ingest.ingest_backlog)
    )
    return tables.read(spark, ledger).select(
        "file_name", "load_no", "offers", "offers_so_far"
    )


def ingest_with_load_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed a control table from the snapshot's requests, load and log the landed files, and return the entries."""
    control = LoadControl(spark, Lakehouse.scratch(spark).table(LOAD_CONTROL))
    control.apply(snapshot.read(spark, sf_dir, snapshot.LOAD_CONTROL_CALLS))
    _build_bronze_table(
        spark, sf_dir, ingest.ingest_offers, control_table=control.table
    )
    return control.entries().drop("entry_id")


def infer_offer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields of all landed offers, save the profile to a new schema store and return it."""
    files = snapshot.landing(sf_dir).read(spark)
    return schema_store.get_or_create_profile(
        files, new_scratch_dir(spark, "schemas")
    ).drop("is_mixed")


def rescue_unmatched_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every field in the landed offers that does not match the offer schema."""
    return records.unmatched_fields(_read_landed_records(spark, sf_dir))


def quarantine_corrupt_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write corrupt records from the landed files to a new quarantine table and return it."""
    quarantine = ingest.quarantine_table_name(Lakehouse.scratch(spark).table(BRONZE))
    tables.create(spark, quarantine, ingest.QUARANTINE_COLUMNS)
    tables.append(
        records.corrupt_records(_read_landed_records(spark, sf_dir)).hint("rebalance"),
        quarantine,
    )
    return tables.read(spark, quarantine)


def file_provenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed files and return each file's scrape timestamp and landing delay."""
    ledger = ingest.ledger_table_name(
        _build_bronze_table(spark, sf_dir, ingest.ingest_backlog)
    )
    return audit.compute_landing_delays(tables.read(spark, ledger))


def redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return landed files that duplicate an earlier file under a new name."""
    return audit.find_redelivered_files(snapshot.landing(sf_dir).read(spark))


def bronze_quality_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return data quality metrics for each ingested file."""
    return audit.quality_by_file(snapshot.read(spark, sf_dir, BRONZE))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the fields that appear in rescued data."""
    return audit.schema_drift(snapshot.read(spark, sf_dir, BRONZE))


def recover_rescued_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse numeric amounts from prices that were scraped as text."""
    return audit.rescued_prices(snapshot.read(spark, sf_dir, BRONZE))


def _build_bronze_table(
    spark: SparkSession, sf_dir: str, job: Callable[..., None], **options
) -> str:
    """Run an ingestion job on the snapshot's landing directory and return the bronze table name."""
    lakehouse = Lakehouse.scratch(spark)
    bronze = lakehouse.table(BRONZE)
    job(
        spark,
        snapshot.landing(sf_dir),
        bronze,
        lakehouse.schema_store,
        lakehouse.checkpoint(BRONZE),
        **options
    )
    return bronze


def _read_landed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.read_records(snapshot.landing(sf_dir).read(spark))
