"""Snapshot directories: a deployment's tables exported as ``<name>.parquet``, each a single file or a directory.

Every ``queries`` module exposes functions that take ``(spark, sf_dir)`` and run one job or report against a snapshot.
The snapshot is never modified; jobs that write use a scratch lakehouse initialized from it.
"""

from pyspark.sql import DataFrame, SparkSession

from gondola.session import configure
from gondola.sources import tables
from gondola.sources.lakehouse import (
    BRONZE,
    CLASSIFIED,
    FEATURES,
    MODEL_CALLS,
    SILVER,
    Lakehouse,
)
from gondola.sources.landing import FILE_COLUMNS, LandingZone
from gondola.sources.schemas import (
    CLASSIFIED_COLUMNS,
    FEATURE_COLUMNS,
    MODEL_CALL_COLUMNS,
)

OFFER_FILES = "offer_files"
LOAD_CONTROL_CALLS = "load_control_calls"

TABLE_SCHEMAS = {
    OFFER_FILES: FILE_COLUMNS,
    BRONZE: (
        "product string, price double, store string, department string, scraped_at timestamp, datasource string,"
        " di_sequence_number bigint, di_operation_type string, odq_changemode string, odq_entitycntr bigint,"
        " _rescued_data string"
    ),
    SILVER: "product string",
    CLASSIFIED: CLASSIFIED_COLUMNS,
    MODEL_CALLS: MODEL_CALL_COLUMNS,
    FEATURES: FEATURE_COLUMNS,
    LOAD_CONTROL_CALLS: "entry_id bigint, called_at timestamp, call_type string, tablename string, message string",
}


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from the snapshot."""
    configure(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{sf_dir}/{name}.parquet")


def landing(sf_dir: str) -> LandingZone:
    """Return the snapshot's landing zone, which is stored as Parquet bundles."""
    return LandingZone(_streaming_glob(sf_dir, OFFER_FILES), bundled=True)


def open_lakehouse(
    spark: SparkSession,
    sf_dir: str,
    *,
    read_only: tuple[str, ...] = (),
    writable: tuple[str, ...] = (),
) -> Lakehouse:
    """Create a scratch lakehouse where ``read_only`` tables point to the snapshot and ``writable`` ones are copies."""
    lakehouse = Lakehouse.scratch(spark)
    for name in read_only:
        location = tables.sql_literal(_streaming_glob(sf_dir, name))
        spark.sql(
            f"CREATE TABLE {lakehouse.table(name)} ({TABLE_SCHEMAS[name]}) USING parquet LOCATION {location}"
        )
    for name in writable:
        read(spark, sf_dir, name).write.saveAsTable(
            lakehouse.table(name), format="parquet"
        )
    return lakehouse


def _streaming_glob(sf_dir: str, name: str) -> str:
    """Return a glob matching only the table's path, since file streams accept globs but reject single-file paths."""
    return f"{sf_dir}/{{{name}.parquet}}"
