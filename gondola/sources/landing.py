"""The landing zone where scrapers write their JSON files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from gondola.session import configure

FILE_COLUMNS = "file_name string, modified_at timestamp, body string"
# By default, a file stream silently skips new files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def is_offer_file(file_name: Column) -> Column:
    """Check whether a file is ready to read. Scrapers rename files to ``*.json`` only once they are complete."""
    return file_name.endswith(".json")


@dataclass(frozen=True)
class LandingZone:
    """A landing directory, read as one row of ``file_name``, ``modified_at`` and ``body`` per offer file.

    The directory contains either raw JSON files or, if ``bundled``, Parquet files with one such row per source file.
    Use bundles for large volumes, where listing millions of small files costs more than reading them.
    """

    folder: str
    bundled: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available offer files as a batch."""
        configure(spark)
        return self._load(spark.read)

    def stream(
        self, spark: SparkSession, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream offer files as they arrive."""
        configure(spark)
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return self._load(reader)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.bundled:
            return (
                reader.schema(FILE_COLUMNS)
                .parquet(self.folder)
                .where(is_offer_file(col("file_name")))
            )
        return reader.text(self.folder, wholetext=True, pathGlobFilter="*.json").select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_modification_time").alias("modified_at"),
            col("value").alias("body"),
        )
