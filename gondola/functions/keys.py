"""Keys derived from content."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5, pmod


def content_key(text: Column | str) -> Column:
    """Return the product id used in every layer: the lowercase hex MD5 of the UTF-8 text, or null for null input."""
    return md5(text)


def register_content_key(spark: SparkSession) -> None:
    """Register ``content_key(text)`` as a SQL function, which Spark inlines into the calling query plan."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION content_key(text STRING) RETURNS STRING RETURN md5(text)"
    )


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket number from 0 to ``num_buckets - 1``."""
    return pmod(F.hash(*columns), lit(num_buckets))
