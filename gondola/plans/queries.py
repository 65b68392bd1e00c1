"""The end-to-end pipeline, run against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gondola.bronze.ingest import import_history
from gondola.classification.classifiers import keyword_classifier
from gondola.plans.full_run import raise_failures, run_jobs
from gondola.sources import snapshot
from gondola.sources.lakehouse import BRONZE, CLASSIFIED, FEATURES, SILVER


def offers_to_features_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the landing files and return the feature table with new ids flagged."""
    lakehouse = snapshot.open_lakehouse(spark, sf_dir, writable=(SILVER, CLASSIFIED))
    import_history(snapshot.read(spark, sf_dir, BRONZE), lakehouse.table(BRONZE))
    raise_failures(
        run_jobs(spark, lakehouse, snapshot.landing(sf_dir), keyword_classifier)
    )
    existing_ids = (
        snapshot.read(spark, sf_dir, CLASSIFIED)
        .select("id", lit(False).alias("is_new"))
        .distinct()
    )
    features = lakehouse.read(spark, FEATURES)
    return (
        features.join(existing_ids, "id", "left")
        .select("id", "item", "is_new", "categoria")
        .fillna(True, "is_new")
    )
