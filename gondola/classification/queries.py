"""Run the classification jobs and their individual steps on a snapshot directory. Jobs use the keyword classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from gondola.classification import answers, batches, pending, retries, reuse
from gondola.classification.answer_book import AnswerStore
from gondola.classification.classifiers import keyword_classifier
from gondola.classification.job import ClassificationJob
from gondola.classification.salvage import salvage_calls
from gondola.functions.keys import content_key
from gondola.operators.joins import lookup_join
from gondola.session import repartition_small_scan
from gondola.sources import snapshot
from gondola.sources.lakehouse import (
    CLASSIFIED,
    FEATURES,
    MODEL_CALLS,
    REJECTS,
    SILVER,
    Lakehouse,
)


def pending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver products that are not yet classified."""
    return pending.find_unclassified_products(
        snapshot.read(spark, sf_dir, SILVER), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def product_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classification status of every silver product."""
    return pending.classification_status(
        snapshot.read(spark, sf_dir, SILVER), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def pending_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the workload of the next classification run."""
    return pending.workload(
        snapshot.read(spark, sf_dir, SILVER), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def batch_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row number and batch number of every pending product."""
    return batches.assign_batches(pending_products(spark, sf_dir))


def batch_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each batch's product list as plain text and as JSON."""
    return batches.collect_batches(batch_assignment(spark, sf_dir)).select(
        "batch_no",
        "first_no",
        "last_no",
        batches.plain_payload("products").alias("payload"),
        batches.json_payload("products").alias("payload_json"),
    )


def render_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each batch's prompt using the plain-text payload."""
    payload = batches.plain_payload("products")
    return batches.collect_batches(batch_assignment(spark, sf_dir)).select(
        "batch_no",
        batches.question(payload).alias("question"),
        batches.prompt(payload).alias("prompt"),
    )


def split_batches_to_fit_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pending product's sub-batch after splitting batches to fit the token limit."""
    sub_batches = batches.split_to_fit(
        batches.collect_batches(batch_assignment(spark, sf_dir))
    )
    return sub_batches.select(
        explode("products").alias("product"), "batch_no", "piece_no", "piece_tokens"
    )


def parse_model_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the stored responses into records with the classified table's answer columns."""
    return answers.parse_records(_read_calls(spark, sf_dir))


def validate_answer_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation result for every record in the stored responses."""
    return answers.checked_records(_read_calls(spark, sf_dir)).select(
        "call_id", "record_no", "verdict", "field_name"
    )


def salvage_broken_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover complete records from stored responses that are not JSON arrays."""
    return answers.checked_records(salvage_calls(_read_calls(spark, sf_dir))).select(
        "call_id",
        col("record_no").alias("find_no"),
        "item",
        "marca",
        "categoria",
        "was_asked",
    )


def classification_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rejects table for the stored calls and return it without the raw responses."""
    store = AnswerStore(
        spark, snapshot.open_lakehouse(spark, sf_dir, read_only=(MODEL_CALLS,))
    )
    store.create_tables()
    store.file_rejects(store.unfiled_calls())
    return store.read(REJECTS).drop("response")


def append_classified_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load answers from the stored calls into the classified table and return the appended rows."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(MODEL_CALLS,), writable=(CLASSIFIED,)
    )
    store = AnswerStore(spark, lakehouse)
    store.create_tables()
    store.file_stored_calls()
    return appended_since_snapshot(spark, sf_dir, lakehouse)


def reuse_answers_across_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The answers that pending products can take over from other spellings of themselves."""
    return reuse.reuse_answers_by_normalized_text(
        pending_products(spark, sf_dir), snapshot.read(spark, sf_dir, CLASSIFIED)
    )


def classify_pending_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify all pending products and return the rows that this appended."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(SILVER,), writable=(CLASSIFIED,)
    )
    ClassificationJob(lakehouse, keyword_classifier).run(spark)
    return appended_since_snapshot(spark, sf_dir, lakehouse)


def stream_classify_new_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify silver as a stream and return the appended labels."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(SILVER,), writable=(CLASSIFIED,)
    )
    ClassificationJob(lakehouse, keyword_classifier).follow_silver(spark)
    return appended_since_snapshot(spark, sf_dir, lakehouse).select(
        "item", "id", "categoria", "comestivel"
    )


def classify_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume an interrupted run and report which stored call, if any, was reused for each pending product."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(SILVER,), writable=(CLASSIFIED, MODEL_CALLS)
    )
    ClassificationJob(lakehouse, keyword_classifier).run(spark)
    stored_answers = answers.accepted_answers(
        repartition_small_scan(snapshot.read(spark, sf_dir, MODEL_CALLS))
    ).select("item", "call_id")
    silver_items = pending.distinct_products(snapshot.read(spark, sf_dir, SILVER)).toDF(
        "item"
    )
    return (
        appended_since_snapshot(spark, sf_dir, lakehouse)
        .join(silver_items, "item", "semi")
        .join(stored_answers, "item", "left")
        .select(
            "item",
            "id",
            "call_id",
            when(isnotnull("call_id"), col("categoria")).alias("stored_categoria"),
        )
    )


def reclassify_invalid_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reclassify products that have only invalid answers and return their newly published labels."""
    lakehouse = snapshot.open_lakehouse(
        spark, sf_dir, read_only=(SILVER, FEATURES), writable=(CLASSIFIED,)
    )
    ClassificationJob(lakehouse, keyword_classifier).reclassify_invalid(spark)
    silver, classified, features = (
        snapshot.read(spark, sf_dir, name) for name in (SILVER, CLASSIFIED, FEATURES)
    )
    return (
        pending.find_products_without_valid_answer(silver, classified)
        .select(
            content_key("product").alias("id"), col("answers").alias("replaced_rows")
        )
        .join(features.select("id", lit(True).alias("was_published")), "id", "left")
        .join(lakehouse.read(spark, FEATURES), "id")
        .select(
            "item", "id", "replaced_rows", "was_published", "categoria", "comestivel"
        )
        .fillna(False, "was_published")
    )


def classify_with_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay stored calls with up to three attempts per product, record abandoned products and return all outcomes."""
    store = AnswerStore(spark, Lakehouse.scratch(spark))
    store.create_tables()
    outcomes = retries.ask_until_settled(
        pending_products(spark, sf_dir),
        retries.replay_calls(_read_calls(spark, sf_dir)),
    )
    store.abandon(outcomes)
    return outcomes


def appended_since_snapshot(
    spark: SparkSession, sf_dir: str, lakehouse: Lakehouse
) -> DataFrame:
    """Return the rows of the lakehouse's classified table whose item is not in the snapshot."""
    snapshot_items = snapshot.read(spark, sf_dir, CLASSIFIED).select("item").distinct()
    return lookup_join(
        lakehouse.read(spark, CLASSIFIED), snapshot_items, "item", "anti", rescan=True
    )


def _read_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return answers.deduplicate_calls(snapshot.read(spark, sf_dir, MODEL_CALLS))
