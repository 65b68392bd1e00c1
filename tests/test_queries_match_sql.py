"""Check that every deterministic query matches its reference SQL on both typical and edge-case data."""

import pytest

from gondola.bronze import queries as bronze
from gondola.bronze import sql as bronze_sql
from gondola.classification import queries as classification
from gondola.classification import sql as classification_sql
from gondola.control import queries as control
from gondola.control import sql as control_sql
from gondola.curation import queries as curation
from gondola.curation import sql as curation_sql
from gondola.features import queries as features
from gondola.features import sql as features_sql
from gondola.gold import queries as gold
from gondola.gold import sql as gold_sql
from gondola.monitoring import queries as monitoring
from gondola.monitoring import sql as monitoring_sql
from gondola.silver import queries as silver
from gondola.silver import sql as silver_sql
from gondola.streaming import queries as streaming
from gondola.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    bronze.ingest_offers_to_bronze: bronze_sql.TYPED_OFFERS,
    bronze.ingest_files_in_order: bronze_sql.FILE_LEDGER,
    bronze.ingest_with_load_log: bronze_sql.LOGGED_FILES,
    bronze.infer_offer_schema: bronze_sql.FIELD_PROFILE,
    bronze.rescue_unmatched_fields: bronze_sql.UNMATCHED_FIELDS,
    bronze.quarantine_corrupt_records: bronze_sql.CORRUPT_RECORDS,
    bronze.file_provenance: bronze_sql.LANDING_DELAYS,
    bronze.redelivered_files: bronze_sql.REDELIVERIES,
    bronze.bronze_quality_by_file: bronze_sql.QUALITY_BY_FILE,
    bronze.schema_drift_report: bronze_sql.SCHEMA_DRIFT,
    bronze.recover_rescued_prices: bronze_sql.RESCUED_PRICES,
    silver.merge_bronze_into_silver: silver_sql.MERGED_SILVER,
    silver.merge_configured_tables: silver_sql.CONFIGURED_TARGETS,
    silver.silver_full_refresh: silver_sql.DISTINCT_PRODUCTS,
    silver.append_evolving_schema: silver_sql.WIDENED_SILVER,
    silver.drop_control_columns: silver_sql.OFFERS_WITHOUT_CONTROL_COLUMNS,
    silver.dedup_first_offer: silver_sql.FIRST_OFFERS,
    silver.product_content_keys: silver_sql.CONTENT_KEYS,
    classification.pending_products: classification_sql.PENDING_PRODUCTS,
    classification.product_status: classification_sql.PRODUCT_STATUS,
    classification.pending_workload: classification_sql.WORKLOAD,
    classification.batch_assignment: classification_sql.BATCH_ASSIGNMENT,
    classification.batch_payloads: classification_sql.BATCH_PAYLOADS,
    classification.render_prompts: classification_sql.PROMPTS,
    classification.split_batches_to_fit_limit: classification_sql.SPLIT_BATCHES,
    classification.parse_model_responses: classification_sql.PARSED_RECORDS,
    classification.validate_answer_records: classification_sql.RECORD_VALIDATION_RESULTS,
    classification.classification_rejects: classification_sql.REJECTED_PRODUCTS,
    classification.append_classified_answers: classification_sql.APPENDED_ANSWERS,
    classification.reuse_answers_across_spellings: classification_sql.ANSWERS_BY_NORMALIZED_TEXT,
    classification.classify_resume_after_stop: classification_sql.REUSED_ANSWERS,
    classification.classify_with_retries: classification_sql.RETRY_OUTCOMES,
    features.register_feature_table: features_sql.FEATURE_ROWS,
    features.publish_features_merge: features_sql.PUBLISHED_FEATURES,
    features.publish_store_price_features: features_sql.STORE_PRICE_FEATURES,
    features.feature_key_violations: features_sql.KEY_VIOLATIONS,
    features.feature_publish_diff: features_sql.PUBLISH_PREVIEW,
    features.feature_lookup: features_sql.OFFERS_WITH_FEATURES,
    control.load_control_log: control_sql.LOGGED_LOADS,
    control.load_control_latest_state: control_sql.LATEST_STATE,
    control.landing_vs_load_control: control_sql.FILE_STATUS,
    streaming.stream_distinct_products: silver_sql.DISTINCT_PRODUCTS,
    streaming.stream_latest_offer_upsert: gold_sql.LATEST_PRICES,
    streaming.stream_daily_category_offers: streaming_sql.DAILY_CATEGORY_COUNTS,
    streaming.stream_pending_queue: streaming_sql.PENDING_QUEUE,
    gold.parse_package_sizes: gold_sql.PACKAGE_SIZES,
    gold.cheapest_unit_prices: gold_sql.CHEAPEST_PER_UNIT,
    gold.gold_weekly_prices: gold_sql.WEEKLY_PRICES,
    gold.price_outliers: gold_sql.PRICE_OUTLIERS,
    gold.price_history_intervals: gold_sql.PRICE_INTERVALS,
    gold.store_price_index: gold_sql.STORE_PRICE_LEVELS,
    gold.category_price_trend: gold_sql.CATEGORY_PRICE_TRENDS,
    monitoring.layer_reconciliation: monitoring_sql.LAYER_COMBINATIONS,
    monitoring.classification_coverage: monitoring_sql.COVERAGE,
    monitoring.new_products_per_day: monitoring_sql.CATALOGUE_GROWTH,
    monitoring.model_usage_by_day: monitoring_sql.USAGE_BY_DAY,
    monitoring.label_agreement_matrix: monitoring_sql.CATEGORY_AGREEMENT,
    monitoring.scrape_gaps: monitoring_sql.INACTIVE_PERIODS,
    curation.consensus_labels: curation_sql.MAJORITY_LABELS,
    curation.normalize_label_domains: curation_sql.REPAIRED_LABELS,
    curation.relink_altered_items: curation_sql.ALTERED_ITEMS,
    curation.product_variant_groups: curation_sql.VARIANT_GROUPS,
    curation.classify_by_known_terms: curation_sql.KNOWN_TERM_MATCHES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sf_dir, query):
    assert_matches_sql(query(spark, sf_dir), sf_dir, SQL_BY_QUERY[query])
