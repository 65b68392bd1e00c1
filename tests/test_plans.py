"""Regression tests that guard against physical plans that do not scale to large inputs."""

import re

import pytest

from gondola.bronze import queries as bronze
from gondola.bronze import records
from gondola.classification import answers
from gondola.classification import queries as classification
from gondola.features import queries as features
from gondola.gold import queries as gold
from gondola.monitoring import queries as monitoring
from gondola.silver import queries as silver
from gondola.sources import snapshot
from gondola.sources.lakehouse import MODEL_CALLS
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize(
    "query",
    [
        bronze.bronze_quality_by_file,
        bronze.rescue_unmatched_fields,
        bronze.schema_drift_report,
        silver.dedup_first_offer,
        classification.pending_products,
        classification.validate_answer_records,
        features.feature_lookup,
        features.feature_publish_diff,
        gold.approx_price_quantiles,
        gold.cheapest_unit_prices,
        gold.price_history_intervals,
        monitoring.layer_reconciliation,
        monitoring.model_usage_by_day,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_broadcast_cross_join_or_python_udf(
    spark, sample, query
):
    assert not re.search(
        "SinglePartition|Broadcast|CartesianProduct|Python|Pandas",
        get_physical_plan(query(spark, sample)),
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (silver.product_content_keys, ["product:string"]),
        (classification.pending_products, ["product:string", "item:string"]),
        (
            monitoring.layer_reconciliation,
            ["product:string", "product:string", "item:string", "item:string"],
        ),
    ],
    ids=["content keys", "pending products", "layers"],
)
def test_scans_prune_unused_columns(spark, sample, query, columns):
    assert (
        re.findall("ReadSchema: struct<(.*)>", get_physical_plan(query(spark, sample)))
        == columns
    )


def test_rescued_data_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(bronze.recover_rescued_prices(spark, sample))
    assert re.search(
        r"PushedFilters: \[IsNull\(price\), IsNotNull\(_rescued_data\)", plan
    )


def test_ranking_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(gold.cheapest_unit_prices(spark, sample)),
    )


@pytest.mark.parametrize(
    "use",
    [records.unmatched_fields, records.corrupt_records],
    ids=["rescue", "quarantine"],
)
def test_each_landing_line_is_parsed_once(spark, sample, use):
    plan = get_physical_plan(
        use(records.read_records(snapshot.landing(sample).read(spark)))
    )
    assert len(re.findall(r"parseJson\((?:line|record)#", plan)) == 1


@pytest.mark.parametrize(
    "use",
    [answers.accepted_answers, answers.rejected_products, answers.checked_records],
    ids=lambda fn: fn.__name__,
)
def test_each_response_is_parsed_once(spark, sample, use):
    assert (
        get_physical_plan(use(snapshot.read(spark, sample, MODEL_CALLS))).count(
            "parseJson(response#"
        )
        == 1
    )
