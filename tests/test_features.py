import pytest
from pyspark import StorageLevel

from gondola.features import sql
from gondola.features.table import (
    PrimaryKeyError,
    publish_features,
    upsert_rows,
    register_features,
    register_table,
    validate_primary_key,
)
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import CLASSIFIED, FEATURES
from tests.support import assert_matches_sql, make_dataframe, rows_of


def test_registering_twice_leaves_one_table_with_description_and_tags(spark, awkward):
    lakehouse = snapshot.open_lakehouse(spark, awkward, read_only=(CLASSIFIED,))
    table = lakehouse.table(FEATURES)
    register_features(spark, lakehouse)
    register_features(spark, lakehouse, description="Produtos d'água")
    assert_matches_sql(tables.read(spark, table), awkward, sql.FEATURE_ROWS)
    assert spark.catalog.getTable(table).description == "Produtos d'água"
    assert (
        tables.get_properties(spark, table).items()
        >= {"primary_key": "id", "tag.team": "analytics"}.items()
    )


def test_publish_features_is_idempotent(spark, awkward):
    lakehouse = snapshot.open_lakehouse(
        spark, awkward, read_only=(CLASSIFIED,), writable=(FEATURES,)
    )
    publish_features(spark, lakehouse)
    publish_features(spark, lakehouse)
    assert_matches_sql(
        tables.read(spark, lakehouse.table(FEATURES)), awkward, sql.PUBLISHED_FEATURES
    )


@pytest.mark.parametrize("ids", [["a", "b", "a"], ["a", None]])
def test_rejects_duplicate_or_null_primary_keys(spark, ids):
    with pytest.raises(PrimaryKeyError):
        validate_primary_key(make_dataframe(spark, zip(ids), "id string"))


def test_register_table_evaluates_input_once_for_validation_and_write(spark, lakehouse):
    rows_evaluated = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.range(50).map(lambda n: rows_evaluated.add(1) or (n,))
    df = spark.createDataFrame(rdd, "id long")
    register_table(lakehouse.table("numbers"), ["id"], df, "Numbers")
    assert rows_evaluated.value == lakehouse.read(spark, "numbers").count() == 50
    assert df.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize(
    "ids, example", [(["a", "b", "a"], "'a'"), (["a", None], "None")]
)
def test_failed_registration_reports_invalid_key_and_preserves_existing_rows(
    spark, lakehouse, ids, example
):
    table = lakehouse.table("letters")
    df = make_dataframe(spark, zip(ids), "id string")
    register_table(
        table, ["id"], make_dataframe(spark, [("old",)], "id string"), "Letters"
    )
    with pytest.raises(PrimaryKeyError, match=rf"\[\({example},\)\]"):
        register_table(table, ["id"], df, "Letters")
    assert rows_of(tables.read(spark, table)) == [("old",)]
    assert df.storageLevel == StorageLevel.NONE


def test_register_table_does_not_unpersist_already_cached_input(spark, lakehouse):
    df = spark.range(3).persist(StorageLevel.MEMORY_ONLY)
    register_table(lakehouse.table("numbers"), ["id"], df, "Numbers")
    assert df.storageLevel == StorageLevel.MEMORY_ONLY
    df.unpersist()


def test_first_publish_sets_primary_key_and_tags(spark, awkward):
    lakehouse = snapshot.open_lakehouse(spark, awkward, read_only=(CLASSIFIED,))
    publish_features(spark, lakehouse)
    properties = tables.get_properties(spark, lakehouse.table(FEATURES))
    assert properties.items() >= {"primary_key": "id", "tag.team": "analytics"}.items()


def test_upsert_with_composite_key_writes_only_new_or_changed_rows(spark, lakehouse):
    def make_prices(*rows):
        return make_dataframe(spark, rows, "store string, product string, price double")

    table = lakehouse.table("prices")
    with pytest.raises(PrimaryKeyError):
        register_table(
            table, ["store", "product"], make_prices(("s", None, 1.0)), "Prices"
        )
    assert not spark.catalog.tableExists(table)

    register_table(
        table,
        ["store", "product"],
        make_prices(("s", "a", 1.0), ("s", "b", 2.0), ("t", "a", 3.0)),
        "Prices",
    )
    for _ in range(2):
        upsert_rows(
            table, make_prices(("s", "a", 1.0), ("s", "b", None), ("t", "b", 4.0))
        )
    assert rows_of(tables.read(spark, table)) == [
        ("s", "a", 1.0),
        ("s", "b", None),
        ("t", "a", 3.0),
        ("t", "b", 4.0),
    ]
    assert tables.read(spark, tables.sibling_table_name(table, "log")).count() == 5
    assert spark.catalog.getTable(table).description == "Prices"
    assert (
        tables.get_properties(spark, table).items()
        >= {"primary_key": "store,product", "tag.team": "analytics"}.items()
    )
