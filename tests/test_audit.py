import re

from pyspark.sql.functions import create_map, explode, lit, sequence

from gondola.bronze import audit
from gondola.sources.lakehouse import BRONZE
from tests.support import make_dataframe, get_physical_plan, rows_of


def test_offers_are_repartitioned_by_row_count_before_aggregation(spark):
    offer = make_dataframe(
        spark, [{"product": "Suco", "price": 1.0, "datasource": "a"}], BRONZE
    ).drop("di_sequence_number")
    offers = spark.range(3_000_000).toDF("di_sequence_number").crossJoin(offer)
    post_shuffle, pre_shuffle = re.split(
        r"Exchange hashpartitioning\([^)]*, 6\)",
        get_physical_plan(audit.quality_by_file(offers)),
    )
    assert "Aggregate" not in pre_shuffle and post_shuffle.count("Exchange") == 1


def test_duplicates_are_counted_consistently_under_skew(spark):
    prices = [0.0, -0.0, float("nan"), -float("nan"), None, 2.5]
    regular, skewed = (
        make_dataframe(
            spark, [{"price": x, "datasource": name} for x in prices], BRONZE
        )
        for name in ("a", None)
    )
    offers = regular.union(
        skewed.withColumn("copy", explode(sequence(lit(1), lit(20_000)))).drop("copy")
    )
    expected = [(None, 120_000, 119_996, 120_000, 100_000, 0), ("a", 6, 2, 6, 5, 0)]
    assert rows_of(audit.quality_by_file(offers)) == expected


def test_rows_differing_only_in_a_map_column_are_not_duplicates(spark):
    offers = make_dataframe(
        spark,
        [{"product": "Suco", "price": 1.0, "store": store} for store in "aab"],
        BRONZE,
    )
    offers = offers.withColumn("store", create_map(lit("name"), "store"))
    assert rows_of(audit.quality_by_file(offers)) == [(None, 3, 1, 0, 0, 0)]
