"""DuckDB reference SQL over the snapshot tables, used by the tests to verify the silver queries."""

MERGED_SILVER = """
SELECT product, false AS inserted FROM products_silver
UNION ALL
SELECT product, true FROM (SELECT product FROM offers_bronze EXCEPT SELECT product FROM products_silver)
"""

DISTINCT_PRODUCTS = "SELECT DISTINCT product FROM offers_bronze"

WIDENED_SILVER = """
SELECT product, NULL::TIMESTAMPTZ AS first_seen_at, NULL::BIGINT AS offers FROM products_silver
UNION ALL
SELECT product, min(scraped_at), count(*)
FROM offers_bronze ANTI JOIN products_silver USING (product) WHERE product IS NOT NULL GROUP BY product
"""

OFFERS_WITHOUT_CONTROL_COLUMNS = (
    "SELECT product, price, store, department, scraped_at FROM offers_bronze"
)

FIRST_OFFERS = """
SELECT store, product, scraped_at, price, department FROM offers_bronze
QUALIFY row_number() OVER (
    PARTITION BY store, product ORDER BY scraped_at NULLS LAST, price NULLS LAST, department NULLS LAST) = 1
"""

CONTENT_KEYS = "SELECT DISTINCT product, md5(product) AS id FROM offers_bronze"

CONFIGURED_TARGETS = """
(SELECT DISTINCT 'store_products' AS target_table, store, product FROM offers_bronze)
UNION ALL BY NAME (SELECT DISTINCT 'store_departments' AS target_table, store, department FROM offers_bronze)
UNION ALL BY NAME (SELECT DISTINCT 'calls' AS target_table, call_id, called_at, finish_reason FROM model_calls)
"""
