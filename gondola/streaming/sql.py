"""DuckDB reference queries over the snapshot tables, used by the tests to verify the streaming output."""

DAILY_CATEGORY_COUNTS = """
SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS offer_day, store, categoria,
       count(*) AS offers, count(*) FILTER (comestivel = 'SIM') AS edible_offers
FROM offers_bronze LEFT JOIN product_features ON id = md5(product)
WHERE scraped_at IS NOT NULL GROUP BY ALL
"""

PENDING_QUEUE = """
SELECT product, count(*) AS offers, min(scraped_at) AS first_seen_at, max(scraped_at) AS last_seen_at
FROM offers_bronze ANTI JOIN products_classified ON item = product
WHERE product IS NOT NULL GROUP BY product
"""
