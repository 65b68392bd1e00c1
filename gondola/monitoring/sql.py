"""Reference DuckDB SQL over the snapshot tables, used by the tests to verify the monitoring queries."""

from gondola.classification.sql import ANSWER_RECORDS

LAYER_COMBINATIONS = """
WITH bronze AS (SELECT product, count(*) AS offers FROM offers_bronze GROUP BY product),
silver AS (SELECT DISTINCT product FROM products_silver),
classified AS (SELECT DISTINCT item AS product FROM products_classified),
features AS (SELECT DISTINCT item AS product FROM product_features)
SELECT bronze.product IS NOT NULL AS in_bronze, silver.product IS NOT NULL AS in_silver,
       classified.product IS NOT NULL AS in_classified, features.product IS NOT NULL AS in_features,
       count(*) AS products, coalesce(sum(offers), 0)::BIGINT AS offers
FROM bronze FULL JOIN silver USING (product) FULL JOIN classified USING (product) FULL JOIN features USING (product)
WHERE product IS NOT NULL GROUP BY ALL
"""

COVERAGE = """
SELECT store, department, count(*) AS offers, count(item) AS classified_offers,
       count(DISTINCT product) AS products, count(DISTINCT item) AS classified_products,
       count(item) / count(*) AS offer_share
FROM offers_bronze LEFT JOIN (SELECT DISTINCT item FROM products_classified) ON item = product
WHERE product IS NOT NULL GROUP BY ALL
"""

CATALOGUE_GROWTH = """
WITH seen AS (
    SELECT product, (scraped_at AT TIME ZONE 'UTC')::DATE AS offer_day,
           scraped_at = min(scraped_at) OVER (PARTITION BY product) AS is_first
    FROM offers_bronze WHERE product IS NOT NULL AND scraped_at IS NOT NULL),
days AS (
    SELECT offer_day, count(DISTINCT product) AS products, count(DISTINCT product) FILTER (is_first) AS new_products
    FROM seen GROUP BY offer_day)
SELECT *, (sum(new_products) OVER (ORDER BY offer_day))::BIGINT AS known_products, (new_products + 9) // 10 AS batches
FROM days
"""

USAGE_BY_DAY = """
WITH calls AS (SELECT DISTINCT *, (called_at AT TIME ZONE 'UTC')::DATE AS call_day FROM model_calls),
asks AS (
    SELECT call_day, call_id > min(call_id) OVER (PARTITION BY product) AS is_repeat
    FROM (SELECT call_day, call_id, unnest(list_distinct(products)) AS product FROM calls))
SELECT call_day, count(*) AS calls, count(*) FILTER (finish_reason = 'length') AS cut_off_calls,
       count(*) - count(response) AS failed_calls,
       (SELECT count(*) FROM asks WHERE asks.call_day = calls.call_day) AS products_asked,
       (SELECT count(*) FROM asks WHERE asks.call_day = calls.call_day AND is_repeat) AS repeat_asks,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens
FROM calls GROUP BY call_day
"""

CATEGORY_AGREEMENT = f"""
WITH {ANSWER_RECORDS}
SELECT f.categoria AS published_categoria, r.categoria AS answered_categoria, count(*) AS answers,
       count(*) / sum(count(*)) OVER (PARTITION BY f.categoria) AS answer_share
FROM records r JOIN product_features f ON f.id = md5(r.item)
WHERE f.categoria IS NOT NULL AND r.categoria IS NOT NULL
GROUP BY f.categoria, r.categoria
"""

INACTIVE_PERIODS = """
WITH days AS (
    SELECT DISTINCT store, (scraped_at AT TIME ZONE 'UTC')::DATE AS offer_day
    FROM offers_bronze WHERE store IS NOT NULL AND scraped_at IS NOT NULL),
latest AS (SELECT max(offer_day) AS latest_day FROM days),
calendar AS (
    SELECT store, unnest(generate_series(min(offer_day), min(latest_day), INTERVAL 1 DAY))::DATE AS offer_day
    FROM days, latest GROUP BY store),
silent AS (
    SELECT *, offer_day - row_number() OVER (PARTITION BY store ORDER BY offer_day)::INT AS stretch
    FROM (FROM calendar EXCEPT FROM days))
SELECT store, min(offer_day) AS first_day, max(offer_day) AS last_day,
       max(offer_day) = min(latest_day) AS is_ongoing, count(*)::INT AS days
FROM silent, latest GROUP BY store, stretch HAVING count(*) >= 3
"""
