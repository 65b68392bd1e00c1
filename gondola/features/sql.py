"""What the feature queries return, stated in DuckDB SQL over the snapshot tables. The tests compare the two."""

from gondola.sources.schemas import ANSWER_FIELDS

_FIELDS = ", ".join(ANSWER_FIELDS)
_TIEBREAK_ORDER = ", ".join(f"{name} NULLS LAST" for name in ANSWER_FIELDS)
_CHANGES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM p.{name} THEN '{name}' END"
    for name in ANSWER_FIELDS
)

FEATURE_ROWS = f"""
SELECT id, {_FIELDS} FROM products_classified WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TIEBREAK_ORDER}) = 1
"""

PUBLISHED_FEATURES = f"""
WITH source AS ({FEATURE_ROWS})
SELECT * FROM source UNION ALL SELECT id, {_FIELDS} FROM product_features ANTI JOIN source USING (id)
"""

KEY_VIOLATIONS = """
SELECT id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN count(DISTINCT answer) > 1 THEN 'conflict' ELSE 'repeat'
       END AS violation,
       count(*) AS row_count, count(DISTINCT answer) AS versions
FROM products_classified answer GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

PUBLISH_PREVIEW = f"""
WITH source AS ({FEATURE_ROWS}),
compared AS (
    SELECT id, CASE WHEN p.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'stale' ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGES}) END AS changed_fields
    FROM source s FULL JOIN product_features p USING (id))
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
"""

OFFERS_WITH_FEATURES = """
SELECT product, store, scraped_at, price, md5(product) AS id, f.id IS NOT NULL AS has_features,
       marca, tamanho, produto_base, categoria, comestivel
FROM offers_bronze LEFT JOIN product_features f ON f.id = md5(product)
"""

STORE_PRICE_FEATURES = """
SELECT store, product, count(*) AS offers, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price,
       max(scraped_at) AS last_seen_at
FROM offers_bronze
WHERE store IS NOT NULL AND product IS NOT NULL AND scraped_at IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY store, product, scraped_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY store, product ORDER BY last_seen_at DESC) = 1
"""
