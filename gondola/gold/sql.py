"""What the price queries return, stated in DuckDB SQL over the snapshot tables. The tests compare the two."""

_SIZES = r"""
size_parts AS (
    SELECT id, tamanho, produto_base,
           regexp_extract(replace(lower(tamanho), ' ', ''),
                          '^(?:(\d+)x)?(\d+(?:[.,]\d+)?)(g|gr|kg|ml|l|lt|litro|litros|un|unidades)$',
                          ['packs', 'number', 'unit']) AS part
    FROM product_features),
sizes AS (
    SELECT id, tamanho, produto_base,
           nullif(coalesce(try_cast(part.packs AS DOUBLE), 1) * try_cast(replace(part.number, ',', '.') AS DOUBLE)
                  / CASE WHEN part.unit IN ('g', 'gr', 'ml') THEN 1000 ELSE 1 END, 0) AS quantity,
           CASE WHEN quantity IS NULL THEN NULL WHEN part.unit IN ('g', 'gr', 'kg') THEN 'kg'
                WHEN part.unit IN ('un', 'unidades') THEN 'un' ELSE 'l' END AS base_unit
    FROM size_parts)
"""

_PRICED_OFFERS = """
priced AS (
    SELECT product, store, scraped_at, price FROM offers_bronze
    WHERE product IS NOT NULL AND isfinite(price) AND price > 0),
sightings AS (
    SELECT store, product, scraped_at, min(price) AS price FROM priced
    WHERE store IS NOT NULL AND scraped_at IS NOT NULL GROUP BY ALL),
latest AS (SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY store, product ORDER BY scraped_at DESC) = 1)
"""

PACKAGE_SIZES = f"WITH {_SIZES} SELECT id, tamanho, quantity, base_unit FROM sizes"

LATEST_PRICES = (
    f"WITH {_PRICED_OFFERS} SELECT store, product, scraped_at, price FROM latest"
)

CHEAPEST_PER_UNIT = f"""
WITH {_SIZES}, {_PRICED_OFFERS},
unit_prices AS (
    SELECT store, produto_base, base_unit, product, round(price / quantity, 6) AS unit_price
    FROM latest JOIN sizes ON id = md5(product) WHERE produto_base IS NOT NULL AND quantity IS NOT NULL)
SELECT store, produto_base, base_unit,
       row_number() OVER (PARTITION BY store, produto_base, base_unit ORDER BY unit_price, product)::INT AS price_rank,
       product, unit_price
FROM unit_prices QUALIFY price_rank <= 3
"""

WEEKLY_PRICES = f"""
WITH {_PRICED_OFFERS}
SELECT date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS week_start, categoria, produto_base,
       count(*) AS offers, count(DISTINCT product) AS products,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT DISTINCT * FROM priced WHERE scraped_at IS NOT NULL) LEFT JOIN product_features ON id = md5(product)
GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH {_PRICED_OFFERS}
SELECT product, store, scraped_at, price, median_price
FROM priced JOIN (SELECT product, median(price) AS median_price FROM priced GROUP BY product HAVING count(*) >= 5)
USING (product)
WHERE price > 4 * median_price OR price < median_price / 4
"""

PRICE_INTERVALS = f"""
WITH {_PRICED_OFFERS},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY store, product ORDER BY scraped_at)
              - row_number() OVER (PARTITION BY store, product, price ORDER BY scraped_at) AS run
    FROM sightings)
SELECT store, product, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY store, product ORDER BY min(scraped_at)) AS valid_to,
       price, count(*) AS sightings
FROM runs GROUP BY store, product, price, run
"""

_CLOSING_PRICES = f"""
{_PRICED_OFFERS},
closing AS (
    SELECT date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS week_start, store, product,
           arg_max(price, scraped_at) AS price
    FROM sightings GROUP BY ALL)
"""

STORE_PRICE_LEVELS = f"""
WITH {_CLOSING_PRICES},
compared AS (
    SELECT *, avg(ln(price)) OVER other_stores AS others
    FROM closing
    WINDOW other_stores AS (
        PARTITION BY week_start, product ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT week_start, store, count(*) AS products, 100 * exp(avg(ln(price) - others)) AS price_index
FROM compared WHERE others IS NOT NULL GROUP BY ALL
"""

CATEGORY_PRICE_TRENDS = f"""
WITH {_CLOSING_PRICES},
changes AS (
    SELECT categoria, this.week_start, count(*) AS prices, geomean(this.price / previous.price) AS weekly_change
    FROM closing this
    JOIN closing previous
      ON previous.store = this.store AND previous.product = this.product AND previous.week_start = this.week_start - 7
    LEFT JOIN product_features ON id = md5(this.product)
    WHERE this.price / previous.price BETWEEN 0.25 AND 4
    GROUP BY ALL)
SELECT *, 100 * product(weekly_change) OVER (PARTITION BY categoria ORDER BY week_start) AS price_index FROM changes
"""
