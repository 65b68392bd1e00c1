"""What the bronze queries return, stated in DuckDB SQL over the snapshot tables. The tests compare the two.

DuckDB reads JSON a little more leniently than the jobs do; the fine points of strictness have tests of their own.
"""

from gondola.control.sql import LOGGED_LOADS

LANDED_OFFERS = r"""
landed AS (
    SELECT file_name,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN list_transform(json_extract(body, '$[*]'), lambda element: coalesce(element::VARCHAR, 'null'))
                ELSE list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: regexp_matches(line, '[^ \t]'))
           END AS texts
    FROM offer_files WHERE ends_with(file_name, '.json')),
landed_records AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN json_type(raw_text) END AS kind
    FROM (SELECT file_name, generate_subscripts(texts, 1) AS record_no, unnest(texts) AS raw_text FROM landed)),
landed_offers AS MATERIALIZED (SELECT file_name, record_no, raw_text AS offer FROM landed_records WHERE kind = 'OBJECT')
"""

_LANDED_FIELDS = rf"""
{LANDED_OFFERS},
landed_fields AS (
    SELECT file_name, record_no, key AS field_name, type AS kind, value,
           CASE WHEN key IN ('product', 'store', 'department') THEN type = 'VARCHAR'
                WHEN key = 'price' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                WHEN key = 'scraped_at' THEN type = 'VARCHAR'
                     AND regexp_full_match(value ->> '$', '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)')
                     AND try_cast(value ->> '$' AS TIMESTAMPTZ) IS NOT NULL
           END AS fits
    FROM landed_offers, json_each(offer))
"""

TYPED_OFFERS = f"""
WITH {_LANDED_FIELDS}
SELECT file_name AS datasource,
       max(value ->> '$') FILTER (fits AND field_name = 'product') AS product,
       (max(value ->> '$') FILTER (fits AND field_name = 'price'))::DOUBLE AS price,
       max(value ->> '$') FILTER (fits AND field_name = 'store') AS store,
       max(value ->> '$') FILTER (fits AND field_name = 'department') AS department,
       (max(value ->> '$') FILTER (fits AND field_name = 'scraped_at'))::TIMESTAMPTZ AS scraped_at,
       count(field_name) FILTER (fits IS NULL OR NOT fits AND kind != 'NULL') > 0 AS has_rescued
FROM landed_offers LEFT JOIN landed_fields USING (file_name, record_no)
GROUP BY file_name, record_no
"""

FILE_LEDGER = f"""
WITH {LANDED_OFFERS}
SELECT file_name, row_number() OVER landing AS load_no, count(offer) AS offers,
       (sum(count(offer)) OVER landing)::BIGINT AS offers_so_far
FROM offer_files LEFT JOIN landed_offers USING (file_name)
WHERE ends_with(file_name, '.json')
GROUP BY file_name, modified_at
WINDOW landing AS (ORDER BY modified_at, file_name)
"""

LOGGED_FILES = f"""
WITH {LANDED_OFFERS}
SELECT tablename, message FROM ({LOGGED_LOADS}) ANTI JOIN landed ON file_name = tablename
UNION ALL
SELECT file_name, 'loaded ' || count(offer) FROM landed LEFT JOIN landed_offers USING (file_name)
WHERE length(file_name) <= 25 GROUP BY file_name
"""

FIELD_PROFILE = f"""
WITH {_LANDED_FIELDS},
typed AS (
    SELECT field_name,
           CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long'
                     WHEN 'OBJECT' THEN 'struct' WHEN 'NULL' THEN NULL ELSE lower(kind) END AS kind
    FROM landed_fields)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('long', 'double')) THEN 'double' ELSE 'string' END AS data_type,
       count(*) AS offers, count(*) - count(kind) AS null_values
FROM typed GROUP BY field_name
"""

UNMATCHED_FIELDS = f"""
WITH {_LANDED_FIELDS}
SELECT file_name, record_no, field_name, CASE WHEN fits IS NULL THEN 'unknown_field' ELSE 'type_mismatch' END AS reason,
       coalesce(value::VARCHAR, 'null') AS value_json
FROM landed_fields WHERE fits IS NULL OR NOT fits AND kind != 'NULL'
"""

CORRUPT_RECORDS = f"""
WITH {LANDED_OFFERS}
SELECT file_name, record_no, CASE WHEN kind IS NULL THEN 'not_json' ELSE 'not_object' END AS reason, raw_text
FROM landed_records WHERE kind IS DISTINCT FROM 'OBJECT'
"""

LANDING_DELAYS = r"""
WITH named AS (
    SELECT file_name, modified_at, string_split(file_name[:-6], '-') AS pieces,
           (pieces[-2] || pieces[-1])[:14] AS digits
    FROM offer_files WHERE ends_with(file_name, '.json'))
SELECT file_name AS datasource,
       CASE WHEN regexp_full_match(digits, '\d{14}') THEN try_strptime(digits, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC'
       END AS processed_time,
       (floor(epoch(modified_at)) - epoch(processed_time))::BIGINT AS delay_seconds
FROM named
"""

REDELIVERIES = """
SELECT file_name, first_value(file_name) OVER deliveries AS original_file, row_number() OVER deliveries - 1 AS copy_no
FROM offer_files WHERE ends_with(file_name, '.json') AND body != ''
WINDOW deliveries AS (PARTITION BY body ORDER BY modified_at, file_name)
QUALIFY copy_no > 0
"""

QUALITY_BY_FILE = """
SELECT datasource, count(*) AS offers, count(*) - count(DISTINCT offer) AS repeated_rows,
       count(*) FILTER (coalesce(trim(product, ' '), '') = '') AS missing_products,
       count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_prices,
       count(_rescued_data) AS rescued_rows
FROM offers_bronze offer GROUP BY datasource
"""

_RESCUED = """
rescued AS MATERIALIZED (
    SELECT * FROM offers_bronze WHERE CASE WHEN json_valid(_rescued_data) THEN json_type(_rescued_data) = 'OBJECT' END)
"""

SCHEMA_DRIFT = f"""
WITH {_RESCUED}
SELECT field_name, count(*) AS offers, count(DISTINCT store) AS stores,
       min(scraped_at) AS first_seen_at, max(scraped_at) AS last_seen_at
FROM (SELECT unnest(list_distinct(json_keys(_rescued_data))) AS field_name, store, scraped_at FROM rescued)
GROUP BY field_name
"""

RESCUED_PRICES = rf"""
WITH {_RESCUED},
texts AS (
    SELECT product, store, scraped_at, _rescued_data ->> '$.price' AS price_text,
           regexp_replace(translate(price_text, ' ' || chr(160), ''), '^R\$', '') AS amount
    FROM rescued WHERE price IS NULL AND json_type(_rescued_data, '$.price') = 'VARCHAR')
SELECT product, store, scraped_at, price_text,
       CASE WHEN regexp_full_match(amount, '(\d+|\d{{1,3}}(\.\d{{3}})+)(,\d\d?)?')
            THEN replace(replace(amount, '.', ''), ',', '.')::DOUBLE END AS recovered_price
FROM texts
"""
