"""What the classification queries return, stated in DuckDB SQL over the snapshot tables. The tests compare the two."""

from gondola.classification.batches import INSTRUCTION
from gondola.sources.schemas import ANSWER_FIELDS, ATTRIBUTES


def normalized_sql(column: str) -> str:
    """The folded text of a column, null if that is empty."""
    return f"nullif(trim(regexp_replace(strip_accents(lower({column})), '[^a-z0-9]+', ' ', 'g')), '')"


PENDING = """
pending AS (SELECT product FROM products_silver WHERE product IS NOT NULL EXCEPT SELECT item FROM products_classified)
"""

_BATCHES = f"""
{PENDING},
assigned AS (
    SELECT product, row_number() OVER (ORDER BY product) AS row_no, (row_no - 1) // 10 AS batch_no FROM pending),
batches AS (
    SELECT batch_no, min(row_no) AS first_no, max(row_no) AS last_no,
           '[' || string_agg(product, ', ' ORDER BY row_no) || ']' AS payload,
           to_json(list(product ORDER BY row_no))::VARCHAR AS payload_json
    FROM assigned GROUP BY batch_no)
"""

_STRING_FIELDS = ", ".join(
    f"CASE WHEN json_type(record, '$.{name}') = 'VARCHAR' THEN record ->> '$.{name}' END AS {name}"
    for name in ANSWER_FIELDS
)
_SCALAR_FIELDS = ", ".join(
    f"CASE WHEN json_type(record, '$.{name}') NOT IN ('ARRAY', 'OBJECT') THEN record ->> '$.{name}' END AS {name}"
    for name in ANSWER_FIELDS
)

ANSWER_RECORDS = f"""
calls AS (
    SELECT call_id, products, response,
           CASE CASE WHEN json_valid(response) THEN json_type(response) END
                WHEN 'ARRAY' THEN json_extract(response, '$[*]') WHEN 'OBJECT' THEN [response::JSON] END AS records
    FROM (SELECT DISTINCT * FROM model_calls)),
records AS (
    SELECT *, {_STRING_FIELDS},
           list_filter({list(ANSWER_FIELDS)}, lambda name: NOT json_exists(record, '$.' || name))[1] AS missing,
           list_filter({list(ANSWER_FIELDS)},
                       lambda name: json_type(record, '$.' || name) != 'VARCHAR')[1] AS no_string,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN missing IS NOT NULL THEN 'missing_field'
                WHEN no_string IS NOT NULL THEN 'not_string'
                WHEN categoria NOT IN ('Alimento', 'Bebida', 'Não Alimento') THEN 'bad_categoria'
                WHEN comestivel NOT IN ('SIM', 'NÃO') THEN 'bad_comestivel'
                ELSE 'ok' END AS verdict
    FROM (SELECT call_id, products, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
          FROM calls))
"""

_RESULTS = f"""
{ANSWER_RECORDS},
accepted AS (
    SELECT call_id, {", ".join(ANSWER_FIELDS)} FROM records WHERE verdict = 'ok' AND list_contains(products, item)
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY call_id DESC, record_no) = 1),
echoes AS (SELECT call_id, item AS product, bool_or(verdict = 'ok') AS is_valid FROM records GROUP BY ALL),
results AS (
    SELECT call_id, product,
           CASE WHEN response IS NULL THEN 'no_response' WHEN records IS NULL THEN 'unreadable'
                WHEN is_valid IS NULL THEN 'not_echoed' WHEN NOT is_valid THEN 'invalid' END AS reason
    FROM (SELECT *, unnest(list_distinct(products)) AS product FROM calls) LEFT JOIN echoes USING (call_id, product))
"""

PENDING_PRODUCTS = f"WITH {PENDING} SELECT product FROM pending"

PRODUCT_STATUS = """
SELECT product, count(item) > 0 AS is_classified, count(item) AS answers,
       CASE WHEN count(DISTINCT categoria) = 1 THEN min(categoria) END AS categoria
FROM (SELECT DISTINCT product FROM products_silver WHERE product IS NOT NULL)
LEFT JOIN products_classified ON item = product
GROUP BY product
"""

WORKLOAD = f"""
WITH {PENDING}
SELECT (SELECT count(DISTINCT product) FROM products_silver) AS products, n AS pending, (n + 9) // 10 AS batches,
       CASE WHEN n > 0 THEN n - 10 * (batches - 1) ELSE 0 END AS last_batch_size, 1100 * batches AS max_output_tokens
FROM (SELECT count(*) AS n FROM pending)
"""

BATCH_ASSIGNMENT = f"WITH {_BATCHES} SELECT product, row_no, batch_no FROM assigned"

BATCH_PAYLOADS = f"WITH {_BATCHES} SELECT * FROM batches"

PROMPTS = f"""
WITH {_BATCHES}
SELECT batch_no, 'User Question: "' || payload || '"' AS question,
       $${INSTRUCTION}$$ || chr(10) || question || chr(10) AS prompt
FROM batches
"""

SPLIT_BATCHES = f"""
WITH RECURSIVE {_BATCHES},
pieces(batch_no, products) AS (
    SELECT batch_no, list(product ORDER BY row_no) FROM assigned GROUP BY batch_no
    UNION ALL
    SELECT batch_no, unnest([products[:(len(products) + 1) // 2], products[(len(products) + 1) // 2 + 1:]])
    FROM pieces WHERE len(products) > 1 AND 60 * len(products) + length(array_to_string(products, '')) > 1100),
fitting AS (
    SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY products[1])::INT AS piece_no
    FROM (SELECT *, 60 * len(products) + length(array_to_string(products, '')) AS piece_tokens FROM pieces)
    WHERE len(products) = 1 OR piece_tokens <= 1100)
SELECT unnest(products) AS product, batch_no, piece_no, piece_tokens FROM fitting
"""

PARSED_RECORDS = f"""
WITH {ANSWER_RECORDS}
SELECT call_id, coalesce(record_no, 0) AS record_no, {_SCALAR_FIELDS} FROM calls LEFT JOIN records USING (call_id)
"""

RECORD_VALIDATION_RESULTS = f"""
WITH {ANSWER_RECORDS}
SELECT call_id, record_no, verdict,
       CASE verdict WHEN 'missing_field' THEN missing WHEN 'not_string' THEN no_string
                    WHEN 'bad_categoria' THEN 'categoria' WHEN 'bad_comestivel' THEN 'comestivel' END AS field_name
FROM records
"""

REJECTED_PRODUCTS = f"WITH {_RESULTS} SELECT call_id, product, reason FROM results WHERE reason IS NOT NULL"

APPENDED_ANSWERS = f"""
WITH {_RESULTS}
SELECT * EXCLUDE (call_id), md5(item) AS id FROM accepted ANTI JOIN products_classified USING (item)
"""

REUSED_ANSWERS = f"""
WITH {PENDING}, {_RESULTS}
SELECT product AS item, md5(product) AS id, call_id, categoria AS stored_categoria
FROM pending LEFT JOIN accepted ON accepted.item = product
"""

RETRY_OUTCOMES = f"""
WITH {PENDING}, {_RESULTS},
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY call_id) AS turn FROM results QUALIFY turn <= 3),
tallies AS (
    SELECT product, count(turn) AS turns, min(turn) FILTER (reason IS NULL) AS good_turn,
           min(call_id) FILTER (reason IS NULL) AS call_id
    FROM pending LEFT JOIN attempts USING (product) GROUP BY product)
SELECT product,
       CASE WHEN good_turn IS NOT NULL THEN 'classified' WHEN turns = 3 THEN 'gave_up' ELSE 'waiting' END AS outcome,
       coalesce(good_turn, turns)::INT AS attempts, call_id
FROM tallies
"""

ANSWERS_BY_NORMALIZED_TEXT = f"""
WITH {PENDING},
votes AS (
    SELECT {normalized_sql("item")} AS spelling, {", ".join(ATTRIBUTES)}, count(*) AS answers
    FROM products_classified
    WHERE categoria IN ('Alimento', 'Bebida', 'Não Alimento') AND comestivel IN ('SIM', 'NÃO')
      AND {" AND ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES)}
    GROUP BY ALL)
SELECT product AS item, {", ".join(ATTRIBUTES)}, md5(product) AS id
FROM pending JOIN votes ON spelling = {normalized_sql("product")}
QUALIFY row_number() OVER (PARTITION BY product ORDER BY answers DESC, {", ".join(ATTRIBUTES)}) = 1
"""
