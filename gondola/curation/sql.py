"""What the curation queries return, stated in DuckDB SQL over the snapshot tables. The tests compare the two."""

from gondola.classification.sql import PENDING, normalized_sql
from gondola.sources.schemas import ATTRIBUTES

_MAJORITIES = ", ".join(
    f"(SELECT {name} FROM products_classified votes WHERE votes.item = answer.item AND {name} IS NOT NULL"
    f" GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS {name}"
    for name in ATTRIBUTES
)

MAJORITY_LABELS = f"""
SELECT item, {_MAJORITIES}, answers, is_disputed
FROM (SELECT item, count(*) AS answers,
             greatest({", ".join(f"count(DISTINCT {name})" for name in ATTRIBUTES)}) > 1 AS is_disputed
      FROM products_classified GROUP BY item) answer
"""

REPAIRED_LABELS = f"""
WITH repaired AS (
    SELECT item, categoria, comestivel,
           CASE regexp_replace({normalized_sql("categoria")}, 's$', '')
                WHEN 'alimento' THEN 'Alimento' WHEN 'bebida' THEN 'Bebida' WHEN 'nao alimento' THEN 'Não Alimento'
           END AS category,
           CASE WHEN {normalized_sql("comestivel")} IN ('sim', 'true') THEN 'SIM'
                WHEN {normalized_sql("comestivel")} IN ('nao', 'false') THEN 'NÃO' END AS edibility
    FROM products_classified)
SELECT item, category AS categoria, edibility AS comestivel,
       category IS DISTINCT FROM repaired.categoria OR edibility IS DISTINCT FROM repaired.comestivel AS is_changed,
       coalesce(category || '/' || edibility IN ('Alimento/NÃO', 'Não Alimento/SIM'), false) AS is_contradictory
FROM repaired
"""

ALTERED_ITEMS = f"""
WITH {PENDING},
orphans AS (
    SELECT item, count(*) AS answers FROM products_classified ANTI JOIN products_silver ON item = product GROUP BY item)
SELECT item, answers, count(product) AS candidates, min(product) AS product
FROM orphans LEFT JOIN pending ON {normalized_sql("item")} = {normalized_sql("product")}
GROUP BY item, answers
"""

VARIANT_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT item, {normalized_sql("item")} AS trait FROM products_classified
    UNION
    SELECT item, {normalized_sql("nome")} || '|' || {normalized_sql("marca")} || '|' || {normalized_sql("tamanho")} FROM products_classified),
links AS (SELECT DISTINCT a.item, b.item AS other FROM traits a JOIN traits b USING (trait)),
reached(item, other) AS (
    SELECT item, item FROM traits
    UNION
    SELECT reached.item, links.other FROM reached JOIN links ON links.item = reached.other)
SELECT item, min(other) AS canonical_item, count(DISTINCT other) AS group_size FROM reached GROUP BY item
"""

KNOWN_TERM_MATCHES = f"""
WITH {PENDING},
texts AS (SELECT product, ' ' || {normalized_sql("product")} || ' ' AS padded FROM pending),
brands AS (SELECT DISTINCT ' ' || {normalized_sql("marca")} || ' ' AS term FROM products_classified),
bases AS (SELECT DISTINCT ' ' || {normalized_sql("produto_base")} || ' ' AS term FROM products_classified)
SELECT product,
       (SELECT trim(term) FROM brands WHERE contains(padded, term)
        ORDER BY length(term) DESC, strpos(padded, term) LIMIT 1) AS marca,
       (SELECT trim(term) FROM bases WHERE contains(padded, term)
        ORDER BY strpos(padded, term), length(term) LIMIT 1) AS produto_base
FROM texts
"""
