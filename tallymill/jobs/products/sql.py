"""DuckDB reference queries that compute exact results for the product jobs."""

from tallymill.functions.sql import (
    parse_int32,
    split_nonempty_fields,
    trimmed,
    split_trimmed_fields,
)


def _build_relation_ctes(split_expr: str) -> str:
    """Build a WITH clause defining the ``products`` and ``labels`` CTEs of valid records."""
    return f"""
    WITH split AS (
        SELECT *, contains(file_name, 'relation_a') AS is_product, {split_expr} AS f FROM relation_lines
    ), products AS (
        SELECT line_id, arrived_at, {parse_int32(trimmed("f[1]"))} AS product_id,
               {parse_int32(trimmed("f[2]"))} AS price, f[3] AS code
        FROM split WHERE is_product AND len(f) >= 3 AND product_id IS NOT NULL AND price IS NOT NULL
    ), labels AS (
        SELECT line_id, arrived_at, f[1] AS code, f[2] AS description
        FROM split WHERE NOT is_product AND len(f) >= 2
    )"""


WITH_RELATIONS = _build_relation_ctes(split_trimmed_fields("line", "|"))

CODE_JOINS = f"""{_build_relation_ctes(split_nonempty_fields("line", "|"))}
    SELECT 'inner' AS join_kind, code, product_id, price, description
    FROM products JOIN labels USING (code)
    UNION ALL SELECT 'left', code, product_id, price, description
    FROM products LEFT JOIN labels USING (code)
    UNION ALL SELECT 'right', code, product_id, price, description
    FROM products RIGHT JOIN labels USING (code)
    UNION ALL SELECT 'full', code, product_id, price, description
    FROM products FULL JOIN labels USING (code)
"""

PRODUCT_LOOKUP = f"""{WITH_RELATIONS}, described AS (
        SELECT product_id, price, coalesce(max(description), '') AS description
        FROM products p LEFT JOIN labels USING (code) GROUP BY p.line_id, product_id, price
    )
    SELECT *, concat(product_id, chr(9), price, ' ', description) AS out_line FROM described
"""

SORTED_JOIN = f"""{WITH_RELATIONS}
    SELECT code, product_id, price, description,
           concat(product_id, chr(9), price, ' ', description) AS out_line
    FROM products JOIN labels USING (code)
"""

CODE_SEQUENCES = f"""{WITH_RELATIONS}
    SELECT code,
           row_number() OVER (
               PARTITION BY code ORDER BY source_tag DESC, description, product_id, price) AS seq,
           source_tag, product_id, price, description
    FROM (SELECT *, 'A' AS source_tag FROM products
          UNION ALL BY NAME SELECT *, 'B' AS source_tag FROM labels)
"""

JOIN_KEY_AUDIT = f"""{WITH_RELATIONS}
    SELECT code, coalesce(p.n, 0) AS product_lines, coalesce(l.n, 0) AS label_lines,
           coalesce(texts, 0) AS descriptions, product_lines * label_lines AS joined_rows,
           CASE WHEN l.n IS NULL THEN 'no_label' WHEN p.n IS NULL THEN 'no_product'
                WHEN texts > 1 THEN 'conflicting' ELSE 'matched' END AS status
    FROM (SELECT code, count(*) AS n FROM products GROUP BY code) p
    FULL JOIN (SELECT code, count(*) AS n, count(DISTINCT description) AS texts
               FROM labels GROUP BY code) l USING (code)
"""

CODE_PRICE_SUMMARY = f"""{WITH_RELATIONS}
    SELECT code, description, count(price) AS product_count, min(price) AS min_price,
           max(price) AS max_price, avg(price) AS mean_price
    FROM (FROM products QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id))
    FULL JOIN (FROM labels QUALIFY line_id = max(line_id) OVER (PARTITION BY code)) USING (code)
    GROUP BY ALL
"""

PRICE_HISTORY = f"""{WITH_RELATIONS}, changes AS (
        FROM products WINDOW w AS (PARTITION BY product_id ORDER BY line_id)
        QUALIFY price IS DISTINCT FROM lag(price) OVER w OR code IS DISTINCT FROM lag(code) OVER w
    )
    SELECT product_id, (row_number() OVER w)::INT AS version_no, price, code,
           arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY line_id)
"""
