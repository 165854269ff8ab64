"""DuckDB reference queries giving exact results for the matrix jobs."""

from tallymill.functions.sql import parse_int32


def _build_matrix_ctes(cells_relation: str) -> str:
    """Build a WITH clause defining the aggregated matrices ``a`` and ``b`` and the vector ``x``."""
    return f"""
    WITH RECURSIVE summed AS (
        SELECT matrix_name, row_idx::BIGINT AS i, col_idx::BIGINT AS j, sum(cell_value) AS v
        FROM {cells_relation} WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    ),
    a AS (SELECT i, j, v FROM summed WHERE matrix_name = 'matrix_a'),
    b AS (SELECT i, j, v FROM summed WHERE matrix_name = 'matrix_b'),
    x AS (SELECT i, sum(v) AS v FROM summed WHERE matrix_name = 'vector_x' GROUP BY i)"""


WITH_STORED_MATRICES = _build_matrix_ctes("matrix_cells")

_DELIVERED_CELLS = f"""(
    SELECT f[1] AS matrix_name, {parse_int32("f[2]")} AS row_idx, {parse_int32("f[3]")} AS col_idx,
           {parse_int32("f[4]")} AS cell_value
    FROM (SELECT string_split(line, ',') AS f FROM matrix_lines)
)"""

_PRODUCT = """
    SELECT a.i AS row_idx, b.j AS col_idx, sum(a.v * b.v)::BIGINT AS cell_value
    FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
"""

DELIVERED_PRODUCT = _build_matrix_ctes(_DELIVERED_CELLS) + _PRODUCT

TRANSPOSE = f"{WITH_STORED_MATRICES} SELECT j AS row_idx, i AS col_idx, v::BIGINT AS cell_value FROM a"

ELEMENTWISE = f"""{WITH_STORED_MATRICES}
    SELECT i AS row_idx, j AS col_idx, (p + q)::BIGINT AS sum_value,
           (p - q)::BIGINT AS difference_value, (p * q)::BIGINT AS product_value
    FROM (SELECT i, j, coalesce(a.v, 0) AS p, coalesce(b.v, 0) AS q FROM a FULL JOIN b USING (i, j))
"""

CHAIN_VECTOR = f"""{WITH_STORED_MATRICES}
    SELECT a.i AS row_idx, coalesce(sum(a.v * b.v * x.v), 0)::BIGINT AS y
    FROM a LEFT JOIN b ON a.j = b.i LEFT JOIN x ON b.j = x.i GROUP BY a.i
"""

TOP_PRODUCT_ENTRIES_PER_ROW = f"""{WITH_STORED_MATRICES}
    SELECT row_idx,
           (row_number() OVER (PARTITION BY row_idx ORDER BY cell_value DESC, col_idx))::INT
               AS place,
           col_idx, cell_value
    FROM ({_PRODUCT}) WHERE cell_value <> 0 QUALIFY place <= 3
"""

EXACT_PRODUCT_SIZE = f"""{WITH_STORED_MATRICES}
    SELECT a.i AS row_idx, count(*) AS term_count, count(DISTINCT b.j) AS cell_count
    FROM a JOIN b ON a.j = b.i GROUP BY a.i
"""

GRAM_MATRIX = """
    WITH elements AS (
        SELECT vec_id, (position - 1)::INT AS position, if(isfinite(v), v::DOUBLE, 0) AS v
        FROM (SELECT vec_id, generate_subscripts(embedding, 1) AS position, unnest(embedding) AS v
              FROM embeddings)
    )
    SELECT p.position AS row_idx, q.position AS col_idx, sum(p.v * q.v) AS cell_value
    FROM elements p JOIN elements q USING (vec_id) GROUP BY ALL
"""

_DENSE_CELLS = """
    SELECT i, j, sum(v) AS v
    FROM (SELECT row_idx AS i, first_col + generate_subscripts(cell_values, 1) - 1 AS j,
                 unnest(cell_values) AS v FROM {})
    WHERE COLUMNS(*) IS NOT NULL GROUP BY i, j
"""

DENSE_PRODUCT = f"""
    WITH a AS ({_DENSE_CELLS.format("dense_a")}), b AS ({_DENSE_CELLS.format("dense_b")}),
    sums AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j)
    SELECT i AS row_idx, j AS col_idx, coalesce(v, 0)::BIGINT AS cell_value
    FROM (SELECT DISTINCT i FROM a) CROSS JOIN (SELECT DISTINCT j FROM b)
    LEFT JOIN sums USING (i, j)
"""
