"""Low-rank approximation of a sparse matrix using truncated SVD."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tallymill.operators.joins import tagged_union
from tallymill.operators.svd import truncated_svd
from tallymill.sinks.tables import write_table
from tallymill.sources.tables import literal_table


def write_singular_vectors(
    matrix: DataFrame, output_path: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` largest singular values and write their unit singular vectors as cells.

    In ``left_vectors`` and ``right_vectors``, the column index matches the singular value's rank
    (``place``). Their row indices are the input matrix's row and column indices, respectively.
    """
    svd = truncated_svd(matrix, k)
    vectors = tagged_union(
        "matrix_name", {"left_vectors": svd.left, "right_vectors": svd.right}
    )
    elements = vectors.select("*", posexplode("vector").alias("position", "cell_value"))
    write_table(
        elements.selectExpr(
            "matrix_name", "index row_idx", "position + 1L col_idx", "cell_value"
        ),
        output_path,
    )
    ranked_values = list(enumerate(svd.values, 1))
    return literal_table(
        matrix.sparkSession, ranked_values, "place int, singular_value double"
    )
