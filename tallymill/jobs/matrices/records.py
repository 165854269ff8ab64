"""Parse ``name,row,column,value`` lines and extract matrices from cells with the same columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.numbers import int32
from tallymill.functions.text import split_fields
from tallymill.operators.sparse import sum_cells
from tallymill.sources.lines import ParsedLines, any_null, field, parse_lines

# Values of matrix_name in the input data.
LEFT_MATRIX = "matrix_a"
RIGHT_MATRIX = "matrix_b"
VECTOR = "vector_x"

_NUMERIC_COLUMNS = ("row_idx", "col_idx", "cell_value")


def parse_cells(lines: DataFrame) -> ParsedLines:
    """Parse matrix lines, preserving empty fields and rejecting whitespace-padded numbers."""
    numeric_fields = {
        name: int32(field(index), padded=False)
        for index, name in enumerate(_NUMERIC_COLUMNS, 1)
    }
    return parse_lines(
        lines,
        split_fields("line", ","),
        columns={"matrix_name": field(0), **numeric_fields, "_last_field": field(3)},
        faults={
            "too_few_fields": any_null("_last_field"),
            "bad_number": any_null(*_NUMERIC_COLUMNS),
        },
    )


def _filter_complete_cells(cells: DataFrame, name: str) -> DataFrame:
    return cells.where(col("matrix_name") == name).dropna(subset=list(_NUMERIC_COLUMNS))


def extract_matrix(cells: DataFrame, name: str) -> DataFrame:
    """Extract a matrix by exact name, dropping cells with nulls and summing duplicate positions."""
    return sum_cells(_filter_complete_cells(cells, name))


def extract_vector(cells: DataFrame, name: str = VECTOR) -> DataFrame:
    """Sum ``cell_value`` by ``row_idx`` over the cells with this exact name and no null fields."""
    grouped = _filter_complete_cells(cells, name).groupBy("row_idx")
    return grouped.agg(F.sum("cell_value").alias("cell_value"))
