"""Exact multiplication of two dense integer matrices stored as row segments (pieces).

A piece has ``row_idx``, ``first_col`` and the array ``cell_values``. Joining cells on the inner
index would produce one row per term. Instead, whole pieces are shuffled to tiles, each task
multiplies its tiles with BLAS, and only one partial product per task and output block is shuffled
again.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tallymill.functions.numbers import to_bigint_exact, wide_sum
from tallymill.operators import dense_tiles
from tallymill.operators.skew import split_hot_groups
from tallymill.plans.sizing import estimate_partition_count
from tallymill.plans.workspace import materialize_with_count

# Tiles of this many rows, columns and inner indices take a few megabytes each.
TILE_SIDE = 512

_TILE_COLUMNS = ("row_block", "col_block", "inner_block")


def _filter_valid_pieces(pieces: DataFrame) -> DataFrame:
    index_cols = (col(name).cast("bigint") for name in ("row_idx", "first_col"))
    projected = pieces.select(*index_cols, "cell_values")
    return projected.dropna().where("array_max(cell_values) IS NOT NULL")


def _explode_cells(pieces: DataFrame) -> DataFrame:
    """Explode each piece's array into one row per non-null ``cell_value``."""
    exploded = pieces.select("*", posexplode("cell_values").alias("step", "cell_value"))
    cells = exploded.withColumn("first_col", col("first_col") + col("step"))
    return cells.where("cell_value IS NOT NULL").drop("step", "cell_values")


def _stripe_index_sql(index_expr: str, side: int) -> str:
    return f"(({index_expr}) - pmod({index_expr}, {side})) div {side}"


def _split_into_stripes(pieces: DataFrame, side: int) -> DataFrame:
    """Split pieces at stripe boundaries, where each ``stripe`` spans ``side`` columns."""
    first_stripe = _stripe_index_sql("first_col", side)
    last_stripe = _stripe_index_sql("first_col + size(cell_values) - 1", side)
    return (
        pieces.withColumn(
            "stripe", expr(f"explode(sequence({first_stripe}, {last_stripe}))")
        )
        .withColumn("start", expr(f"greatest(first_col, stripe * {side})"))
        .selectExpr(
            "row_idx",
            "start AS first_col",
            f"slice(cell_values, int(start - first_col + 1), int({side} - pmod(start, {side}))) "
            "AS cell_values",
            "stripe",
        )
    )


def _replicate_to_tiles(left: DataFrame, right: DataFrame, side: int) -> DataFrame:
    """Replicate the pieces of both matrices to every tile they contribute to."""
    row_indices, row_count = materialize_with_count(left.select("row_idx").distinct())
    col_indices, col_count = materialize_with_count(
        _explode_cells(right).select("first_col").distinct()
    )
    # Add a zero for every row and column at one inner index so that every output cell is emitted.
    left = left.union(row_indices.selectExpr("row_idx", "0L", "array(0)"))
    right = right.union(col_indices.selectExpr("0L", "first_col", "array(0)"))
    num_row_blocks, num_col_blocks = (
        max(1, math.ceil(n / side)) for n in (row_count, col_count)
    )

    def hash_to_block(index_col: str, num_blocks: int) -> Column:
        return pmod(xxhash64(index_col), num_blocks)

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    inner_block = expr(_stripe_index_sql("row_idx", side))
    left_tile_cols = (
        hash_to_block("row_idx", num_row_blocks),
        explode_blocks(num_col_blocks),
        "stripe",
        lit(True),
    )
    right_tile_cols = (
        explode_blocks(num_row_blocks),
        hash_to_block("stripe", num_col_blocks),
        inner_block,
        lit(False),
    )
    tiled = _split_into_stripes(left, side).select(*left_tile_cols, *left.columns)
    tiled = tiled.union(
        _split_into_stripes(right, side).select(*right_tile_cols, *right.columns)
    )
    return tiled.toDF(*_TILE_COLUMNS, "is_left", *left.columns)


def multiply_pieces(
    left: DataFrame, right: DataFrame, side: int = TILE_SIDE
) -> DataFrame:
    """Multiply two matrices, returning a ``cell_value`` per non-empty left row and right column.

    Overlapping or duplicate pieces are summed. Null elements and pieces with a null field are
    ignored. Zeros are kept, and a value that overflows 64 bits fails the job.
    """
    if not 1 <= side <= dense_tiles.MAX_EXACT_SUM_TERMS:
        raise ValueError(
            f"a tile's side runs from 1 to {dense_tiles.MAX_EXACT_SUM_TERMS}"
        )
    pieces, hot_pieces = split_hot_groups(
        _replicate_to_tiles(
            _filter_valid_pieces(left), _filter_valid_pieces(right), side
        ),
        _TILE_COLUMNS,
    )
    if hot_pieces is not None:
        # Pre-aggregate hot tiles by position so that a tile's piece count is bounded by its area.
        by_position = _explode_cells(hot_pieces).groupBy(
            *_TILE_COLUMNS, "is_left", "row_idx", "first_col"
        )
        pieces = pieces.union(by_position.agg(array(F.sum("cell_value"))))
    partial_products = (
        pieces.repartition(estimate_partition_count(left, right), *_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS)
        .mapInArrow(dense_tiles.multiply_tiles, dense_tiles.PRODUCT_SCHEMA)
    )
    total = to_bigint_exact(wide_sum(col("cell_value")))
    return partial_products.groupBy("row_idx", "col_idx").agg(total.alias("cell_value"))
