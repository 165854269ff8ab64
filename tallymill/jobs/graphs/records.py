"""Derive graph edges, nodes and degrees from an adjacency matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from tallymill.operators.overlaps import symmetrise_pairs


def matrix_to_edges(matrix: DataFrame) -> DataFrame:
    """Convert non-zero cells to ``source`` -> ``target`` edges weighted by absolute value."""
    return matrix.where("cell_value <> 0").selectExpr(
        "row_idx AS source", "col_idx AS target", "abs(cell_value) AS weight"
    )


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each adjacent (``node``, ``neighbour``) pair once in each direction.

    A self-loop is kept as a single row, so that nodes with no other edges are not dropped.
    """
    endpoints = edges.selectExpr("source AS node", "target AS neighbour")
    return symmetrise_pairs(endpoints, "node", "neighbour").distinct()


def compute_degrees(undirected_edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree``, excluding self-loops."""
    return undirected_edges.groupBy("node").agg(
        expr("count_if(node <> neighbour)").alias("degree")
    )
