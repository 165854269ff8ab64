"""Entry points that run the graph jobs on the left matrix stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.graphs import components, pagerank, paths, smoothing, triangles
from tallymill.jobs.graphs.records import matrix_to_edges
from tallymill.jobs.matrices.records import LEFT_MATRIX, extract_matrix, extract_vector
from tallymill.sources.tables import read_table


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_to_edges(
        extract_matrix(read_table(spark, data_dir, "matrix_cells"), LEFT_MATRIX)
    )


def matrix_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank using 20 iterations."""
    return pagerank.pagerank(_read_edges(spark, data_dir))


def matrix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected component that each node belongs to."""
    return components.find_connected_components(_read_edges(spark, data_dir))


def matrix_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's shortest path to the node with the highest in-degree."""
    return paths.find_shortest_paths_to_hub(_read_edges(spark, data_dir))


def matrix_linear_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the stored vector using the graph Laplacian."""
    vector = extract_vector(read_table(spark, data_dir, "matrix_cells"))
    return smoothing.smooth_over_graph(_read_edges(spark, data_dir), vector)


def matrix_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's degree, triangle count and clustering coefficient."""
    return triangles.count_triangles(_read_edges(spark, data_dir))
