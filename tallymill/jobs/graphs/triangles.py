"""Triangle counts and local clustering coefficients, without enumerating a hub's neighbour pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    try_divide,
)

from tallymill.jobs.graphs.records import to_undirected_edges, compute_degrees
from tallymill.operators.joins import lookup_join
from tallymill.plans.workspace import materialize


def _orient_edges_by_degree(edges: DataFrame, node_degrees: DataFrame) -> DataFrame:
    """Return each undirected edge once, directed towards its higher-degree endpoint.

    This bounds every node's out-degree by the square root of twice the number of edges.
    """
    for endpoint in ("node", "neighbour"):
        endpoint_degrees = node_degrees.toDF(endpoint, f"{endpoint}_degree")
        edges = lookup_join(edges, endpoint_degrees, endpoint)
    is_ascending = array("node_degree", "node") < array("neighbour_degree", "neighbour")
    return edges.where(is_ascending).select("node", "neighbour")


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree``, number of ``triangles`` and local ``clustering`` coefficient.

    Each triangle is found once, at the edge between its two lowest-degree nodes, by intersecting
    their adjacency lists. Orienting the edges by degree keeps those lists short.
    """
    undirected_edges = materialize(to_undirected_edges(edges))
    node_degrees = materialize(compute_degrees(undirected_edges))
    oriented_edges = materialize(
        _orient_edges_by_degree(undirected_edges, node_degrees)
    )
    adjacency_lists = oriented_edges.groupBy("node").agg(
        collect_list("neighbour").alias("above")
    )
    edges_with_adjacency = lookup_join(
        adjacency_lists.withColumn("neighbour", explode("above")),
        adjacency_lists.toDF("neighbour", "above_neighbour"),
        "neighbour",
    )
    triangles = edges_with_adjacency.select(
        "node",
        "neighbour",
        explode(array_intersect("above", "above_neighbour")).alias("apex"),
    )
    triangle_nodes = triangles.select(
        explode(array("node", "neighbour", "apex")).alias("node")
    )
    triangle_counts = triangle_nodes.groupBy("node").agg(count("*").alias("triangles"))
    possible_triangles = col("degree") / 2 * (col("degree") - 1)
    return (
        node_degrees.join(triangle_counts, "node", "left")
        .withColumn("clustering", try_divide("triangles", possible_triangles))
        .fillna({"triangles": 0, "clustering": 0.0})
    )
