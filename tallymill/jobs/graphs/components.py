"""Connected components by randomized contraction.

Each round merges every node into a low-hash node at most two hops away, producing a smaller graph.
This takes a logarithmic number of rounds regardless of graph diameter, each on less data, whereas
label propagation would need one iteration per hop of the diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from tallymill.operators.joins import lookup_join
from tallymill.operators.overlaps import symmetrise_pairs
from tallymill.plans.workspace import materialize, materialize_with_count


def _find_representatives(edges: DataFrame, level: int) -> DataFrame:
    """Map each ``node`` that has an edge to the representative (``leader``) it merges into.

    A node selects its minimum-hash neighbour, then follows that neighbour's selection if its hash
    is even smaller. The second hop joins only nodes, not edges, and merges a hub's leaves at once.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(level))

    edges_by_node = symmetrise_pairs(edges, "source", "target").groupBy(
        col("source").alias("node")
    )
    first_hop = materialize(
        edges_by_node.agg(min_by("target", hash_node("target")).alias("pick"))
    )
    representative = when(hash_node("pick") < hash_node("node"), col("pick")).otherwise(
        col("node")
    )
    second_hop = first_hop.select(
        col("node").alias("pick"), representative.alias("leader")
    )
    return lookup_join(first_hop, second_hop, "pick").select("node", "leader")


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup_join(df, representatives.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    ordered = edges.selectExpr(
        "least(source, target) source", "greatest(source, target) target"
    )
    return ordered.where("source <> target").distinct()


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with its ``component`` (the smallest node id in it) and ``component_size``."""
    levels = []
    edges, edge_count = materialize_with_count(input_edges.select("source", "target"))
    while edge_count or not levels:
        representatives = materialize(_find_representatives(edges, len(levels)))
        levels.append(representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", representatives), "target", representatives
        )
        edges, edge_count = materialize_with_count(_canonicalize_edges(contracted))

    # Resolve labels backwards from the last (smallest) level so each level is processed only once.
    labels = levels.pop()
    for representatives in reversed(levels):
        labels = materialize(_relabel_nodes(representatives, "leader", labels))

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, "leader").drop("leader")
