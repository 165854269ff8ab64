"""PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.jobs.graphs.records import get_nodes
from tallymill.operators.joins import lookup_join, repeated_join
from tallymill.plans.sizing import fixed_partitioning
from tallymill.plans.workspace import checkpoint_with_metrics, materialize_with_count


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's ``score`` after a fixed number of iterations from uniform initial scores.

    Each node distributes its score across its outgoing edges by weight. Dangling nodes distribute
    theirs uniformly to all nodes, so the scores always sum to 1. Edges are partitioned once. Each
    iteration shuffles only pre-aggregated scores and measures the dangling mass in the same pass.
    """
    edges, edge_count = materialize_with_count(edges)
    nodes, node_count = materialize_with_count(get_nodes(edges))
    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    if not node_count:
        return scores

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    normalized_edges = lookup_join(edges, out_weights, "source").selectExpr(
        "source AS node", "target", "weight / outgoing AS share"
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the score vector.
    transitions = normalized_edges.union(
        nodes.selectExpr("node", "node AS target", "0D AS share")
    )
    inflow = F.sum(col("share") * col("score")).alias("inflow")

    with (
        fixed_partitioning(edges.sparkSession, edge_count + node_count),
        repeated_join(transitions, "node", "target") as by_source,
    ):
        for _ in range(iterations):
            contributions, metrics = checkpoint_with_metrics(
                by_source.join(scores).groupBy("target").agg(inflow),
                linked=F.sum("inflow"),
            )
            base_score = (1 - damping * metrics["linked"]) / node_count
            scores = contributions.selectExpr(
                "target AS node", f"{base_score!r}D + {damping!r}D * inflow AS score"
            )
    return scores
