"""Single-destination shortest paths using frontier-based edge relaxation (Bellman-Ford)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    struct,
    when,
)

from tallymill.jobs.graphs.records import get_nodes
from tallymill.operators.joins import lookup_join, repeated_join
from tallymill.plans.sizing import fixed_partitioning
from tallymill.plans.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_count,
    materialize_with_metrics,
)
from tallymill.sources.tables import literal_table

# Most graphs converge within this many iterations. For the rest, shortcut edges are worth the cost.
_STEPS_BEFORE_SHORTCUTS = 16

# Once a tier holds this many layers, they are compacted into a single layer in the next tier.
_LAYERS_PER_MERGE = 4


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(struct("distance", "hops")).alias("best")
    return paths.groupBy("node").agg(shortest).select("node", "best.*")


class _ShortestPathStore:
    """Tiered store of the paths found so far, held as checkpoints partitioned by node.

    Each iteration writes only its frontier. Tiered compaction rewrites each path a logarithmic
    number of times in total and limits the number of layers that candidates are joined against.
    """

    def __init__(self):
        self._tiers: list[list[DataFrame]] = [[]]

    def improve(self, candidates: DataFrame) -> DataFrame | None:
        """Store and return the candidates that improve on the known paths, or None if none do."""
        improved = _select_shortest_paths(candidates)
        is_dominated = expr(
            "node = known_node AND (known_distance, known_hops) <= (distance, hops)"
        )
        for layer in sum(self._tiers, []):
            improved = improved.join(
                layer.toDF(*(f"known_{c}" for c in layer.columns)), is_dominated, "anti"
            )
        frontier, metrics = checkpoint_with_metrics(improved, size=count("*"))
        if not metrics["size"]:
            return None
        self._add(frontier, 0)
        return frontier

    def _add(self, layer: DataFrame, tier: int) -> None:
        if tier == len(self._tiers):
            self._tiers.append([])
        self._tiers[tier].append(layer)
        if len(self._tiers[tier]) == _LAYERS_PER_MERGE:
            merged = checkpoint(
                _select_shortest_paths(reduce(DataFrame.union, self._tiers[tier]))
            )
            self._tiers[tier] = []
            self._add(merged, tier + 1)

    def best(self) -> DataFrame:
        """Return the shortest known path for each node."""
        return _select_shortest_paths(reduce(DataFrame.union, sum(self._tiers, [])))


def _relax_edges(
    edges: DataFrame, edge_count: int, initial_paths: DataFrame, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Extend paths by one edge per iteration. Return the paths and whether they converged."""
    incoming_edges = edges.selectExpr("target AS node", "source", "weight", "length")
    candidate_exprs = (
        "source AS node",
        "distance + weight AS distance",
        "hops + length AS hops",
    )
    path_store = _ShortestPathStore()
    with (
        fixed_partitioning(edges.sparkSession, edge_count),
        repeated_join(incoming_edges, "node", "source") as edges_by_target,
    ):
        frontier = path_store.improve(initial_paths)
        for _ in range(max_iterations):
            frontier = path_store.improve(
                edges_by_target.join(frontier).selectExpr(*candidate_exprs)
            )
            if frontier is None:
                break
    return path_store.best(), frontier is None


def _build_shortcut_edges(
    edges: DataFrame, edge_count: int, destination: int
) -> DataFrame:
    """Extend each edge along the chain it enters, up to a branching node or the destination.

    A shortest path never backtracks, so an edge into a node with only one other outgoing edge must
    be followed by that edge. These successors are appended by pointer doubling, in a number of
    iterations logarithmic in the chain length. Chains that never end are cycles and are dropped.
    """
    successors = (
        edges.where(col("source") != destination)
        .groupBy("source")
        .agg(
            count("*").alias("count"),
            array(F.min("target"), F.max("target")).alias("exits"),
        )
        .where("count <= 2")
        .selectExpr("source AS target", "array_distinct(exits) AS exits")
    )
    next_nodes = array_remove("exits", col("source"))
    next_edge = struct(
        col("target").alias("source"), get(next_nodes, 0).alias("target")
    )
    shortcuts = lookup_join(edges, successors, "target", "left").select(
        struct("source", "target").alias("link"),
        when(array_size(next_nodes) == 1, next_edge).alias("next"),
        "target",
        "weight",
        "length",
    )
    for _ in range(edge_count.bit_length() + 1):
        shortcuts, metrics = materialize_with_metrics(
            shortcuts, unfinished=count("next")
        )
        finished = shortcuts.where("next IS NULL")
        if not metrics["unfinished"]:
            break
        next_segments = shortcuts.select(
            col("link").alias("next"), struct("*").alias("rest")
        )
        doubled = lookup_join(
            shortcuts.where("next IS NOT NULL"), next_segments, "next"
        ).selectExpr(
            "link",
            "rest.next",
            "rest.target",
            "weight + rest.weight",
            "length + rest.length",
        )
        shortcuts = finished.union(doubled)
    return finished.select("link.source", "target", "weight", "length")


def _find_shortest_paths_to(
    edges: DataFrame, edge_count: int, destination: int
) -> DataFrame:
    edges = edges.where("source <> target").withColumn("length", lit(1).cast("bigint"))
    schema = "node bigint, distance bigint, hops bigint"
    initial_paths = literal_table(edges.sparkSession, [(destination, 0, 0)], schema)
    paths, converged = _relax_edges(
        edges, edge_count, initial_paths, _STEPS_BEFORE_SHORTCUTS
    )
    if not converged:
        paths, _ = _relax_edges(
            _build_shortcut_edges(edges, edge_count, destination),
            edge_count,
            paths,
            edge_count,
        )
    return paths.select("node", "distance", col("hops").cast("int"))


def find_shortest_paths_to_hub(edges: DataFrame) -> DataFrame:
    """Find each node's shortest path, with no hop limit, to the node with the highest in-degree.

    ``distance`` is the minimum sum of the positive edge weights, and ``hops`` is the fewest edges
    on a path of that distance. Both are null for nodes that cannot reach the hub.
    """
    edges, edge_count = materialize_with_count(edges)
    hub = edges.groupBy("target").count().orderBy(desc("count"), "target").first()
    paths = _find_shortest_paths_to(edges, edge_count, hub.target if hub else 0)
    return get_nodes(edges).join(paths, "node", "left")
