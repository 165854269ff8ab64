"""Smooth a vector over a graph by solving ``(I + L) y = x``, where L is the graph Laplacian."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymill.jobs.graphs.records import to_undirected_edges, compute_degrees
from tallymill.operators.joins import RepeatedJoin, repeated_join
from tallymill.plans.sizing import fixed_partitioning
from tallymill.plans.workspace import checkpoint_with_metrics, materialize_with_count

# Jacobi preconditioning: dividing by the diagonal entry offsets the influence of high-degree nodes.
_PRECONDITIONED_RESIDUAL = "residual / (1 + degree)"


def _apply_system_matrix(state: DataFrame, neighbours: RepeatedJoin) -> DataFrame:
    """Add a ``response`` column: the system matrix multiplied by the preconditioned residual."""
    preconditioned = state.selectExpr("node", f"{_PRECONDITIONED_RESIDUAL} AS pull")
    off_diagonal_terms = neighbours.join(preconditioned).selectExpr(
        "neighbour AS node", "-pull AS response"
    )
    diagonal_terms = state.selectExpr("*", "residual AS response")
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in terms.columns if name != "node"
    )
    return terms.groupBy("node").agg(*sum_exprs)


def _conjugate_gradient_step(
    state: DataFrame, beta: float, step_size: float
) -> DataFrame:
    """Update ``y`` along a search direction that is conjugate to all previous directions."""
    with_new_direction = state.withColumns(
        {
            "direction": expr(f"{_PRECONDITIONED_RESIDUAL} + {beta!r}D * direction"),
            "effect": expr(f"response + {beta!r}D * effect"),
        }
    )
    return with_new_direction.drop("response").withColumns(
        {
            "y": expr(f"y + {step_size!r}D * direction"),
            "residual": expr(f"residual - {step_size!r}D * effect"),
        }
    )


def smooth_over_graph(
    edges: DataFrame,
    vector: DataFrame,
    tolerance: float = 0.001,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each node's ``degree``, input value ``x`` and smoothed value ``y``.

    For every node, ``(1 + degree) * y`` minus the sum of its neighbours' ``y`` equals ``x``. The
    inverse of this matrix is row-stochastic, so the error in any ``y`` is bounded by the maximum
    absolute residual. The solver stops once that is at most ``tolerance * max(abs(x))``.

    Uses the Chronopoulos-Gear variant of preconditioned conjugate gradients, which computes all
    inner products in the same pass as the matrix-vector product.
    """
    undirected_edges, edge_count = materialize_with_count(to_undirected_edges(edges))
    node_values = vector.selectExpr("row_idx AS node", "cell_value AS x")
    state = (
        compute_degrees(undirected_edges)
        .join(node_values, "node", "left")
        .fillna({"x": 0})
        .selectExpr(
            "*", "0D AS y", "double(x) AS residual", "0D AS direction", "0D AS effect"
        )
    )
    metric_exprs = {
        "energy": expr(f"sum(residual * {_PRECONDITIONED_RESIDUAL})"),
        "curvature": expr(f"sum(response * {_PRECONDITIONED_RESIDUAL})"),
        "unsettled": F.max(F.abs("residual")) > tolerance * F.max(F.abs("x")),
    }
    with (
        fixed_partitioning(edges.sparkSession, edge_count),
        repeated_join(
            undirected_edges.where("node <> neighbour"), "node", "neighbour"
        ) as neighbours,
    ):
        residual_dot, step_size = float("inf"), 1.0
        for _ in range(max_iterations):
            state, metrics = checkpoint_with_metrics(
                _apply_system_matrix(state, neighbours), **metric_exprs
            )
            if not metrics["unsettled"]:
                return state.select("node", "degree", "x", "y")
            beta, residual_dot = metrics["energy"] / residual_dot, metrics["energy"]
            step_size = residual_dot / (
                metrics["curvature"] - beta * residual_dot / step_size
            )
            state = _conjugate_gradient_step(state, beta, step_size)
    raise RuntimeError(f"the system was not solved in {max_iterations} steps")
