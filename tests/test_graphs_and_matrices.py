"""Compare iterative graph and matrix jobs with dense linear algebra and reference algorithms."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.jobs.graphs import queries
from tallymill.jobs.graphs.components import find_connected_components
from tallymill.jobs.graphs.pagerank import pagerank
from tallymill.jobs.graphs.paths import find_shortest_paths_to_hub
from tallymill.jobs.graphs.records import matrix_to_edges
from tallymill.jobs.graphs.smoothing import smooth_over_graph
from tallymill.jobs.matrices.queries import matrix_singular_values
from tallymill.jobs.matrices.records import LEFT_MATRIX, extract_matrix
from tallymill.jobs.matrices.spectrum import write_singular_vectors
from tallymill.jobs.matrices.sql import WITH_STORED_MATRICES
from tallymill.operators import sparse
from tallymill.operators.dense import principal_axes
from tallymill.operators.dense_product import multiply_pieces
from tallymill.operators.svd import truncated_svd
from tallymill.sources.tables import literal_table
from tests.helpers import assert_same_rows, run_sql, make_table_df


def make_matrix_df(spark, dense):
    """Build a sparse matrix from cells mixed with cancelling duplicates, nulls and other matrices."""
    cells = [
        (LEFT_MATRIX, int(i), int(j), int(dense[i, j]))
        for i, j in zip(*np.nonzero(dense))
    ]
    cells += [
        (LEFT_MATRIX, 900, 901, 5),
        (LEFT_MATRIX, 900, 901, -5),
        (LEFT_MATRIX, 1, None, 3),
    ]
    cells += [(LEFT_MATRIX, 902, 1, None), ("MATRIX_A", 903, 1, 1), (None, 904, 1, 1)]
    return extract_matrix(make_table_df(spark, "matrix_cells", cells), LEFT_MATRIX)


def make_links_df(spark, dense):
    return matrix_to_edges(make_matrix_df(spark, dense))


@pytest.fixture(scope="module")
def graph():
    """A 40-node graph with a hub, signed edges, a separate component, a sink and an isolated self-loop."""
    rng = np.random.default_rng(1)
    dense = np.zeros((40, 40), dtype=int)
    dense[:35, :35] = rng.integers(-9, 10, (35, 35)) * (rng.random((35, 35)) < 0.06)
    dense[:30, 0] = 9
    dense[0, 15:36] = 2
    dense[36, 37] = dense[38, 37] = dense[39, 39] = 1
    return dense


def reference_shortest_paths(dense):
    hub = int(np.count_nonzero(dense, axis=0).argmax())
    paths, heap = {}, [(0, 0, hub)]
    while heap:
        distance, hops, node = heapq.heappop(heap)
        if paths.setdefault(node, (distance, hops)) == (distance, hops):
            for source in np.flatnonzero(dense[:, node]).tolist():
                if source not in paths:
                    cost = abs(int(dense[source, node]))
                    heapq.heappush(heap, (distance + cost, hops + 1, source))
    return [(node, *paths.get(node, (None, None))) for node in range(len(dense))]


def reference_pagerank(dense):
    transitions = np.abs(dense).astype(float)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(dense), 1 / len(dense))
    for _ in range(20):
        scores = 0.15 / len(dense) + 0.85 * scores @ transitions
    return scores.tolist()


def build_adjacency(dense):
    adjacency = (dense != 0) | (dense.T != 0)
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_pagerank(spark, graph, as_if_large):
    assert_same_rows(
        pagerank(make_links_df(spark, graph)), enumerate(reference_pagerank(graph))
    )


def test_shortest_paths(spark, graph, as_if_large):
    assert_same_rows(
        find_shortest_paths_to_hub(make_links_df(spark, graph)),
        reference_shortest_paths(graph),
    )


def test_shortest_paths_on_long_chains(spark):
    dense = np.zeros((700, 700), dtype=int)
    nodes = np.arange(1, 600)
    dense[nodes, nodes - 1] = 1
    dense[nodes[:300] - 1, nodes[:300]] = 2
    dense[450, 100], dense[200, 150], dense[599, 0] = 350, 49, 1000
    dense[600:610, 0] = 3
    cycle = np.arange(610, 700)
    dense[cycle, np.roll(cycle, 1)] = 1
    assert_same_rows(
        find_shortest_paths_to_hub(make_links_df(spark, dense)),
        reference_shortest_paths(dense),
    )


def test_shortest_path_checkpoints_stay_near_frontier_size_on_layered_graph(
    spark, monkeypatch
):
    dense = np.zeros((63, 63), dtype=int)
    dense[[1, 2, 61, 62], 0] = 1
    for node in range(3, 61):
        prev_layer_start = node - 2 - (node + 1) % 2
        dense[node, prev_layer_start : prev_layer_start + 2] = 1 + node % 3, 2
    dataframe_cls = type(spark.range(0))
    checkpoint_sizes = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_sizes.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    assert_same_rows(
        find_shortest_paths_to_hub(make_links_df(spark, dense)),
        reference_shortest_paths(dense),
    )
    assert np.median(checkpoint_sizes) == 2 and sum(checkpoint_sizes) < 5 * len(dense)


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(2).sample(range(-(2**62), 2**62 - 1, 2**40), 3000)
    chains = nodes[:2500], nodes[2500:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = find_connected_components(
        literal_table(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        components_df, [(n, min(chain), len(chain)) for chain in chains for n in chain]
    )


def test_smoothing(spark, graph, as_if_large):
    adjacency = build_adjacency(graph)
    degree = adjacency.sum(axis=1)
    x = np.arange(len(graph)) * 37 % 100 - 20
    x[::5] = 0
    expected = np.linalg.solve(np.diag(1 + degree) - adjacency, x)
    entries = [(node, int(value)) for node, value in enumerate(x) if value] + [
        (999, 10**6)
    ]
    vector_df = literal_table(spark, entries, "row_idx bigint, cell_value bigint")
    actual = np.array(
        sorted(smooth_over_graph(make_links_df(spark, graph), vector_df).collect())
    )
    assert actual[:, 1:3].tolist() == np.column_stack([degree, x]).tolist()
    assert np.abs(actual[:, 3] - expected).max() <= 0.001 * np.abs(x).max()


def test_smoothing_zero_vector(spark, graph):
    empty_df = literal_table(spark, [], "row_idx bigint, cell_value bigint")
    assert {
        row.y
        for row in smooth_over_graph(make_links_df(spark, graph), empty_df).collect()
    } == {0.0}


class TestSampleMatrix:
    @pytest.fixture
    def sample(self, sample_dir):
        """Return the first sample matrix's node IDs and its dense form, indexed by node position."""
        cells = np.array(
            run_sql(sample_dir, f"{WITH_STORED_MATRICES} FROM a WHERE v <> 0")
        )
        nodes, positions = np.unique(cells[:, :2].ravel(), return_inverse=True)
        dense = np.zeros((len(nodes), len(nodes)), dtype=int)
        dense[positions[::2], positions[1::2]] = cells[:, 2]
        return nodes.tolist(), dense

    def test_pagerank(self, spark, sample_dir, sample):
        nodes, dense = sample
        expected = zip(nodes, reference_pagerank(dense))
        assert_same_rows(queries.matrix_pagerank(spark, sample_dir), expected)

    def test_shortest_paths(self, spark, sample_dir, sample):
        nodes, dense = sample
        expected = [
            (nodes[position], *path)
            for position, *path in reference_shortest_paths(dense)
        ]
        assert_same_rows(queries.matrix_shortest_paths(spark, sample_dir), expected)

    def test_smoothing_residual_is_within_tolerance(self, spark, sample_dir, sample):
        nodes, dense = sample
        vector = dict(run_sql(sample_dir, f"{WITH_STORED_MATRICES} FROM x"))
        rows = sorted(queries.matrix_linear_solve(spark, sample_dir).collect())
        assert [(row.node, row.x) for row in rows] == [
            (n, vector.get(n, 0)) for n in nodes
        ]
        _, degree, x, y = np.array(rows).T
        residual = (1 + degree) * y - build_adjacency(dense) @ y - x
        assert np.abs(residual).max() <= 0.001 * np.abs(x).max()

    def test_singular_values(self, spark, sample_dir, sample):
        actual = [
            value
            for _, value in sorted(matrix_singular_values(spark, sample_dir).collect())
        ]
        assert actual == pytest.approx(
            np.linalg.svd(sample[1], compute_uv=False)[:5], rel=0.01
        )


class TestSingularValues:
    def test_values_and_written_vectors(self, spark, tmp_path):
        rng = np.random.default_rng(3)
        dense = rng.integers(-9, 10, (150, 90)) * (rng.random((150, 90)) < 0.04)
        rows = write_singular_vectors(
            make_matrix_df(spark, dense), tmp_path / "out"
        ).collect()
        values = np.array([value for _, value in sorted(rows)])
        assert values == pytest.approx(np.linalg.svd(dense)[1][:5], rel=0.01)

        vectors = {
            "left_vectors": np.zeros((150, 5)),
            "right_vectors": np.zeros((90, 5)),
        }
        for name, index, component, element in spark.read.parquet(
            str(tmp_path / "out")
        ).collect():
            vectors[name][index, component - 1] = element
        left, right = vectors.values()
        assert left.T @ left == pytest.approx(np.eye(5), abs=1e-9)
        assert right.T @ right == pytest.approx(np.eye(5), abs=1e-9)
        assert left.T @ dense @ right == pytest.approx(np.diag(values), abs=1e-9)

    @pytest.mark.parametrize(
        ("dense", "expected"),
        [
            (np.outer([1, 2, 2], [3, 0, 4]), [15]),
            (np.diag([9] * 400 + [-10, 10, 10]), [10, 10, 10, 9, 9]),
            (np.diag([2 * 10**9, 3, 2, 1]), [2e9, 3, 2, 1]),
        ],
        ids=["rank one", "equal values just above many", "one huge value"],
    )
    def test_degenerate_and_ill_conditioned_matrices(self, spark, dense, expected):
        assert truncated_svd(make_matrix_df(spark, dense), 5).values == pytest.approx(
            expected, rel=0.01
        )

    def test_tree_reduces_factors_across_many_partitions(self, spark):
        tall_matrix = np.random.default_rng(4).normal(size=(300, 3))
        vectors_df = literal_table(
            spark, [(row,) for row in tall_matrix.tolist()], "vector array<double>"
        )
        assert principal_axes(vectors_df.repartition(70), 70)[0] == pytest.approx(
            np.linalg.svd(tall_matrix)[1]
        )


class TestSparseAlgebra:
    def test_dense_column_times_dense_row(self, spark, graph, as_if_large):
        product_df = sparse.multiply(
            make_matrix_df(spark, graph), make_matrix_df(spark, graph)
        )
        product_indices = np.nonzero((graph != 0) @ (graph != 0))
        expected = zip(
            *(
                array.tolist()
                for array in (*product_indices, (graph @ graph)[product_indices])
            )
        )
        assert_same_rows(product_df, expected)

    def test_transpose_reverses_multiplication_order(self, spark, graph):
        left_df = make_matrix_df(spark, graph)
        right_df = make_matrix_df(spark, graph[::-1])
        transposed_product_df = sparse.multiply(
            sparse.transpose(right_df), sparse.transpose(left_df)
        )
        assert_same_rows(
            sparse.transpose(transposed_product_df), sparse.multiply(left_df, right_df)
        )

    def test_product_size_estimate_with_long_rows(self, spark):
        rng = random.Random(5)
        right = {
            (k, rng.randrange(6000)) for k in range(8) for _ in range(4**k // 3 + 1)
        }
        left = {(i, rng.randrange(9)) for i in range(40) for _ in range(3)}
        term_counts = defaultdict(Counter)
        for i, k in left:
            term_counts[i].update(j for row, j in right if row == k)
        schema = "row_idx bigint, col_idx bigint"
        sizes_df = sparse.estimate_product_size(
            *(literal_table(spark, list(m), schema) for m in (left, right))
        )
        estimates = {row.row_idx: row for row in sizes_df.collect()}
        assert estimates.keys() == {i for i, columns in term_counts.items() if columns}
        for i, row in estimates.items():
            assert row.term_count == term_counts[i].total() >= row.cell_count
            assert row.cell_count == pytest.approx(len(term_counts[i]), rel=0.1)


class TestDenseProduct:
    LARGE = 2**31 - 1

    def pieces(self, spark, *rows):
        return make_table_df(
            spark,
            "dense_a",
            [(segment_id, *row) for segment_id, row in enumerate(rows)],
        )

    def test_tiled_product_matches_numpy(self, spark):
        rng = np.random.default_rng(6)
        left, right = (
            rng.integers(-(10**8), 10**8, shape) for shape in ((11, 23), (23, 9))
        )
        factors = (
            self.pieces(
                spark, *((i - 5, -5, row) for i, row in enumerate(matrix.tolist()))
            )
            for matrix in (left, right)
        )
        expected = [
            (i - 5, j - 5, int(value)) for (i, j), value in np.ndenumerate(left @ right)
        ]
        assert_same_rows(multiply_pieces(*factors, side=4), expected)

    def test_intermediate_terms_may_exceed_int64_and_unmatched_rows_yield_zeros(
        self, spark
    ):
        large_value_rows = [(1, 7, [self.LARGE, -self.LARGE])] * 4
        left_df = self.pieces(
            spark,
            *large_value_rows,
            (1, 8, [1]),
            (2, 99, [0]),
            (3, 7, [None]),
            (4, None, [1]),
        )
        right_df = self.pieces(spark, *[(k, 5, [None, self.LARGE]) for k in (7, 8)] * 4)
        assert_same_rows(
            multiply_pieces(left_df, right_df, side=8),
            [(1, 6, 4 * self.LARGE), (2, 6, 0)],
        )

    def test_raises_when_result_overflows_int64(self, spark):
        factor_df = self.pieces(spark, *[(0, 0, [self.LARGE])] * 2)
        with pytest.raises(Exception, match="integer overflow"):
            multiply_pieces(factor_df, factor_df).collect()
