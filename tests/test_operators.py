"""Compare skew-safe operators with native Spark or brute force, and check partition balance."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tallymill.operators.joins import (
    balanced_join,
    counted_join,
    lookup_join,
    repeated_join,
)
from tallymill.operators.ordered import ordered_window
from tallymill.operators.overlaps import (
    choose_block_count,
    closest_items,
    item_overlaps,
    build_tiled_lists,
)
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.ranking import top_k, top_per_group
from tallymill.operators.sampling import sample_per_group
from tallymill.operators.skew import explode_range, find_hot_keys
from tallymill.plans.sizing import (
    fixed_partitioning,
    session_settings,
    get_shuffle_partitions,
)
from tallymill.sources.tables import literal_table
from tests.helpers import assert_same_rows, physical_plan


def make_keyed_df(spark, key_counts, value_col):
    """Build a DataFrame with the given row count per key and periodically repeating values."""
    rows = [
        (key, n * 7 % 50) for key, count in key_counts.items() for n in range(count)
    ]
    return literal_table(spark, rows, f"key string, {value_col} int")


def largest_partition_fraction(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
    def test_balanced_join_matches_native_join(self, spark, how):
        left_df = make_keyed_df(
            spark,
            {"both": 60, "few": 9, "left": 40, "wide": 1, "cold": 2, None: 20},
            "a",
        )
        key_counts = {
            "both": 55,
            "few": 9,
            "right": 40,
            "wide": 70,
            "cold": 1,
            None: 20,
        }
        right_df = make_keyed_df(spark, key_counts, "b")
        assert_same_rows(
            balanced_join(left_df, right_df, "key", how),
            left_df.join(right_df, "key", how),
        )

    def test_empty_tiles_add_no_unmatched_rows(self, spark):
        duplicates_df = literal_table(
            spark, [("hot", 1)] * 60, "key string, a int"
        ).coalesce(1)
        right_df = make_keyed_df(spark, {"hot": 60}, "b")
        assert_same_rows(
            balanced_join(duplicates_df, right_df, "key", "full"),
            duplicates_df.join(right_df, "key"),
        )

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_lookup_join_matches_native_join(self, spark, how):
        fact_df = make_keyed_df(
            spark, {"hot": 90, "unknown": 40, "cold": 2, None: 20}, "a"
        )
        dim_df = make_keyed_df(spark, {"hot": 2, "cold": 1, "unused": 1, None: 1}, "b")
        expected_df = fact_df.join(dim_df, "key", how)
        assert_same_rows(lookup_join(fact_df, dim_df, "key", how), expected_df)

    @pytest.mark.parametrize("join", [lookup_join, balanced_join])
    def test_hot_key_is_spread_across_partitions(self, spark, join):
        joined_df = join(
            make_keyed_df(spark, {"hot": 2000}, "a"),
            make_keyed_df(spark, {"hot": 1}, "b"),
            "key",
        )
        assert largest_partition_fraction(joined_df) < 0.5

    def test_counted_join_spreads_hot_keys_using_precomputed_counts(self, spark):
        fact_df = make_keyed_df(spark, {"hot": 2000, "cold": 2, "single": 1}, "a")
        counts_df = fact_df.groupBy("key").count().where("count > 1")
        joined_df = counted_join(fact_df, counts_df, "key", "count", "left")
        assert_same_rows(joined_df, fact_df.join(counts_df, "key", "left"))
        assert largest_partition_fraction(joined_df) < 0.5

    def test_repeated_join_releases_its_cache(self, spark):
        fact_df = make_keyed_df(spark, {"hot": 90, "cold": 2}, "a")
        state_df = make_keyed_df(spark, {"hot": 1}, "b")
        get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
        initial_rdd_ids = set(get_persistent_rdds())
        with fixed_partitioning(spark, 100_000), repeated_join(
            fact_df, "key", "a"
        ) as prepared:
            assert_same_rows(prepared.join(state_df), fact_df.join(state_df, "key"))
        assert set(get_persistent_rdds()) <= initial_rdd_ids

    def test_hot_key_threshold_is_relative_to_partition_size(self, spark):
        uniform_df = spark.range(50_000).select((col("id") % 5_000).alias("key"))
        assert find_hot_keys(uniform_df, ["key"]) is None
        skewed_df = uniform_df.union(uniform_df.select(lit(-1)))
        assert_same_rows(
            find_hot_keys(skewed_df, ["key"]), [(-1, 2 * get_shuffle_partitions(spark))]
        )

    def test_explode_range_is_contiguous_across_slices(self, spark):
        limits_df = literal_table(spark, [(1,), (8,), (9,), (30,)], "limit bigint")
        expected = [(limit, n + 1) for limit in (1, 8, 9, 30) for n in range(limit)]
        assert_same_rows(explode_range(limits_df, "limit", "n"), expected)


def test_lookup_join_broadcasts_only_below_threshold(spark):
    fact_df = spark.range(100)
    large_dim_df = spark.range(10**9)
    assert "Broadcast" in physical_plan(
        lookup_join(fact_df, spark.range(10), "id", "left")
    )
    assert "Broadcast" not in physical_plan(
        lookup_join(fact_df, large_dim_df, "id", "left")
    )


@pytest.mark.usefixtures("as_if_large")
class TestOrderedWindow:
    @pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
    def test_matches_native_window(self, spark, keys):
        df = make_keyed_df(
            spark, {"hot": 300, "warm": 20, "cold": 3, None: 100}, "v"
        ).withColumn("odd", when(col("v") % 2 == 1, col("v")))
        order_by = [desc("v"), "key"]
        window = Window.partitionBy(*keys).orderBy(*order_by)
        expected_df = df.select(
            "*",
            row_number().over(window),
            F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            F.sum("v").over(Window.partitionBy(*keys)),
            lag("odd").over(window),
            lead("odd").over(window),
        )
        actual_df = ordered_window(
            df,
            keys,
            order_by,
            number="n",
            running={"so_far": "v"},
            totals={"total": "v"},
            previous={"before": "odd"},
            following={"after": "odd"},
        )
        assert_same_rows(actual_df, expected_df)

    def test_duplicates_get_consecutive_row_numbers(self, spark):
        duplicates_df = literal_table(spark, [("hot", 1)] * 200, "key string, v int")
        numbered_df = ordered_window(duplicates_df, ["key"], ["v"], number="n")
        assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 201))

    def test_quantiles_interpolate(self, spark):
        df = make_keyed_df(spark, {"hot": 333, "pair": 2, "single": 1}, "v")
        values_by_key = defaultdict(list)
        for key, value in df.collect():
            values_by_key[key].append(value)
        probabilities = {"least": 0.0, "p30": 0.3, "median": 0.5, "greatest": 1.0}
        expected = [
            (
                key,
                len(values),
                sum(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
            for key, values in values_by_key.items()
        ]
        assert_same_rows(exact_quantiles(df, ["key"], "v", probabilities), expected)


class TestRanking:
    @pytest.mark.parametrize("partitions", [1, 4, 64])
    def test_top_k_is_independent_of_partitioning(self, spark, partitions):
        df = spark.range(0, 500, 1, partitions).withColumn("v", col("id") % 7)
        top_df = top_k(df, [desc("v"), "id"], 3)
        assert_same_rows(top_df, [(1, 6, 6), (2, 13, 6), (3, 20, 6)])
        assert "TakeOrderedAndProject" in physical_plan(top_df)

    def test_group_limit_is_applied_before_shuffle(self, spark):
        top_df = top_per_group(
            make_keyed_df(spark, {"hot": 100, "cold": 1}, "v"), ["key"], ["v"], 2
        )
        assert "row_number(), 2, Partial" in physical_plan(top_df)
        assert_same_rows(top_df, [("hot", 1, 0), ("hot", 2, 0), ("cold", 1, 0)])

    def test_large_k_is_ranked_correctly_across_slices(self, spark):
        df = spark.range(30_000).withColumn("key", lit(0))
        for top_df in (
            top_k(df, ["id"], 20_000),
            top_per_group(df, ["key"], ["id"], 20_000),
        ):
            assert top_df.where("place = id + 1").count() == top_df.count() == 20_000

    def test_k_must_be_positive(self, spark):
        with pytest.raises(ValueError):
            top_k(spark.range(3), ["id"], 0)


@pytest.mark.parametrize(
    ("wide_groups", "min_common"),
    [(0, 2), (2, 3), (4, 3), (2, 1)],
    ids=["narrow", "all wide set aside", "some wide set aside", "none set aside"],
)
def test_overlaps_match_brute_force(spark, as_if_large, wide_groups, min_common):
    rng = random.Random(wide_groups)
    group_sizes = [35] * wide_groups + [rng.randint(1, 6) for _ in range(60)]
    groups = [
        {item: rng.random() for item in {-20, *rng.sample(range(-20, 20), size)}}
        for size in group_sizes
    ]
    weight_products = defaultdict(list)
    for weights in groups:
        for item_a, item_b in combinations(sorted(weights), 2):
            weight_products[item_a, item_b].append(weights[item_a] * weights[item_b])
    expected = [
        (*pair, len(p), sum(p))
        for pair, p in weight_products.items()
        if len(p) >= min_common
    ]
    rows = [
        (group_id, *entry)
        for group_id, weights in enumerate(groups)
        for entry in weights.items()
    ]
    entries_df = literal_table(spark, rows, "g int, i int, w double")
    assert_same_rows(
        item_overlaps(entries_df, "g", "i", min_common, weight="w"), expected
    )

    neighbours = defaultdict(list)
    for item_a, item_b, overlap, _ in expected:
        neighbours[item_a].append((-overlap, item_b))
        neighbours[item_b].append((-overlap, item_a))
    expected_closest = [
        (item, rank, neighbour, -neg_overlap, float(-neg_overlap))
        for item, candidates in neighbours.items()
        for rank, (neg_overlap, neighbour) in enumerate(sorted(candidates)[:2], 1)
    ]
    assert_same_rows(
        closest_items(entries_df, "g", "i", min_common, k=2), expected_closest
    )


def test_overlap_shuffle_size_grows_linearly_with_list_length(spark):
    def count_shuffled_entries(num_items):
        entries_df = spark.range(8 * num_items).selectExpr(
            "id % 8 AS g", "id div 8 AS i"
        )
        lists_df = build_tiled_lists(entries_df, "g", "i", min_common=1)
        return lists_df.agg(F.sum(F.size("item") + F.size("other_item"))).first()[0]

    assert (
        count_shuffled_entries(4_000)
        == 2 * count_shuffled_entries(2_000)
        < 10 * 8 * 4_000
    )


def test_short_lists_are_packed_into_fewer_rows_than_groups(spark):
    entries_df = spark.range(80_000).selectExpr("id div 8 AS g", "id * 7 % 1009 AS i")
    assert build_tiled_lists(entries_df, "g", "i", min_common=1).count() < 10_000


def test_block_count_is_constant_until_tiles_exceed_memory():
    def get_block_count(scale):
        return choose_block_count(
            {4: 500_000 * scale, 20: 100_000 * scale, 200: 2_000 * scale}, cores=12
        )

    assert (
        get_block_count(1)
        == get_block_count(10)
        == get_block_count(50)
        < get_block_count(1_000)
    )


@pytest.mark.parametrize(
    ("wide_groups", "first_id"), [(0, 2**40), (2, 0), (4, -(2**31) - 5)]
)
def test_cosine_similarity_matches_brute_force(
    spark, as_if_large, monkeypatch, wide_groups, first_id
):
    monkeypatch.setattr("tallymill.operators.overlap_tiles._STEP_TERMS", 4)
    monkeypatch.setattr("tallymill.operators.overlap_tiles._STEP_ENTRIES", 40)
    rng = np.random.default_rng(wide_groups)
    densities = np.array([0.9] * wide_groups + [0.08] * 70)[:, None]
    matrix = rng.random((len(densities), 30)) * (
        rng.random((len(densities), 30)) < densities
    )
    matrix = matrix[:, matrix.any(axis=0)]
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    similarities = (normalized.T @ normalized).tolist()
    overlaps = ((matrix > 0).T @ (matrix > 0).astype(int)).tolist()
    expected = []
    for item, counts in enumerate(overlaps):
        candidates = [
            neighbour
            for neighbour, count in enumerate(counts)
            if count >= 3 and neighbour != item
        ]
        for rank, neighbour in enumerate(
            sorted(candidates, key=lambda n: -similarities[item][n])[:2], 1
        ):
            expected.append(
                (
                    first_id + item,
                    rank,
                    first_id + neighbour,
                    counts[neighbour],
                    similarities[item][neighbour],
                )
            )
    rows = [(g, first_id + i, matrix[g, i]) for g, i in np.argwhere(matrix).tolist()]
    entries_df = literal_table(spark, rows, "g int, i bigint, w double")
    assert expected
    assert_same_rows(
        closest_items(entries_df, "g", "i", 3, 2, "w", cosine=True), expected
    )


class TestSampling:
    def test_sample_is_deterministic_and_drawn_without_replacement(self, spark):
        df = make_keyed_df(spark, {"large": 120, "exact": 20, "small": 3}, "v")
        sample = sample_per_group(df, ["key"], 20).collect()
        assert_same_rows(sample, sample_per_group(df.repartition(5), ["key"], 20))
        assert not Counter((row.key, row.v) for row in sample) - Counter(
            map(tuple, df.collect())
        )
        sizes_and_weights = {"large": (20, 6.0), "exact": (20, 1.0), "small": (3, 1.0)}
        expected = [
            (key, n + 1, weight)
            for key, (size, weight) in sizes_and_weights.items()
            for n in range(size)
        ]
        assert_same_rows(
            [(row.key, row.draw_no, row.weight) for row in sample], expected
        )

    def test_sampling_is_uniform_with_duplicate_rows(self, spark):
        # In each of 1,000 groups, 30 of the 40 rows are identical.
        df = spark.range(40_000).selectExpr(
            "id div 40 AS key", "greatest(id % 40, 29) AS v"
        )
        duplicate_counts_df = (
            sample_per_group(df, ["key"], 8)
            .groupBy("key")
            .agg(expr("count_if(v = 29) n"))
        )
        mean, variance = duplicate_counts_df.agg(avg("n"), F.variance("n")).first()
        assert mean == pytest.approx(8 * 0.75, abs=0.12)
        assert variance == pytest.approx(8 * 0.75 * 0.25 * 32 / 39, abs=0.2)
