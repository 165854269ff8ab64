"""Item co-occurrence within groups: the sparse product A'A of a group-by-item matrix.

A self-join would shuffle one row for every pair in every group. Instead, items are hashed into
blocks, and each pair of blocks forms a tile. A group sends each tile only its items in those two
blocks, so shuffle volume is linear in group size rather than quadratic. Item lists from many groups
are bundled into one row, and per-item statistics are sent to each tile only once. Each tile
computes the complete sums for its pairs and emits only those that meet the threshold. The result is
exact regardless of skew:

* the work for a wide group is spread over all tiles, and for a popular item over one row of tiles;
* the widest groups are deferred (excluded from pair generation) if there are too few of them to
  meet the threshold alone. Their weights are attached to each item and added to the pairs generated
  by other groups.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.numbers import COMPARISON_DECIMALS, rounded_sort_key
from tallymill.operators import overlap_tiles
from tallymill.operators.joins import balanced_join, lookup_join
from tallymill.operators.overlap_tiles import BUNDLE_SCHEMA, OVERLAP_SCHEMA, tile_index
from tallymill.operators.ranking import top_per_group
from tallymill.operators.skew import to_broadcast_table
from tallymill.plans.parallel import run_together
from tallymill.plans.sizing import get_max_slice_rows, estimate_partition_count
from tallymill.plans.workspace import materialize

_WIDE_GROUP_THRESHOLD = 2_000

# Each deferred group adds a step per pair, so deferring must eliminate many terms to pay off.
_MAX_DEFERRED_GROUPS = 3
_MIN_DEFERRED_TERM_FRACTION = 1 / 3

# More blocks mean more replication of each entry. All but small inputs therefore use the default
# block count, which is raised only to keep all cores busy or to fit each tile in memory.
_DEFAULT_BLOCKS = 24
_MIN_BLOCK_ENTRIES = 10_000
_MIN_TILES_PER_CORE = 2
_TILE_ENTRIES = 12_000_000

_GROUPING_TASK_ENTRIES = 2_000_000
_ITEM_ROWS_PER_BLOCK = 8


def item_overlaps(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_common: int,
    weight: str | None = None,
) -> DataFrame:
    """Return the pairs ``item < other_item`` that share at least ``min_common`` groups.

    ``common`` is the number of shared groups, and ``dot`` is the dot product of the items' weights.

    Args:
        df: at most one row per group and integer item, without nulls. It is scanned several
            times, so materialize it first.
        weight: name of a column of finite weights. If omitted, every weight is 1.
    """
    tiled_df = build_tiled_lists(df, group_col, item_col, min_common, weight)
    return tiled_df.mapInArrow(
        partial(overlap_tiles.all_pairs, min_common), OVERLAP_SCHEMA
    )


def closest_items(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_common: int,
    k: int,
    weight: str | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Return each item's top ``k`` neighbours by ``dot``, from ``item_overlaps`` in both directions.

    ``place`` holds the rank, with ties broken by ascending ``other_item``. Each tile emits only
    its local top ``k`` per item.

    Args:
        cosine: L2-normalize each item's weights, which must not all be 0.
    """
    tile_top_k = partial(overlap_tiles.best_pairs, min_common, k, COMPARISON_DECIMALS)
    tiled_df = build_tiled_lists(df, group_col, item_col, min_common, weight, cosine)
    candidates = tiled_df.mapInArrow(tile_top_k, OVERLAP_SCHEMA)
    return top_per_group(
        candidates, ["item"], [rounded_sort_key("dot").desc(), "other_item"], k
    )


def build_tiled_lists(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_common: int,
    weight: str | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Build each tile's item statistics and bundled lists, partitioned and sorted by ``tile``."""
    spark = df.sparkSession
    weight_cols = [col(weight).cast("double").alias("weight")] if weight else []
    entries = df.select(
        col(group_col).alias("group"),
        col(item_col).cast("bigint").alias("item"),
        *weight_cols,
    )
    group_sizes = entries.groupBy("group").agg(F.count("*").alias("size"))
    (has_long_ids,), group_sizes = run_together(
        spark,
        entries.selectExpr("any(try_cast(item AS int) IS NULL)").first,
        partial(materialize, group_sizes),
    )
    if not has_long_ids:
        entries = entries.withColumn("item", col("item").cast("int"))
    # Safe to collect: n entries yield fewer than sqrt(2 n) distinct group sizes.
    size_counts = dict(group_sizes.groupBy("size").count().collect())
    total_entries = sum(size * count for size, count in size_counts.items())

    wide_threshold = min(_WIDE_GROUP_THRESHOLD, get_max_slice_rows(spark))
    narrow_entries = entries
    wide_groups = None
    deferred = []
    if max(size_counts, default=0) > wide_threshold:
        wide_groups = materialize(group_sizes.where(col("size") > wide_threshold))
        narrow_entries = lookup_join(entries, wide_groups, "group", "anti")
        deferred = _select_deferred_groups(wide_groups, size_counts, min_common)
        for row in deferred:
            size_counts[row.size] -= 1

    group_partitions = max(
        estimate_partition_count(df), math.ceil(total_entries / _GROUPING_TASK_ENTRIES)
    )
    num_blocks = choose_block_count(size_counts, spark.sparkContext.defaultParallelism)
    schema = BUNDLE_SCHEMA.format(dict(entries.dtypes)["item"])
    bundles = _bundle_narrow_groups(
        narrow_entries.repartition(group_partitions, "group"), num_blocks, schema
    )
    if any(count and size > wide_threshold for size, count in size_counts.items()):
        if deferred:
            wide_groups = wide_groups.join(
                to_broadcast_table(wide_groups, deferred), "group", "anti"
            )
        wide_entries = lookup_join(entries, wide_groups, "group", "semi")
        bundles = bundles.union(_bundle_wide_groups(wide_entries, num_blocks, schema))
    items = _replicate_items_to_tiles(
        _compute_item_stats(entries, group_sizes, deferred, min_common, cosine),
        num_blocks,
    )

    partitions_by_size = math.ceil(
        _estimate_tile_entries(size_counts, num_blocks) / _TILE_ENTRIES
    )
    tile_partitions = min(
        max(estimate_partition_count(df), partitions_by_size), tile_index(0, num_blocks)
    )
    combined_df = bundles.unionByName(items, allowMissingColumns=True)
    partition_id = (col("tile") % tile_partitions).cast("int")
    return combined_df.repartitionById(
        tile_partitions, partition_id
    ).sortWithinPartitions("tile")


def _estimate_tile_entries(size_counts: dict[int, int], num_blocks: int) -> float:
    """Estimate total tile entries, with each replicated to the blocks of its group's other items."""
    miss_prob = 1 - 1 / num_blocks
    return sum(
        n * size * (num_blocks + 1) * (1 - miss_prob ** (size - 1))
        for size, n in size_counts.items()
    )


def choose_block_count(size_counts: dict[int, int], cores: int) -> int:
    """Choose the number of blocks to hash items into, given a histogram of group sizes."""
    total_entries = sum(size * count for size, count in size_counts.items())
    min_blocks = math.ceil(math.sqrt(2 * _MIN_TILES_PER_CORE * cores))
    num_blocks = max(
        min_blocks, min(_DEFAULT_BLOCKS, total_entries // _MIN_BLOCK_ENTRIES)
    )
    while _estimate_tile_entries(size_counts, num_blocks) > _TILE_ENTRIES * tile_index(
        0, num_blocks
    ):
        num_blocks += math.ceil(num_blocks / 16)
    return num_blocks


def _item_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("item"), num_blocks)


def _collect_lists(df: DataFrame, *keys: str) -> DataFrame:
    """Group by key and collect the remaining columns into aligned arrays."""
    value_cols = [name for name in df.columns if name not in keys]
    baskets = df.groupBy(*keys).agg(collect_list(struct(*value_cols)).alias("basket"))
    return baskets.select(*keys, *(f"basket.{name}" for name in value_cols))


def _bundle_narrow_groups(
    entries: DataFrame, num_blocks: int, schema: str
) -> DataFrame:
    """Bundle groups that fit in one row, splitting them by block locally within each task."""
    group_lists = _collect_lists(
        entries.withColumn("block", _item_block_id(num_blocks)), "group"
    ).where("size(item) > 1")
    return group_lists.drop("group").mapInArrow(
        partial(overlap_tiles.bundle_groups, num_blocks), schema
    )


def _bundle_wide_groups(entries: DataFrame, num_blocks: int, schema: str) -> DataFrame:
    """Bundle wide groups by self-joining their per-block lists, never collecting a whole group."""
    block_lists = materialize(
        _collect_lists(
            entries.withColumn("block", _item_block_id(num_blocks)), "group", "block"
        )
    )
    other_lists = block_lists.toDF(
        "group", *(f"other_{name}" for name in block_lists.columns[1:])
    )
    block_pairs = balanced_join(block_lists, other_lists, "group").where(
        "block <= other_block"
    )
    return block_pairs.drop("group").mapInArrow(overlap_tiles.bundle_parts, schema)


def _select_deferred_groups(
    wide_groups: DataFrame, size_counts: dict[int, int], min_common: int
) -> list[Row]:
    """Select the widest groups to defer (fewer than ``min_common``), if that saves enough terms."""
    max_deferred = min(min_common - 1, _MAX_DEFERRED_GROUPS)
    widest = (
        wide_groups.orderBy(desc("size"), "group").take(max_deferred)
        if max_deferred > 0
        else []
    )
    total_terms = sum(count * size**2 for size, count in size_counts.items())
    return (
        widest
        if sum(row.size**2 for row in widest)
        > _MIN_DEFERRED_TERM_FRACTION * total_terms
        else []
    )


def _compute_item_stats(
    entries: DataFrame,
    group_sizes: DataFrame,
    deferred: list[Row],
    min_common: int,
    cosine: bool,
) -> DataFrame:
    """Compute ``norm`` and deferred weights ``aside_<n>`` (NaN if absent) for frequent items."""
    weight = col("weight") if "weight" in entries.columns else lit(1.0)
    norm = sqrt(F.sum(weight * weight)) if cosine else lit(1.0)
    agg_exprs = [norm.alias("norm")] if cosine else []
    if deferred:
        group_indices = [(row.group, n) for n, row in enumerate(deferred)]
        entries = entries.join(
            to_broadcast_table(group_sizes.toDF("group", "n"), group_indices),
            "group",
            "left",
        )
    for n in range(len(deferred)):
        group_weight = F.max(when(col("n") == n, weight)) / norm
        agg_exprs.append(coalesce(group_weight, lit(math.nan)).alias(f"aside_{n}"))
    item_stats = entries.groupBy("item").agg(F.count("*").alias("groups"), *agg_exprs)
    return item_stats.where(col("groups") >= min_common).drop("groups")


def _replicate_items_to_tiles(items: DataFrame, num_blocks: int) -> DataFrame:
    """Pack each block's items into a few array rows and replicate them to all of its tiles."""
    item_lists = _collect_lists(
        items.withColumn("part", _item_block_id(_ITEM_ROWS_PER_BLOCK * num_blocks)),
        "part",
    )
    replicated_df = item_lists.withColumn(
        "other_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    block_pair = (col("part") % num_blocks, col("other_block"))
    lower = least(*block_pair)
    upper = greatest(*block_pair)
    return replicated_df.select(
        (shiftright(upper * (upper + 1), 1) + lower).alias("tile"),
        F.slice("item", 1, 0).alias("other_item"),
        *items.columns,
    )


def symmetrise_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each unordered pair in both directions, in a single pass."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *other_cols
    )
