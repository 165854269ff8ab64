"""Jaccard similarity self-join on documents' word n-gram sets, using MinHash LSH.

1. Identical texts are deduplicated, and each distinct text takes its smallest ``doc_id`` as its id.
2. Only ids are shuffled on the band hashes. A bucket's *anchor* (the ``home`` column) is its
   smallest id. Near-duplicates share most of their buckets and anchors, so a text is shuffled once
   per anchor instead of once per band.
3. The texts of a hot anchor are split into blocks of bounded size. Each pair of blocks forms a
   *tile*, which any task can process. Pairs that are provably linked or provably unlinked skip
   the tiles (see ``jaccard_crowds``).
4. A tile verifies its candidates on their full n-gram sets. It emits each member's link count and
   one edge that preserves connectivity, so pairs are only materialised on request.

A ``doc_id`` identifies one document: duplicate rows count once, and if an id has different texts,
the one with the smallest SHA-256 is used. A row without an id falls back to a text hash above
2**62, so it ranks last. Texts are tokenised by ``split_normalised_words``. A text with no words,
such as a null or empty one, is linked only to identical texts. Long texts are compared in full, and
empty input produces no rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallymill.jobs.graphs.components import find_connected_components
from tallymill.llm import jaccard_tiles
from tallymill.llm.arrays import sizes_to_bounds
from tallymill.llm.jaccard_crowds import HotBucketGroups
from tallymill.llm.jaccard_tiles import MEMBER_COLUMNS, LINK_COUNT_SCHEMA, TILE_COLUMNS
from tallymill.llm.minhash import Banding, band_hashes, gram_hashes
from tallymill.llm.storage import settle
from tallymill.llm.texts import Texts, map_text_batches, text_bytes
from tallymill.operators.joins import counted_join, lookup_join
from tallymill.plans.sizing import estimate_partition_count
from tallymill.sources.tables import literal_table

# Selects subsets of hot bucket groups whose pairs skip verification, as ``LINK_COUNT_SCHEMA`` rows.
_Shortcut = Callable[[HotBucketGroups], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria, target recall and block sizes for the similarity join.

    Attributes:
        threshold: the minimum Jaccard similarity of two sets of ``gram_words``-word n-grams.
        recall: the fraction of pairs exactly at the threshold that are found. More similar pairs
            are missed far less often, and no pair below the threshold is ever reported.
        most_hashes: the maximum number of MinHash values computed per text.
        block_texts, block_bytes: the approximate size of a block (one side of a tile).
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 192
    block_texts: int = 512
    block_bytes: int = 2**22

    @property
    def banding(self) -> Banding:
        """The number of bands and rows needed to reach the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.most_hashes)


def _text_digest(text_col: str = "text") -> Column:
    return unhex(sha2(text_bytes(text_col), 256))


def _doc_id_or_fallback() -> Column:
    fallback_id = shiftrightunsigned(xxhash64(text_bytes()), 2) + 2**62
    return coalesce(col("doc_id").cast("bigint"), fallback_id).alias("name")


def _compute_minhash_bands(gram_words: int, banding: Banding, texts: Texts) -> dict:
    ngrams, bounds = gram_hashes(texts, gram_words)
    has_words = np.diff(bounds) > 0
    hashes = band_hashes(ngrams, bounds[:-1][has_words], banding)
    return {
        "bands": pa.ListArray.from_arrays(
            sizes_to_bounds(has_words * banding.bands), hashes.ravel()
        )
    }


def _deduplicate_texts(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's text ``digest``, and each distinct text's id, copy count and bands."""
    minhash_fn = partial(_compute_minhash_bands, config.gram_words, config.banding)
    text_struct = struct(
        _text_digest().alias("digest"),
        octet_length(text_bytes()).alias("n_bytes"),
        map_text_batches(minhash_fn, "bands array<bigint>")["bands"].alias("bands"),
    )
    by_id = documents.select(
        "doc_id", _doc_id_or_fallback(), text_struct.alias("text")
    ).groupBy("doc_id", "name")
    deduplicated = by_id.agg(count("*").alias("n_rows"), F.min("text").alias("text"))
    unique_docs = settle(deduplicated.select("doc_id", "name", "n_rows", "text.*"))
    texts = unique_docs.groupBy("digest").agg(
        F.min("name").alias("text_id"),
        count("*").alias("copies"),
        F.max("n_rows").alias("n_rows"),
        first("n_bytes").alias("n_bytes"),
        first("bands").alias("bands"),
    )
    return unique_docs.select("doc_id", "name", "n_rows", "digest"), settle(texts)


def _assign_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per text and anchor, with a bitmask of its bands and its block ``weight``.

    ``company`` is the total size of those bands' buckets.
    """
    min_weight = math.ceil(config.block_bytes / config.block_texts)
    weight = expr(
        f"least(greatest(n_bytes, {min_weight}), {config.block_bytes}) AS weight"
    )
    band_rows = texts.select(
        "text_id", weight, posexplode("bands").alias("band", "bucket")
    )
    buckets = band_rows.groupBy("bucket").agg(
        F.min("text_id").alias("home"), count("*").alias("n")
    )
    collisions = counted_join(band_rows, settle(buckets.where("n > 1")), "bucket", "n")
    band_mask = expr("bit_or(shiftleft(1L, band))").alias("home_bands")
    by_assignment = collisions.groupBy("home", "text_id", "weight")
    return settle(by_assignment.agg(band_mask, F.sum("n").alias("company")))


def _find_hot_buckets(assignments: DataFrame, block_bytes: int) -> DataFrame:
    """Find anchors that exceed one block, picking the text with the most collisions as ``hub``.

    The anchors of a page's near-duplicates therefore share a hub: the most representative copy.
    """
    anchor_loads = assignments.groupBy("home").agg(
        F.sum("weight").alias("load"), count("*").alias("n")
    )
    hot_anchors = settle(anchor_loads.where(col("load") > block_bytes))
    by_text = counted_join(assignments, hot_anchors, "home", "n", "semi").groupBy(
        "text_id"
    )
    text_stats = by_text.agg(
        F.sum("company").alias("company"), collect_list("home").alias("homes")
    )
    hub_candidates = text_stats.selectExpr(
        "explode(homes) AS home", "(company, text_id) AS hub"
    )
    return settle(
        hub_candidates.groupBy("home").agg(
            F.max("hub").alias("hub"), count("*").alias("n")
        )
    )


def _build_routes(assignments: DataFrame, block_bytes: int) -> DataFrame:
    """Collect each text's assignments (``visits``, at most one per band) and top hub (``crowd``)."""
    with_hubs = counted_join(
        assignments, _find_hot_buckets(assignments, block_bytes), "home", "n", "left"
    )
    return with_hubs.groupBy("text_id").agg(
        expr(
            "collect_list((home, home_bands, weight, hub IS NOT NULL AS crowded)) AS visits"
        ),
        F.max("hub")["text_id"].alias("crowd"),
    )


def _select_candidates(
    documents: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the texts that share a bucket with another text, with their routes and ``content``."""
    routes = _build_routes(_assign_buckets(texts, config), config.block_bytes)
    routed_texts = settle(texts.join(routes, "text_id"))
    contents = documents.select(_doc_id_or_fallback().alias("text_id"), "text")
    matched = contents.join(routed_texts, "text_id").where(
        _text_digest() == col("digest")
    )
    # Spark splits a skewed join only if nothing downstream relies on its partitioning.
    candidates = settle(
        matched.select(
            *routes.columns, "copies", "bands", text_bytes().alias("content")
        )
    )
    has_duplicates = not routed_texts.where("n_rows > 1").isEmpty()
    return (
        settle(candidates.dropDuplicates(["text_id"])) if has_duplicates else candidates
    )


def _assign_blocks(
    assignments: DataFrame, cores: DataFrame, block_bytes: int
) -> DataFrame:
    """Give each assignment a ``block``, to be compared with blocks 0 to ``meets - 1``.

    A hot anchor's heaviest core gets its own trailing blocks, which need not be compared with each
    other.
    """
    assignments = assignments.join(cores.drop("links"), "text_id", "left")
    root_loads = assignments.groupBy("home", "root").agg(
        expr("sum(weight) load"), expr("count(*) n")
    )
    core_load = when(col("root").isNotNull(), col("load")).otherwise(0)
    layouts = root_loads.groupBy("home").agg(
        F.max(struct(core_load, "root"))["root"].alias("main_root"),
        ceil(F.max(core_load) / block_bytes).alias("core_blocks"),
        ceil((F.sum("load") - F.max(core_load)) / block_bytes).alias("loose_blocks"),
        F.sum("n").alias("n"),
        F.sum("load").alias("load"),
    )
    hot_layouts = settle(layouts.where(col("load") > block_bytes))
    with_layouts = counted_join(assignments, hot_layouts, "home", "n", "left")
    return with_layouts.fillna({"core_blocks": 0, "loose_blocks": 1}).selectExpr(
        "text_id",
        "home",
        "home_bands",
        "coalesce(root, text_id) AS core",
        "IF(root = main_root, loose_blocks + pmod(xxhash64(text_id), core_blocks), "
        "pmod(xxhash64(text_id), loose_blocks)) AS block",
        "IF(root = main_root, 0, core_blocks) + loose_blocks AS meets",
    )


def _assign_candidate_blocks(
    candidates: DataFrame, config: SimilarityConfig, shortcut: _Shortcut | None
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments to verify, with texts and blocks, and the cores used for pruning."""
    hot_texts = candidates.where("crowd IS NOT NULL")
    other_texts = candidates.where("crowd IS NULL")
    single_tile_rows = other_texts.selectExpr(
        "*", "inline(visits)", "text_id core", "0L block", "1L meets"
    )
    cores = literal_table(candidates.sparkSession, [], LINK_COUNT_SCHEMA)
    if hot_texts.isEmpty():
        return single_tile_rows, cores
    hot_groups = HotBucketGroups(hot_texts, config.gram_words, config.threshold)
    if shortcut:
        cores = shortcut(hot_groups)
    flagged = hot_texts.join(
        hot_groups.loners().withColumn("alone", lit(True)), "text_id", "left"
    )
    # Outside hot buckets, an isolated text may still match texts it was not checked against.
    assignments = flagged.selectExpr("text_id", "alone", "inline(visits)")
    blocks = _assign_blocks(
        assignments.where("alone IS NULL OR NOT crowded"), cores, config.block_bytes
    )
    block_members = hot_texts.join(blocks.where("meets > 0"), "text_id")
    return block_members.unionByName(single_tile_rows.drop("weight", "crowded")), cores


def _build_tiles(block_members: DataFrame, num_partitions: int) -> DataFrame:
    """Return the members of all tiles with their texts, sorted by tile within each partition."""
    return (
        block_members.withColumn("other_block", expr("explode(sequence(0, meets - 1))"))
        .withColumn("low_block", least("block", "other_block"))
        .withColumn("high_block", greatest("block", "other_block"))
        .select(*TILE_COLUMNS, *MEMBER_COLUMNS, "bands", "content")
        .repartition(num_partitions, *TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS)
    )


def _cluster_texts(
    documents: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    shortcut: _Shortcut,
) -> DataFrame:
    """Return each distinct text with its ``class_id`` and number of ``links`` found to others."""
    candidates = _select_candidates(documents, texts, config)
    block_members, cores = _assign_candidate_blocks(candidates, config, shortcut)
    count_links_fn = partial(
        jaccard_tiles.tally_links, config.gram_words, config.threshold
    )
    tiles = _build_tiles(block_members, estimate_partition_count(candidates))
    link_counts = tiles.mapInArrow(count_links_fn, LINK_COUNT_SCHEMA).unionByName(cores)
    linked_texts = settle(
        link_counts.groupBy("text_id").agg(
            F.sum("links").alias("links"),
            F.min("root").alias("node"),
            collect_set("root").alias("roots"),
        )
    )
    # Most clusters fit in one tile, so only roots that differ across tiles enter the graph.
    edges = linked_texts.select(
        col("node").alias("source"), explode("roots").alias("target")
    )
    cross_tile_edges = edges.where("source <> target").distinct()
    components = settle(
        find_connected_components(cross_tile_edges).select("node", "component")
    )
    clusters = lookup_join(linked_texts.drop("roots"), components, "node", "left")
    return settle(
        texts.join(clusters, "text_id", "left").selectExpr(
            "digest",
            "text_id",
            "copies",
            "coalesce(component, node, text_id) AS class_id",
            "coalesce(links, 0) AS links",
        )
    )


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig, shortcut: _Shortcut
) -> DataFrame:
    doc_digests, texts = _deduplicate_texts(documents, config)
    clusters = _cluster_texts(documents, texts, config, shortcut)
    return counted_join(doc_digests, clusters, "digest", "copies")


def similarity_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its cluster (connected component of similar documents).

    ``class_id`` is the smallest ``doc_id`` in the cluster. ``n_links`` counts the other documents
    whose similarity to this one meets the threshold, including exact duplicates. ``text_id`` is the
    smallest ``doc_id`` with identical text.
    """
    return _cluster_documents(documents, config, HotBucketGroups.cores).selectExpr(
        "doc_id", "class_id", "links + copies - 1 AS n_links", "text_id"
    )


def similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts once (``doc_id < other_id``) with its ``jaccard``.

    A text is identified by its smallest ``doc_id``. The output is quadratic in cluster size, so
    prefer ``similarity_classes`` when the pairs themselves are not needed.
    """
    _, texts = _deduplicate_texts(documents, config)
    list_pairs_fn = partial(
        jaccard_tiles.list_pairs, config.gram_words, config.threshold
    )
    candidates = _select_candidates(documents, texts, config)
    block_members, _ = _assign_candidate_blocks(candidates, config, shortcut=None)
    return _build_tiles(block_members, estimate_partition_count(candidates)).mapInArrow(
        list_pairs_fn, jaccard_tiles.PAIR_SCHEMA
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest ``doc_id``, preserving all columns."""
    clustered = _cluster_documents(documents, config, HotBucketGroups.stars)
    duplicates = clustered.where("name <> class_id OR n_rows > 1")
    duplicate_keys = settle(
        duplicates.selectExpr("name", "digest", "name = class_id AS stays")
    )
    keyed_rows = documents.select(_doc_id_or_fallback(), struct("*").alias("row"))
    unique_rows = keyed_rows.join(duplicate_keys.select("name"), "name", "anti").select(
        "row.*"
    )
    repeated_canonical_keys = duplicate_keys.where("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_rows
    canonical_rows = settle(
        keyed_rows.join(repeated_canonical_keys, "name").where(
            _text_digest("row.text") == col("digest")
        )
    )
    return unique_rows.union(canonical_rows.dropDuplicates(["name"]).select("row.*"))
