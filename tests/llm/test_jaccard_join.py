"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallymill.llm.jaccard_crowds import HotBucketGroups
from tallymill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tallymill.llm.minhash import Banding, band_hashes
from tallymill.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    plain_words,
    generate_text,
    sample_rows,
    sha256,
)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def build_corpus():
    edit_chain = [generate_text("chain", 100)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    unique_words = [f"w{i}" for i in range(14)]
    texts = [
        *(
            apply_random_edits(generate_text("crowd", 150), seed, 1 + seed % 3)
            for seed in range(60)
        ),
        *[generate_text("crowd", 150)] * 30,
        *edit_chain,
        *(generate_text(seed, 80) for seed in range(20)),
        *(" ".join(unique_words[:size]) for size in (14, 12, 11)),
        "Two words",
        "two, WORDS!",
        apply_random_edits(generate_text("long", 100_000), 1, 50),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text("crowd", 151)),
        (None, None),
        *edge_case_rows(),
    ]


def to_doc_key(doc_id, text):
    surrogate_key = 2**62 + xxhash.xxh64_intdigest((text or "").encode(), seed=42) // 4
    return surrogate_key if doc_id is None else doc_id


def to_doc_id(doc_key):
    return doc_key if doc_key < 2**62 else None


def reference_similar_pairs(rows):
    """Return the canonical text per document key and the Jaccard similarity of each matching pair."""
    sorted_rows = sorted(rows, key=lambda row: sha256(row[1] or ""), reverse=True)
    texts = {to_doc_key(doc_id, text): text for doc_id, text in sorted_rows}
    inverted_index, set_sizes = defaultdict(list), {}
    for doc_key, text in sorted(texts.items()):
        words = plain_words(text)
        shingles = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        shingles = shingles if words else {text or ""}
        set_sizes[doc_key] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_key)
    overlaps = Counter(
        pair
        for doc_keys in inverted_index.values()
        for pair in combinations(doc_keys, 2)
    )
    jaccard = {
        (a, b): n / (set_sizes[a] + set_sizes[b] - n) for (a, b), n in overlaps.items()
    }
    return texts, {pair: score for pair, score in jaccard.items() if score >= 0.8}


def reference_clusters(rows):
    texts, pairs = reference_similar_pairs(rows)
    cluster_ids = {doc_key: doc_key for doc_key in texts}
    degrees = Counter(sum(pairs, ()))
    while any(cluster_ids[left] != cluster_ids[right] for left, right in pairs):
        for left, right in pairs:
            cluster_ids[left] = cluster_ids[right] = min(
                cluster_ids[left], cluster_ids[right]
            )
    return [
        (to_doc_id(doc_key), cluster_ids[doc_key], degrees[doc_key])
        for doc_key in texts
    ]


def test_banding_uses_longest_bands_that_meet_target_recall():
    assert SimilarityConfig().banding == Banding(bands=31, rows=6)
    assert Banding(31, 6).recall(0.8) >= 0.9999 > Banding(30, 6).recall(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, most_hashes=16)


def test_band_collision_rate_matches_theoretical_recall():
    banding = Banding(bands=4, rows=6)
    shingles = np.random.default_rng(0).integers(
        2**64, size=(4_000, 100), dtype=np.uint64
    )
    starts = 90 * np.arange(len(shingles))
    left, right = (
        band_hashes(s.ravel(), starts, banding)
        for s in (shingles[:, :90], shingles[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_clusters_and_degrees_match_reference_with_tiled_hot_buckets(
    spark, as_if_large
):
    result_df = similarity_classes(
        documents(spark, build_corpus()), SimilarityConfig(block_texts=8)
    )
    assert to_multiset(result_df.drop("text_id")) == to_multiset(
        reference_clusters(build_corpus())
    )


def test_near_duplicates_in_hot_bucket_form_one_clique(spark):
    rows = [
        (n, apply_random_edits(generate_text("crowd", 150), n, 1 if n < 300 else 3))
        for n in range(310)
    ]
    members_df = documents(spark, rows).selectExpr(
        "doc_id AS text_id", "2L AS copies", "binary(text) AS content", "0L AS crowd"
    )
    clique_rows = (
        HotBucketGroups(members_df, gram_words=5, threshold=0.8).cores().collect()
    )
    ids = sorted(row.text_id for row in clique_rows)
    assert ids[:300] == list(range(300)) and len(ids) < 310
    assert set(combinations(ids, 2)) <= set(reference_similar_pairs(rows)[1])
    assert {(row.root, row.links) for row in clique_rows} == {(0, 2 * len(ids) - 2)}


def build_borderline_cluster():
    """Build a page, variants above and below the threshold, and pages that share only a footer."""
    page = generate_text("crowd", 150)
    footer = generate_text("footer", 100)
    pages_with_footer = [f"{generate_text(seed, 40)} {footer}" for seed in range(60)]
    dissimilar_variant = apply_random_edits(page, "far", 8)
    texts = [
        page,
        *(apply_random_edits(page, seed, 1 + seed % 9) for seed in range(120)),
        *pages_with_footer,
        apply_random_edits(pages_with_footer[0], 0, 1),
        dissimilar_variant,
        apply_random_edits(dissimilar_variant, "farther", 1),
    ]
    return list(enumerate(texts))


def make_crowds(spark, rows, hub):
    members_df = documents(spark, rows).selectExpr(
        "doc_id AS text_id",
        "1L AS copies",
        "binary(text) AS content",
        f"{hub} AS crowd",
    )
    return HotBucketGroups(members_df, gram_words=5, threshold=0.8)


def test_star_contains_hub_and_all_its_neighbours(spark):
    neighbours = {
        right
        for left, right in reference_similar_pairs(build_borderline_cluster())[1]
        if left == 0
    }
    groups = make_crowds(spark, build_borderline_cluster(), hub="0L")
    assert to_multiset(groups.stars()) == to_multiset(
        [(text_id, 0, None) for text_id in {0, *neighbours}]
    )
    assert groups.cores().count() < len(neighbours) / 2


@pytest.mark.parametrize(
    "hub", ["IF(doc_id BETWEEN 121 AND 181, 121L, 0L)", "doc_id % 7"]
)
def test_isolated_texts_have_no_edges_regardless_of_grouping(spark, hub):
    isolated_ids = {
        row.text_id
        for row in make_crowds(spark, build_borderline_cluster(), hub)
        .loners()
        .collect()
    }
    assert not isolated_ids & set(
        sum(reference_similar_pairs(build_borderline_cluster())[1], ())
    )
    assert set(range(122, 181)) < isolated_ids


def test_text_exactly_at_threshold_is_not_isolated(spark):
    shared_words = [f"w{i}" for i in range(12)]
    rows = [(n, " ".join(shared_words + [f"own{n}"] * n)) for n in (0, 2, 3)]
    assert to_multiset(make_crowds(spark, rows, hub="0L").loners()) == to_multiset(
        [(3,)]
    )


def test_borderline_hot_buckets_preserve_all_edges_and_clusters(spark, as_if_large):
    docs_df = documents(spark, build_borderline_cluster())
    config = SimilarityConfig(block_texts=8)
    expected = reference_clusters(build_borderline_cluster())
    assert to_multiset(
        similarity_classes(docs_df, config).drop("text_id")
    ) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs_df, config).select("doc_id")
    assert to_multiset(deduped_df) == to_multiset(
        {(cluster_id,) for _, cluster_id, _ in expected}
    )


def test_pairs_are_emitted_once_with_exact_similarity(spark):
    texts, pairs = reference_similar_pairs(build_corpus())
    min_key_by_text = {
        text or "": doc_key for doc_key, text in sorted(texts.items(), reverse=True)
    }
    expected = [
        (*pair, score)
        for pair, score in pairs.items()
        if set(pair) <= {*min_key_by_text.values()}
    ]
    result_df = similar_pairs(
        documents(spark, build_corpus()), SimilarityConfig(block_texts=16)
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert 0.8 in pairs.values()


def test_keeps_one_row_per_cluster(spark):
    docs_df, (texts, _) = documents(spark, build_corpus()), reference_similar_pairs(
        build_corpus()
    )
    deduped_df = drop_near_duplicates(docs_df)
    cluster_ids = {
        cluster_id for _, cluster_id, _ in reference_clusters(build_corpus())
    }
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(to_doc_id(key), texts[key]) for key in cluster_ids]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input_and_null_text(spark, rows):
    assert to_multiset(
        similarity_classes(documents(spark, rows)).drop("text_id")
    ) == to_multiset(reference_clusters(rows))


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    expected = reference_clusters(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == to_multiset(
        expected
    )
