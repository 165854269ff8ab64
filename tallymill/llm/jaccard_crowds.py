"""Resolve most pairs in a hot bucket group of similar texts without pairwise comparison.

A group's *consensus set* C holds the n-grams found in a majority of a small sample of its texts,
and its *hub* is its most representative text. These choices only affect how many pairs the tiles
must verify. The three rules below hold for any choice, and take time linear in the group's size.

* If two texts are missing ``a`` and ``b`` n-grams of C and have ``e`` and ``f`` extra ones, their
  similarity is at least ``(|C| - a - b) / (|C| + e + f)``. Texts that use at most half of the slack
  in that bound form a clique, the *core*, whose links can be counted without verification.
* Texts linked to the hub belong to one cluster, regardless of their similarity to each other. They
  form the *star*, which is larger than the core and suffices when link counts are not needed.
* A text's overlap is bounded by how many of its n-grams occur in other texts. If too few do to
  reach the threshold, it is *isolated*. Pages that share only a long footer are all isolated.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from tallymill.llm.minhash import gram_sets
from tallymill.llm.storage import settle
from tallymill.llm.texts import Texts, map_text_batches
from tallymill.operators.joins import counted_join, lookup_join
from tallymill.operators.ranking import top_per_group

_CONSENSUS_SAMPLE_SIZE = 9
_CONSENSUS_SCHEMA = "grams array<bigint>"


def _compute_consensus(gram_words: int, _: Texts, voters: pa.ListArray) -> dict:
    def find_majority_ngrams(contents: list[bytes]) -> np.ndarray:
        all_ngrams = np.concatenate(gram_sets(Texts.of(contents), gram_words))
        ngrams, counts = np.unique(all_ngrams, return_counts=True)
        return ngrams[2 * counts > len(contents)].view(np.int64)

    return {"grams": list(map(find_majority_ngrams, voters.to_pylist()))}


def _diff_from_consensus(
    gram_words: int, texts: Texts, patterns: pa.ListArray
) -> Iterator[tuple]:
    """Yield each text's n-gram count and its n-grams that are not in its reference set."""
    for ngrams, reference in zip(gram_sets(texts, gram_words), patterns):
        extra_ngrams = np.setdiff1d(
            ngrams.view(np.int64), reference.values.to_numpy(), assume_unique=True
        )
        yield len(ngrams), extra_ngrams


def _list_extra_ngrams(gram_words: int, texts: Texts, patterns: pa.ListArray) -> dict:
    sizes, extra_ngrams = zip(*_diff_from_consensus(gram_words, texts, patterns))
    return {"size": sizes, "others": extra_ngrams}


def _count_ngram_differences(
    gram_words: int, texts: Texts, patterns: pa.ListArray
) -> dict:
    sizes, extra_ngrams = zip(*_diff_from_consensus(gram_words, texts, patterns))
    extra_counts = list(map(len, extra_ngrams))
    ref_sizes = patterns.value_lengths().to_numpy()
    return {
        "wanted": ref_sizes,
        "lacking": ref_sizes - np.subtract(sizes, extra_counts),
        "others": extra_counts,
    }


class HotBucketGroups:
    """All texts that fall in a hot bucket, grouped by hub.

    Args:
        members: ``text_id``, ``copies``, ``content`` and ``crowd`` (the id of the text's hub).
    """

    def __init__(self, members: DataFrame, gram_words: int, threshold: float):
        self._members = members.select("crowd", "text_id", "copies", "content")
        self._gram_words = gram_words
        self._threshold = threshold

    def cores(self) -> DataFrame:
        """Return each core member's ``text_id``, ``root`` (minimum id) and in-core ``links``."""
        core_members = self._groups(
            self._centres, "(wanted - 2 * lacking) / (wanted + 2 * others)"
        )
        return settle(
            core_members.selectExpr("text_id", "root", "documents - copies AS links")
        )

    def stars(self) -> DataFrame:
        """Return each star member's ``text_id``, ``root`` (minimum id) and null ``links``."""
        hub_ids = settle(self._members.select("crowd").distinct())
        contents = self._members.select(col("text_id").alias("crowd"), "content")
        hub_ngrams = self._patterns(contents.join(hub_ids, "crowd", "semi"))
        star_members = self._groups(
            hub_ngrams, "(wanted - lacking) / (wanted + others)"
        )
        return settle(
            star_members.selectExpr("text_id", "root", "bigint(NULL) AS links")
        )

    def loners(self) -> DataFrame:
        """Return the ``text_id`` of isolated texts, which cannot link to a member of any group."""
        diffs = self._compared(
            self._centres, _list_extra_ngrams, "size int, others array<bigint>"
        )
        # A plain explode adds a filter that repeats the comparison in a second Python worker.
        exploded = diffs.select(
            "text_id", "size", explode_outer("others").alias("gram")
        )
        extra_ngrams = exploded.where("gram IS NOT NULL")
        # Shuffle consensus n-grams once per group instead of once per member that contains them.
        consensus_ngrams = self._centres.select(explode("grams").alias("gram"))
        by_ngram = extra_ngrams.unionByName(
            consensus_ngrams, allowMissingColumns=True
        ).groupBy("gram")
        ngram_counts = by_ngram.agg(
            count("*").alias("n"),
            F.min("text_id").alias("text_id"),
            F.min("size").alias("size"),
        )
        unshared_counts = (
            ngram_counts.where("n = 1 AND text_id IS NOT NULL")
            .groupBy("text_id", "size")
            .count()
        )
        isolated = unshared_counts.where(
            expr("(size - count) / size") < self._threshold
        )
        return settle(isolated.select("text_id"))

    @cached_property
    def _centres(self) -> DataFrame:
        sample_order = [xxhash64("text_id"), "text_id"]
        return self._patterns(
            top_per_group(
                self._members, ["crowd"], sample_order, _CONSENSUS_SAMPLE_SIZE
            )
        )

    def _patterns(self, voters: DataFrame) -> DataFrame:
        """Return the ``grams`` found in a majority of each group's sampled texts."""
        samples = voters.groupBy("crowd").agg(collect_list("content").alias("voters"))
        consensus_fn = partial(_compute_consensus, self._gram_words)
        consensus_col = map_text_batches(
            consensus_fn, _CONSENSUS_SCHEMA, "voters", content=lit(b"")
        )
        return settle(samples.select("crowd", consensus_col["grams"].alias("grams")))

    def _compared(
        self, patterns: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply ``compare_fn`` to each member's text and its group's reference n-grams."""
        compare_fn = partial(compare_fn, self._gram_words)
        diff_col = map_text_batches(compare_fn, schema, "grams", content=col("content"))
        diffs = lookup_join(self._members, patterns, "crowd").withColumn(
            "found", diff_col
        )
        return diffs.select("crowd", "text_id", "copies", "found.*")

    def _groups(self, patterns: DataFrame, similarity_expr: str) -> DataFrame:
        """Filter to members whose similarity meets the threshold and add their per-group totals."""
        schema = "wanted bigint, lacking bigint, others bigint"
        diffs = settle(self._compared(patterns, _count_ngram_differences, schema))
        similar_members = diffs.where(expr(similarity_expr) >= self._threshold)
        totals = similar_members.groupBy("crowd").agg(
            F.min("text_id").alias("root"),
            F.sum("copies").alias("documents"),
            count("*").alias("n"),
        )
        return counted_join(similar_members, settle(totals), "crowd", "n")
