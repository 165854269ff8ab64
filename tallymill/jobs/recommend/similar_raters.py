"""Find users with similar sets of rated movies, using MinHash LSH and exact verification.

The probability that two sets have the same MinHash equals their Jaccard similarity. Users become a
candidate pair when all hashes in some band match, so dissimilar users are almost never compared.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from tallymill.jobs.ratings.records import get_seen_movies
from tallymill.operators.joins import balanced_join, lookup_join
from tallymill.operators.overlaps import item_overlaps
from tallymill.operators.skew import apply_per_group
from tallymill.plans.workspace import materialize

# Hashes per LSH band. Unrelated users, about 5% similar because of popular movies, collide in a
# band with probability 3e-7. Longer bands reduce false positives, but more bands are then needed.
BAND_LENGTH = 5


def compute_band_count(length: int, threshold: float, miss_rate: float) -> int:
    """Return the number of bands needed to cap false negatives at ``threshold`` to ``miss_rate``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**length)))


def _assign_lsh_buckets(bands: int, length: int, seen: DataFrame) -> DataFrame:
    """Hash each user's MinHash signature into one ``bucket`` per band."""
    min_hashes = (
        F.min(xxhash64("movie_id", "band", lit(hash_index)))
        for hash_index in range(length)
    )
    return (
        seen.withColumn("band", explode(sequence(lit(1), lit(bands))))
        .groupBy("user_id", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
    )


def _count_common_movies(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Count ``common_movies`` with joins, so that no user's movie set has to fit in one row."""
    user_a_movies = balanced_join(candidates, seen.toDF("user_a", "movie_id"), "user_a")
    common_movies = user_a_movies.join(
        seen.toDF("user_b", "movie_id"), ["user_b", "movie_id"], "semi"
    )
    return common_movies.groupBy(*candidates.columns).agg(
        count("*").alias("common_movies")
    )


def find_similar_raters(
    ratings: DataFrame,
    threshold: float = 0.6,
    min_movies: int = 20,
    miss_rate: float = 0.01,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Find user pairs whose movie sets have a Jaccard similarity of at least ``threshold``.

    Only users with at least ``min_movies`` movies are compared. There are no false positives, and
    the reported values are exact. The false negative probability is at most ``miss_rate``, and far
    lower well above the threshold. Whether a pair is found does not depend on any other users.
    """
    seen = materialize(get_seen_movies(ratings))
    set_sizes = materialize(
        seen.groupBy("user_id").count().where(col("count") >= min_movies)
    )
    seen = materialize(lookup_join(seen, set_sizes, "user_id", "semi"))
    bands = compute_band_count(band_length, threshold, miss_rate)
    buckets = materialize(
        apply_per_group(
            seen, "user_id", partial(_assign_lsh_buckets, bands, band_length)
        )
    )
    candidates = item_overlaps(buckets, "bucket", "user_id", min_common=1)
    candidates = candidates.selectExpr("item AS user_a", "other_item AS user_b")
    for user_col, size_col in (("user_a", "size_a"), ("user_b", "size_b")):
        candidates = lookup_join(
            candidates, set_sizes.toDF(user_col, size_col), user_col
        )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    overlaps = _count_common_movies(
        materialize(candidates.where(size_ratio >= threshold)), seen
    )
    pairs = overlaps.selectExpr(
        "user_a",
        "user_b",
        "common_movies",
        "common_movies / (size_a + size_b - common_movies) AS similarity",
    )
    return pairs.where(col("similarity") >= threshold)
