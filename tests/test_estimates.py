"""Check that sketches and samples stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallymill.jobs.matrices.queries import approx_matrix_product_size
from tallymill.jobs.matrices.sql import EXACT_PRODUCT_SIZE
from tallymill.jobs.movies.audience import estimate_audience_union, write_genre_audience
from tallymill.jobs.movies.sql import EXACT_GENRE_AUDIENCE, MOVIE_GENRES
from tallymill.jobs.products.queries import approx_price_quantiles
from tallymill.jobs.products.sql import WITH_RELATIONS
from tallymill.jobs.ratings.queries import rating_sample_per_movie
from tallymill.jobs.ratings.sql import VALID_RATINGS
from tallymill.jobs.recommend.queries import approx_similar_raters
from tallymill.jobs.recommend.similar_raters import (
    compute_band_count,
    find_similar_raters,
)
from tallymill.jobs.recommend.sql import ALL_SIMILAR_RATERS
from tallymill.jobs.words.queries import approx_frequent_words
from tallymill.jobs.words.sql import WORDS
from tallymill.jobs.words.statistics import find_frequent_words
from tallymill.sources.tables import read_tables
from tests.helpers import assert_same_rows, run_sql, make_table_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {row.word for row in estimates} >= {
        w for w, n in exact_counts.items() if n >= 0.002 * total
    }
    for word, occurrences, total_words in estimates:
        assert total_words == total
        assert (
            abs(occurrences - exact_counts[word]) <= 0.001 * total <= exact_counts[word]
        )


def test_frequent_words(spark, data_dir):
    exact_counts = dict(
        run_sql(data_dir, f"SELECT word, count(*) FROM ({WORDS}) GROUP BY word")
    )
    assert_frequent(approx_frequent_words(spark, data_dir).collect(), exact_counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 500 = 0 THEN 'just' WHEN id % 1010 = 1 THEN 'rare' ELSE string(id) END"
    lines_df = spark.range(0, 300_000, 1, 20).select(expr(word_expr).alias("line"))
    (row,) = find_frequent_words(lines_df).collect()
    assert (row.word, row.total_words) == ("just", 300_000)
    assert row.occurrences == pytest.approx(600, abs=300)


def test_audience_estimates_and_sketch_union(spark, data_dir, tmp_path):
    path = str(tmp_path / "sketches")
    rows = write_genre_audience(
        *read_tables(spark, data_dir, "movies", "ratings"), path
    ).collect()
    exact = {row[:3]: row[3] for row in run_sql(data_dir, EXACT_GENRE_AUDIENCE)}
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.05, abs=2)

    genre_filter = "genre IN ('Drama', 'Fantasy')"
    ((user_count,),) = run_sql(
        data_dir,
        f"""SELECT count(DISTINCT user_id) FROM ratings JOIN ({MOVIE_GENRES}) USING (movie_id)
            WHERE {genre_filter} AND rated_at IS NOT NULL""",
    )
    union_estimate = (
        spark.read.parquet(path)
        .where(genre_filter)
        .agg(estimate_audience_union())
        .first()
    )
    assert union_estimate.audience == pytest.approx(user_count, rel=0.05)


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for code, price in run_sql(
        data_dir, f"{WITH_RELATIONS} SELECT code, price FROM products"
    ):
        prices[code].append(price)
        prices[None].append(price)
    rows = approx_price_quantiles(spark, data_dir).collect()
    assert {row.code: row.price_count for row in rows} == {
        c: len(p) for c, p in prices.items()
    }
    for row in rows:
        group_prices = np.array(prices[row.code])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in group_prices
            assert (group_prices < estimate).mean() <= quantile + 0.005
            assert (group_prices <= estimate).mean() >= quantile - 0.005


def test_product_size(spark, data_dir):
    exact = {row[:2]: row[2] for row in run_sql(data_dir, EXACT_PRODUCT_SIZE)}
    estimates = {
        row[:2]: row[2] for row in approx_matrix_product_size(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.1, abs=1)


def test_rating_sample_has_no_temporal_bias(spark, data_dir):
    ratings_sql = f"SELECT movie_id, rated_at {VALID_RATINGS} AND rated_at IS NOT NULL"
    ratings = pd.DataFrame(
        run_sql(data_dir, ratings_sql), columns=["movie_id", "rated_at"]
    )
    timestamps = ratings.groupby("movie_id").rated_at
    ratings = ratings.assign(
        total=timestamps.transform("size"), place=timestamps.rank()
    )
    sample = rating_sample_per_movie(spark, data_dir).toPandas()
    assert (
        sample.groupby("movie_id").size().to_dict()
        == timestamps.size().clip(upper=20).to_dict()
    )
    assert sample.weight.sum() == pytest.approx(len(ratings))
    downsampled = sample.merge(ratings.drop_duplicates()).query("total > 20")
    percent_rank = (downsampled.place - 1) / (downsampled.total - 1)
    assert percent_rank.mean() == pytest.approx(0.5, abs=2 / len(downsampled) ** 0.5)


class TestSimilarRaters:
    def test_no_false_positives_and_high_recall(self, spark, sample_dir):
        exact_pairs = set(run_sql(sample_dir, ALL_SIMILAR_RATERS))
        approx_pairs = [
            tuple(row) for row in approx_similar_raters(spark, sample_dir).collect()
        ]
        assert set(approx_pairs) <= exact_pairs
        assert len(set(approx_pairs)) == len(approx_pairs) >= 0.9 * len(exact_pairs) > 0

    def test_identical_raters_and_threshold_boundaries(self, spark, as_if_large):
        user_movies = {user: range(20) for user in range(12)}
        user_movies |= {20: range(100, 120), 21: range(105, 125), 22: range(111, 131)}
        user_movies |= {30: range(200, 219), 31: range(200, 219), None: range(20)}
        rows = [
            (user, movie, None, None, None)
            for user in user_movies
            for movie in [*user_movies[user], None]
        ]
        pairs_df = find_similar_raters(
            make_table_df(spark, "ratings", rows * 2), miss_rate=1e-4
        )
        identical_pairs = [
            (user_a, user_b, 20, 1.0)
            for user_b in range(12)
            for user_a in range(user_b)
        ]
        assert_same_rows(pairs_df, [*identical_pairs, (20, 21, 15, 0.6)])

    @pytest.mark.parametrize("length", [3, 5, 7])
    def test_band_count_is_minimal_for_target_miss_rate(self, length):
        bands = compute_band_count(length, 0.6, 0.01)
        assert (1 - 0.6**length) ** bands <= 0.01 < (1 - 0.6**length) ** (bands - 1)

    def test_unrelated_users_do_not_affect_results(self, spark):
        def find_pairs(n_unrelated_users):
            users_df = spark.range(200 + n_unrelated_users).toDF("user_id")
            first_id_expr = (
                "IF(user_id < 200, user_id div 2 * 50 + user_id % 2 * 5, user_id * 50)"
            )
            movies_expr = (
                f"explode(sequence({first_id_expr}, {first_id_expr} + 19)) AS movie_id"
            )
            return set(
                find_similar_raters(
                    users_df.selectExpr("*", movies_expr), miss_rate=0.5
                ).collect()
            )

        baseline_pairs = find_pairs(0)
        assert 30 < len(baseline_pairs) < 70 and find_pairs(9_000) == baseline_pairs
