"""Test ML models for holdout accuracy, data leakage and persistence."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallymill.jobs.movies.classifier import predict_genre_scores
from tallymill.jobs.movies.queries import fantasy_tag_classifier
from tallymill.jobs.ratings.biases import backtest_rating_predictions
from tallymill.jobs.ratings.queries import (
    MODEL_CUTOFF,
    rating_bias_fit,
    rating_prediction_model,
)
from tallymill.jobs.ratings.sql import VALID_RATINGS
from tallymill.jobs.recommend.queries import learned_movie_recommendations
from tallymill.jobs.recommend.recommenders import (
    NextMovieModel,
    write_learned_recommendations,
)
from tallymill.jobs.trips.forecast import forecast_demand
from tallymill.jobs.trips.profiles import cluster_regions
from tallymill.jobs.trips.queries import FORECAST_START, trip_demand_forecast
from tallymill.jobs.trips.sql import DAILY_TRIPS
from tallymill.jobs.videos import queries as videos
from tallymill.jobs.videos.sql import LISTINGS
from tallymill.jobs.words.topics import learn_file_topics
from tallymill.plans.sizing import session_settings
from tallymill.sources.tables import literal_table, read_table
from tests.helpers import assert_same_rows, make_lines_df, run_sql, make_table_df

TIMED_RATINGS = f"{VALID_RATINGS} AND user_id IS NOT NULL AND rated_at"


def relative_rmse(rows, baseline):
    """Return the model's RMSE divided by the RMSE of a constant baseline prediction."""
    actual, predicted = np.array([(row.actual, row.predicted) for row in rows]).T
    return np.linalg.norm(actual - predicted) / np.linalg.norm(actual - baseline)


class TestRatingBiases:
    def test_fit_matches_pandas_reference(self, spark, awkward_dir, as_if_large):
        ratings_sql = (
            f"SELECT user_id, movie_id, rating {VALID_RATINGS} AND user_id IS NOT NULL"
        )
        ratings_pdf = pd.DataFrame(
            run_sql(awkward_dir, ratings_sql), columns=["user", "movie", "rating"]
        )
        global_mean = ratings_pdf.rating.mean()
        other_bias = 0.0
        fitted = {}
        for kind in ["movie", "user"] * 10:
            grouped_residuals = (ratings_pdf.rating - global_mean - other_bias).groupby(
                ratings_pdf[kind]
            )
            bias = grouped_residuals.sum() / (grouped_residuals.size() + 3)
            other_bias = ratings_pdf[kind].map(bias)
            fitted[kind] = zip(bias.index, grouped_residuals.size(), bias + global_mean)
        expected = [(kind, *row) for kind in fitted for row in fitted[kind]]
        assert_same_rows(rating_bias_fit(spark, awkward_dir), expected)

    def test_outperforms_mean_baseline(self, spark, sample_dir):
        rows = rating_prediction_model(spark, sample_dir).collect()
        holdout_sql = (
            f"SELECT user_id, movie_id, avg(rating) {TIMED_RATINGS} >= '{MODEL_CUTOFF}'"
        )
        assert_same_rows(
            [row[:3] for row in rows],
            run_sql(sample_dir, f"{holdout_sql} GROUP BY ALL"),
        )
        ((train_mean,),) = run_sql(
            sample_dir, f"SELECT avg(rating) {TIMED_RATINGS} < '{MODEL_CUTOFF}'"
        )
        assert relative_rmse(rows, train_mean) <= 0.8

    def test_holdout_ratings_do_not_leak(self, spark, awkward_dir, tmp_path):
        ratings_df = read_table(spark, awkward_dir, "ratings")
        flipped_rating = expr(f"if(rated_at >= '{MODEL_CUTOFF}', 5 - rating, rating)")
        predictions, flipped_predictions = (
            backtest_rating_predictions(df, tmp_path, MODEL_CUTOFF)
            .drop("actual")
            .collect()
            for df in (ratings_df, ratings_df.withColumn("rating", flipped_rating))
        )
        assert_same_rows(predictions, flipped_predictions)
        assert predictions and all(0 <= row.predicted <= 5 for row in predictions)


class TestNextMovies:
    def test_outperforms_popularity_baseline(self, spark, sample_dir):
        pairs_sql = f"SELECT DISTINCT user_id, movie_id {TIMED_RATINGS}"
        train_pairs = set(run_sql(sample_dir, f"{pairs_sql} < '{MODEL_CUTOFF}'"))
        holdout_pairs = set(run_sql(sample_dir, f"{pairs_sql} >= '{MODEL_CUTOFF}'"))
        rater_counts = Counter(movie for _, movie in train_pairs)
        popular_movies = sorted(
            rater_counts, key=lambda movie: (-rater_counts[movie], movie)
        )
        baseline_pairs = {
            pair
            for user in {user for user, _ in train_pairs}
            for pair in islice(
                ((user, m) for m in popular_movies if (user, m) not in train_pairs), 10
            )
        }
        rows = sorted(learned_movie_recommendations(spark, sample_dir).collect())
        recommended = {(row.user_id, row.movie_id) for row in rows}
        assert (
            len(recommended) == len(rows) == len(baseline_pairs)
            and not recommended & train_pairs
        )
        assert all(
            curr.place == 1 or curr.score <= prev.score
            for prev, curr in zip(rows, rows[1:])
        )
        assert len(recommended & holdout_pairs) > 1.3 * len(
            baseline_pairs & holdout_pairs
        )

    def test_fills_recommendations_until_candidates_are_exhausted(
        self, spark, tmp_path
    ):
        train_ts = datetime(2023, 1, 1)
        holdout_ts = datetime(2023, 12, 1)
        seen_by_user = {1: range(14), 2: range(11), 3: [13], None: [50]}
        rows = [
            (user, movie, 3.0, train_ts, train_ts)
            for user in seen_by_user
            for movie in seen_by_user[user]
        ]
        rows += [
            (3, 60, 3.0, holdout_ts, holdout_ts),
            (3, 61, 9.0, train_ts, train_ts),
            (4, 0, 3.0, None, holdout_ts),
        ]
        recommendations_df = write_learned_recommendations(
            make_table_df(spark, "ratings", rows),
            tmp_path / "model",
            tmp_path / "out",
            MODEL_CUTOFF,
        )
        expected = [(2, movie) for movie in (11, 12, 13)] + [
            (3, movie) for movie in range(10)
        ]
        assert_same_rows(recommendations_df.select("user_id", "movie_id"), expected)

    @staticmethod
    def ring_model(spark, num_movies=40):
        """Build a model where each movie's neighbours are the next three and popularity rank follows ID."""
        neighbours = [
            (m, (m + step) % num_movies, 1 / 2**step)
            for m in range(num_movies)
            for step in (1, 2, 3)
        ]
        popularity = [(m + 1, m, (num_movies - m) / 1024) for m in range(num_movies)]
        return NextMovieModel(
            literal_table(
                spark, neighbours, "movie_id bigint, neighbour bigint, score double"
            ),
            literal_table(
                spark, popularity, "rank bigint, movie_id bigint, score double"
            ),
        )

    def test_scoring_is_consistent_for_regular_and_heavy_users(
        self, spark, as_if_large
    ):
        model = self.ring_model(spark)
        neighbours = model.neighbours.collect()
        popularity = sorted(model.chart.collect())
        seen_by_user = {
            n: random.Random(n).sample(range(40), n) for n in (1, 2, 8, 9, 25, 38)
        }
        expected = []
        for user, movies in seen_by_user.items():
            scores = Counter(
                {row.movie_id: row.score for row in popularity[: len(movies) + 5]}
            )
            for row in neighbours:
                if row.movie_id in movies:
                    scores[row.neighbour] += row.score
            top_movies = sorted(
                set(scores) - set(movies), key=lambda m: (-scores[m], m)
            )[:5]
            expected += [
                (user, rank, m, scores[m]) for rank, m in enumerate(top_movies, 1)
            ]
        pairs = [(user, movie) for user in seen_by_user for movie in seen_by_user[user]]
        pairs = literal_table(spark, pairs, "user_id bigint, movie_id bigint")
        assert_same_rows(model.recommend(pairs, 5), expected)

    def test_scoring_shuffles_one_row_per_seen_movie(self, spark):
        def count_shuffle_records(node):
            metric = node.metrics().get("shuffleRecordsWritten")
            children = (node.children().apply(n) for n in range(node.children().size()))
            node_records = metric.get().value() if metric.isDefined() else 0
            return node_records + sum(map(count_shuffle_records, children))

        seen_df = spark.range(600).selectExpr(
            "id div 3 AS user_id", "id * 7 % 40 AS movie_id"
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            recommendations_df = self.ring_model(spark).recommend(seen_df)
            assert len(recommendations_df.collect()) == 200 * 10
            shuffle_records = count_shuffle_records(
                recommendations_df._jdf.queryExecution().executedPlan()
            )
        num_popular_candidates = 3 + 10
        assert 600 <= shuffle_records <= 600 + num_popular_candidates


class TestForecast:
    def test_outperforms_region_mean_baseline(self, spark, sample_dir):
        daily_trips = run_sql(sample_dir, DAILY_TRIPS)
        history = defaultdict(list)
        for region, day, trips in daily_trips:
            if day < FORECAST_START:
                history[region].append(trips)
        totals = {(region, day): trips for region, day, trips in daily_trips}
        days = [FORECAST_START + timedelta(days=n) for n in range(28)]
        regions = [region for region in history if len(history[region]) >= 28]
        expected = [
            (region, day, totals.get((region, day)))
            for region in regions
            for day in days
        ]
        rows = trip_demand_forecast(spark, sample_dir).collect()
        assert_same_rows([row[:3] for row in rows], expected)
        observed_rows = [row for row in rows if row.actual is not None]
        baseline_error = sum(
            abs(row.actual - np.mean(history[row.region_code])) for row in observed_rows
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in observed_rows)
            <= 0.6 * baseline_error
        )

    def test_ignores_outliers_and_future_data_and_is_non_negative(self, spark):
        start_date = date(2023, 12, 4)
        series = {
            "weekly": lambda n: 10**6 if n == -9 or n >= 0 else 100 + 50 * (n % 7 == 5),
            "negative": lambda n: -5,
            "idle": lambda n: 0,
            "weekdays only": lambda n: 70 if n % 7 < 5 else None,
        }
        reports = [
            (region, start_date + timedelta(days=n), None, trips_fn(n))
            for region, trips_fn in series.items()
            for n in range(-56, 7)
        ]
        forecast_df = forecast_demand(
            make_table_df(spark, "trip_reports", reports), start_date, horizon_days=7
        )
        expected_by_region = {
            "weekly": [100] * 5 + [150, 100],
            "weekdays only": [70] * 7,
        }
        expected = [
            (region, start_date + timedelta(days=n), float(trips))
            for region in series
            for n, trips in enumerate(expected_by_region.get(region, [0] * 7))
        ]
        assert_same_rows(forecast_df.drop("actual"), expected)


class TestRegionClusters:
    def test_clusters_are_compact_numbered_and_saved(self, spark, sample_dir, tmp_path):
        output_path = str(tmp_path / "groups")
        reports_df = read_table(spark, sample_dir, "trip_reports")
        rows = sorted(cluster_regions(reports_df, output_path).collect())
        daily_pdf = pd.DataFrame(
            run_sql(sample_dir, DAILY_TRIPS), columns=["region", "day", "trips"]
        )
        means_pdf = daily_pdf.pivot_table(
            "trips", "region", daily_pdf.day.map(date.weekday)
        )
        means_pdf = means_pdf[(means_pdf > 0).all(axis=1)]
        profiles_pdf = pd.DataFrame([row.profile for row in rows])
        assert [row.region_code for row in rows] == list(means_pdf.index)
        assert profiles_pdf.values == pytest.approx(
            means_pdf.div(means_pdf.sum(axis=1), axis=0).values
        )

        cluster_ids = [row.cluster_no for row in rows]
        assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]
        clusters = profiles_pdf.groupby(np.array(cluster_ids))
        within_cluster_sse = (
            (profiles_pdf - clusters.transform("mean")) ** 2
        ).values.sum()
        assert (
            within_cluster_sse
            <= 0.15 * ((profiles_pdf - profiles_pdf.mean()) ** 2).values.sum()
        )
        saved_centroids = [
            row.mean_profile
            for row in sorted(spark.read.parquet(output_path).collect())
        ]
        assert np.array(saved_centroids) == pytest.approx(clusters.mean().values)

    @pytest.mark.parametrize("others", ["", "e"])
    def test_identical_profiles_share_cluster(self, spark, tmp_path, others):
        week = [date(2023, 7, 3 + day) for day in range(7)]
        trips_by_region = {"a": 4, "b": 8, "c": 0}
        reports = [
            (region, day, 1, trips)
            for region, trips in trips_by_region.items()
            for day in week
        ]
        reports += [("d", day, 1, 5) for day in week[:6]]
        reports += [(region, day, 1, day.day) for region in others for day in week]
        clusters_df = cluster_regions(
            make_table_df(spark, "trip_reports", reports), tmp_path / "groups"
        )
        assert_same_rows(
            clusters_df.drop("profile"), [("a", 1), ("b", 1), *zip(others, [2])]
        )


class TestGenreClassifier:
    def test_fantasy_auc_meets_threshold(self, spark, sample_dir):
        rows = fantasy_tag_classifier(spark, sample_dir).collect()
        assert [(len(rows),)] == run_sql(sample_dir, "SELECT count(title) FROM movies")
        positive_scores = np.array([row.score for row in rows if row.is_fantasy])
        negative_scores = np.array(
            [row.score for row in rows if row.is_fantasy is False]
        )
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.7

    def test_own_label_does_not_leak_into_score(self, spark):
        other_movies = [
            (1, "Elf Elf", " Fantasy|War"),
            (2, "War", "War"),
            (3, "(1999)", "|"),
        ]
        other_movies.append((4, None, "War"))
        scores = set()
        for genres, label in (("Fantasy", True), ("fantasy", False), (None, None)):
            movies_df = make_table_df(
                spark, "movies", [(0, "elf war tale", genres), *other_movies]
            )
            rows = sorted(predict_genre_scores(movies_df, "Fantasy").collect())
            assert [row.has_genre for row in rows] == [label, True, False, None]
            assert all(0 < row.score < 1 for row in rows)
            scores.add(f"{rows[0].score:.12f}")
        assert len(scores) == 1


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_video_model_predicts_holdout_ratings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    first_listings_sql = f"""FROM (
        FROM ({LISTINGS}) WHERE len(f) >= 7 AND rating BETWEEN 1 AND 5
            AND regexp_full_match(f[5] || '|' || f[6], '[0-9]{{1,18}}[|][0-9]{{1,18}}')
        QUALIFY line_id = min(line_id) OVER (PARTITION BY video_id)
    ) WHERE arrived_at"""
    rows = videos.video_rating_model(spark, data_dir).collect()
    holdout_sql = (
        f"SELECT video_id, rating {first_listings_sql} >= '{videos.MODEL_CUTOFF}'"
    )
    assert_same_rows([row[:2] for row in rows], run_sql(data_dir, holdout_sql))
    assert all(1 <= row.predicted <= 5 for row in rows)
    if folder == "sample_dir":
        train_mean_sql = (
            f"SELECT avg(rating) {first_listings_sql} < '{videos.MODEL_CUTOFF}'"
        )
        ((train_mean,),) = run_sql(data_dir, train_mean_sql)
        assert relative_rmse(rows, train_mean) <= 0.8


def test_topics_separate_files_with_different_vocabularies(spark):
    rng = random.Random(0)
    vocabularies = {theme: [f"{theme}{n}" for n in range(12)] for theme in "xyz"}
    files = {
        f"{theme}-{file_no}": [
            " ".join(["the", *rng.choices(words, k=15)]) for _ in range(6)
        ]
        for theme, words in vocabularies.items()
        for file_no in range(10)
    }
    rows = learn_file_topics(
        make_lines_df(spark, files | {"blank": ["", "  "]}), topics=3
    ).collect()
    themes_by_topic = defaultdict(set)
    topic_distributions = defaultdict(dict)
    for kind, topic_no, name, weight in rows:
        if kind == "word":
            themes_by_topic[topic_no].add(name[0])
        else:
            topic_distributions[name][topic_no] = weight
    assert sorted(map(sorted, themes_by_topic.values())) == [["x"], ["y"], ["z"]]
    assert topic_distributions.pop("blank") == pytest.approx(
        dict.fromkeys((1, 2, 3), 1 / 3)
    )
    for name in files:
        assert sum(topic_distributions[name].values()) == pytest.approx(1)
        assert [
            themes_by_topic[t]
            for t, prob in topic_distributions[name].items()
            if prob > 0.9
        ] == [{name[0]}]


def test_rare_words_in_large_vocabulary_get_own_topic(spark):
    rng = random.Random(1)
    files = {
        f"{theme}-{file_no}": [
            " ".join(f"{theme}{n}" for n in rng.sample(range(5_500), 4_000))
        ]
        for theme in "xy"
        for file_no in range(12)
    }
    files |= {"z-0": ["z1 z2 z3"], "z-1": ["z1 z2 z4"]}
    rows = learn_file_topics(
        make_lines_df(spark, files), topics=3, words_per_topic=4
    ).collect()
    (topic_no,) = {
        row.topic_no for row in rows if row.name.startswith("z-") and row.weight > 0.9
    }
    top_words = {
        row.name for row in rows if row.kind == "word" and row.topic_no == topic_no
    }
    assert top_words == {"z1", "z2", "z3", "z4"}


def test_topic_weights_are_balanced_on_sample_data(spark, sample_dir):
    file_topics_df = learn_file_topics(
        read_table(spark, sample_dir, "text_lines")
    ).where("kind = 'file'")
    mean_weights = [
        weight
        for _, weight in file_topics_df.groupBy("topic_no").avg("weight").collect()
    ]
    assert (
        len(mean_weights) == 10 and 0.03 < min(mean_weights) and max(mean_weights) < 0.2
    )
