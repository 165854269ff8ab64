"""Item-based recommenders that suggest unseen neighbours of the movies a user has seen.

Candidates come from short per-movie neighbour lists, which avoids scoring each user against the
whole catalogue.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tallymill.functions.dates import start_of_day
from tallymill.jobs.ratings.records import (
    filter_valid_ratings,
    is_like,
    get_seen_movies,
)
from tallymill.jobs.recommend.similarity import find_movie_neighbours
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordered import ordered_window
from tallymill.operators.ranking import top_per_group
from tallymill.operators.skew import explode_range
from tallymill.plans.sizing import get_max_slice_rows, estimate_partition_count
from tallymill.plans.workspace import materialize, materialize_with_metrics
from tallymill.sinks.store import Table, TableStore
from tallymill.sinks.tables import write_table

_NEIGHBOURS = Table("neighbours", "movie_id bigint, neighbour bigint, score double")
_POPULARITY_RANKING = Table("chart", "rank bigint, movie_id bigint, score double")

# Each user-movie interaction yields about a dozen candidate rows. A task can aggregate and rank
# the candidates of this many interactions in memory.
_INTERACTIONS_PER_TASK = 250_000


def _collect_candidate_lists(
    candidates: DataFrame, key: Column, movie_col: str, prefix: str
) -> DataFrame:
    """Collect parallel ``<prefix>_movies`` and ``<prefix>_scores`` arrays per key, in score order."""
    sorted_candidates = sort_array(
        collect_list(struct("score", col(movie_col).alias("movie")))
    )
    candidate_lists = candidates.groupBy(key).agg(sorted_candidates.alias("votes"))
    columns = {
        f"{prefix}_movies": col("votes.movie"),
        f"{prefix}_scores": col("votes.score"),
    }
    return candidate_lists.withColumns(columns).drop("votes")


def _join_neighbour_candidates(
    seen: DataFrame, neighbour_lists: DataFrame
) -> DataFrame:
    """Left-join neighbour lists to each interaction, leaving them null unless ``chosen`` is true."""
    candidate_cols = (
        when(col("chosen"), col(name)).alias(name)
        for name in neighbour_lists.columns[1:]
    )
    return lookup_join(seen, neighbour_lists, "movie_id", "left").select(
        "user_id", "movie_id", *candidate_cols
    )


def _with_popular_candidates(
    interactions: DataFrame, top_movies: DataFrame, k: int
) -> DataFrame:
    """Distribute the n + k most popular movies across each user's n interaction rows.

    ``top_movies`` must be small enough to broadcast.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("movie_id"))
    target_row = greatest(col("rank") - k, lit(1)).alias("number")
    popular_lists = broadcast(
        _collect_candidate_lists(top_movies, target_row, "movie_id", "chart")
    )
    return interactions.withColumn("number", row_number).join(
        popular_lists, "number", "left"
    )


def _explode_candidates(interactions: DataFrame) -> DataFrame:
    """Explode to one row per candidate, plus a null-``score`` row to exclude each seen movie."""

    def array_or_empty(name: str) -> Column:
        return coalesce(name, array()) if name in interactions.columns else array()

    movies = concat(
        array_or_empty("chart_movies"), array_or_empty("near_movies"), array("movie_id")
    )
    scores = concat(array_or_empty("chart_scores"), array_or_empty("near_scores"))
    candidate_lists = interactions.select(
        "user_id",
        movies.alias("movies"),
        scores.alias("scores"),
        size(array_or_empty("chart_movies")).alias("charted"),
    )
    candidates = candidate_lists.select(
        "*", posexplode("movies").alias("at", "movie_id")
    )
    return candidates.selectExpr(
        "user_id", "movie_id", "get(scores, at) score", "at < charted charted"
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    # Add the popularity score last, so that identical contributions tie exactly in floating point.
    score = expr("sum(IF(charted, 0, score)) + sum(IF(charted, score, 0))")
    scores = candidates.groupBy("user_id", "movie_id").agg(
        score.alias("score"), expr("any(score IS NULL)").alias("seen")
    )
    unseen = scores.where("NOT seen").drop("seen")
    return top_per_group(unseen, ["user_id"], [desc("score"), "movie_id"], k)


def _recommend_top_unseen(
    seen: DataFrame, neighbours: DataFrame, k: int, popularity: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by total score.

    Scores come from the neighbours of the ``chosen`` movies and, if ``popularity`` is given, from
    its top n + k movies, of which at least k are new to a user who has seen n.

    Users who fit in one task are repartitioned before the explode, so their candidate rows are
    never shuffled. Heavier users stay spread across partitions to avoid skew.
    """
    user_counts, metrics = materialize_with_metrics(
        seen.groupBy("user_id").count(), ballots=F.sum("count"), most=F.max("count")
    )
    max_user_rows = metrics["most"] or 0
    max_slice_rows = get_max_slice_rows(seen.sparkSession)
    num_partitions = max(
        estimate_partition_count(seen),
        math.ceil((metrics["ballots"] or 0) / _INTERACTIONS_PER_TASK),
    )
    neighbour_lists = materialize(
        _collect_candidate_lists(neighbours, col("movie_id"), "neighbour", "near")
    )

    def recommend_within_partitions(df: DataFrame) -> DataFrame:
        interactions = _join_neighbour_candidates(df, neighbour_lists).repartition(
            num_partitions, "user_id"
        )
        if popularity is not None:
            interactions = _with_popular_candidates(
                interactions,
                popularity.where(col("rank") <= min(max_user_rows, max_slice_rows) + k),
                k,
            )
        return _rank_candidates(_explode_candidates(interactions), k)

    if max_user_rows <= max_slice_rows:
        return recommend_within_partitions(seen)
    heavy_users = materialize(user_counts.where(col("count") > max_slice_rows))
    candidates = _explode_candidates(
        _join_neighbour_candidates(
            lookup_join(seen, heavy_users, "user_id", "semi"), neighbour_lists
        )
    )
    if popularity is not None:
        ranks = explode_range(
            heavy_users.withColumn("depth", col("count") + k), "depth", "rank"
        )
        popular_candidates = lookup_join(ranks, popularity, "rank").withColumn(
            "charted", lit(True)
        )
        candidates = candidates.union(popular_candidates.select(*candidates.columns))
    return recommend_within_partitions(
        lookup_join(seen, heavy_users, "user_id", "anti")
    ).union(_rank_candidates(candidates, k))


def recommend_from_neighbours(
    ratings: DataFrame, k: int = 5, num_neighbours: int = 10
) -> DataFrame:
    """Recommend movies with item-based collaborative filtering on likes.

    A candidate's ``score`` is the sum of its co-occurrence counts with the user's liked movies that
    have it among their ``num_neighbours`` nearest. Movies the user has any row for are excluded.
    """
    by_user_movie = ratings.dropna(subset=["user_id", "movie_id"]).groupBy(
        "user_id", "movie_id"
    )
    seen = materialize(by_user_movie.agg(bool_or(is_like()).alias("chosen")))
    liked = seen.where("chosen")
    neighbours = find_movie_neighbours(liked, num_neighbours).withColumnRenamed(
        "overlap", "score"
    )
    return _recommend_top_unseen(seen, neighbours, k)


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return distinct user-movie pairs with a valid rating, materialized for reuse by the model."""
    return materialize(get_seen_movies(filter_valid_ratings(ratings)))


@dataclass(frozen=True)
class NextMovieModel:
    """A co-occurrence model that predicts which movies a user will rate next.

    Attributes:
        neighbours: each movie's most frequently co-rated movies, with the estimated conditional
            probability of rating the neighbour as ``score``.
        chart: popularity ranking of all movies by their share of the ratings, used to break ties
            and as a fallback for users with too few unseen neighbours.
    """

    neighbours: DataFrame
    chart: DataFrame

    @classmethod
    def fit(
        cls, seen: DataFrame, num_neighbours: int = 10, damping: float = 10.0
    ) -> "NextMovieModel":
        """Fit on ``get_rated_pairs`` output. ``damping`` discounts movies with few raters."""
        rater_counts, metrics = materialize_with_metrics(
            seen.groupBy("movie_id").agg(count("*").alias("raters")),
            pairs=F.sum("raters"),
        )
        rating_share = col("raters") / lit(metrics["pairs"])
        probability = col("overlap") / (col("raters") + damping)
        neighbours = find_movie_neighbours(seen, num_neighbours).join(
            rater_counts, "movie_id"
        )
        popularity = ordered_window(
            rater_counts, [], [desc("raters"), "movie_id"], number="rank"
        )
        return cls(
            neighbours.select("movie_id", "neighbour", probability.alias("score")),
            popularity.select("rank", "movie_id", rating_share.alias("score")),
        )

    def recommend(self, seen: DataFrame, k: int = 10) -> DataFrame:
        """Recommend ``k`` unseen movies per user, or all of them if fewer remain.

        ``seen`` is the output of ``get_rated_pairs``.
        """
        return _recommend_top_unseen(
            seen.withColumn("chosen", lit(True)), self.neighbours, k, self.chart
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        TableStore(spark, path).commit(
            replace={_NEIGHBOURS: self.neighbours, _POPULARITY_RANKING: self.chart}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NextMovieModel":
        """Load the latest model version from ``path``."""
        store = TableStore.existing(spark, path)
        return cls(store.read(_NEIGHBOURS), store.read(_POPULARITY_RANKING))


def write_recommendations(
    ratings: DataFrame, model_path: str, output_path: str, k: int = 10
) -> DataFrame:
    """Write recommendations for each user in ``ratings`` from a saved model, without retraining."""
    model = NextMovieModel.load(ratings.sparkSession, model_path)
    return write_table(model.recommend(get_rated_pairs(ratings), k), output_path)


def write_learned_recommendations(
    ratings: DataFrame, model_path: str, output_path: str, cutoff: date, k: int = 10
) -> DataFrame:
    """Train on ratings before ``cutoff``, save the model, and write each user's recommendations."""
    spark = ratings.sparkSession
    seen = get_rated_pairs(ratings.where(col("rated_at") < start_of_day(cutoff)))
    NextMovieModel.fit(seen).save(spark, model_path)
    return write_table(
        NextMovieModel.load(spark, model_path).recommend(seen, k), output_path
    )
