"""Baseline rating model with movie and user biases.

    rating = global mean + movie bias + user bias

Movie and user biases are fitted alternately, each on the residuals of the other.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from tallymill.functions.dates import start_of_day
from tallymill.jobs.ratings.records import (
    HIGHEST_RATING,
    LOWEST_RATING,
    filter_valid_ratings,
    aggregate_rating_totals,
)
from tallymill.operators.joins import lookup_join, repeated_join, tagged_union
from tallymill.plans.sizing import fixed_partitioning
from tallymill.plans.workspace import checkpoint, materialize_with_metrics
from tallymill.sinks.store import Table, TableStore
from tallymill.sinks.tables import write_table
from tallymill.sources.tables import literal_table

_GLOBAL_MEAN = Table("mean", "mean double")
_MOVIE_BIASES = Table("movies", "movie_id bigint, rating_count bigint, bias double")
_USER_BIASES = Table("users", "user_id bigint, rating_count bigint, bias double")

_ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class BiasModel:
    """The global mean rating, plus the ``rating_count`` and ``bias`` of each movie and user."""

    mean: float
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 10, damping: float = 3.0
    ) -> "BiasModel":
        """Fit the model on valid ratings with a non-null ``user_id``.

        ``damping`` regularizes each bias by adding that many zero-residual ratings. The ratings are
        partitioned once by movie and once by user, so each iteration shuffles only partial sums.
        """
        if iterations < 1:
            raise ValueError("at least one iteration is needed")
        rating_count = F.sum("pair_count")
        midpoint = lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        totals = aggregate_rating_totals(ratings.dropna(subset=["user_id"]), "user_id")
        pair_totals, metrics = materialize_with_metrics(
            totals.withColumnRenamed("rating_count", "pair_count"),
            pairs=count("*"),
            mean=coalesce(F.sum("points") / rating_count, midpoint),
        )
        global_mean = metrics["mean"]
        residual_sum = F.sum(
            col("points") - col("pair_count") * (global_mean + col("bias"))
        )
        bias_aggs = rating_count.alias("rating_count"), (
            residual_sum / (rating_count + damping)
        ).alias("bias")
        with (
            fixed_partitioning(ratings.sparkSession, metrics["pairs"]),
            repeated_join(pair_totals, "movie_id", "user_id") as by_movie,
            repeated_join(pair_totals, "user_id", "movie_id") as by_user,
        ):
            with_user_bias = pair_totals.withColumn("bias", lit(0.0))
            for remaining in reversed(range(iterations)):
                movie_biases = with_user_bias.groupBy("movie_id").agg(*bias_aggs)
                if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                    movie_biases = checkpoint(movie_biases)
                user_biases = (
                    by_movie.join(movie_biases).groupBy("user_id").agg(*bias_aggs)
                )
                with_user_bias = by_user.join(user_biases)
            return cls(global_mean, movie_biases, checkpoint(user_biases))

    def adjusted_means(self) -> DataFrame:
        """Return the adjusted mean rating (global mean plus bias) for each movie and user."""
        biases_by_entity = {
            "movie": self.movies.withColumnRenamed("movie_id", "entity_id"),
            "user": self.users.withColumnRenamed("user_id", "entity_id"),
        }
        return tagged_union("kind", biases_by_entity).select(
            "kind",
            "entity_id",
            "rating_count",
            (self.mean + col("bias")).alias("adjusted_mean"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to user-movie pairs. Unseen users and movies get zero bias."""
        prediction: Column = lit(self.mean)
        with_biases = pairs
        for key, biases in (("movie_id", self.movies), ("user_id", self.users)):
            bias_column = f"{key}_bias"
            with_biases = lookup_join(
                with_biases,
                biases.select(key, col("bias").alias(bias_column)),
                key,
                "left",
            )
            prediction += coalesce(bias_column, lit(0.0))
        clipped = least(greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        return with_biases.select(*pairs.columns, clipped.alias("predicted"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        mean_df = literal_table(spark, [(self.mean,)], _GLOBAL_MEAN.schema)
        tables = {
            _GLOBAL_MEAN: mean_df,
            _MOVIE_BIASES: self.movies,
            _USER_BIASES: self.users,
        }
        TableStore(spark, path).commit(replace=tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Load the latest model version from ``path``."""
        store = TableStore.existing(spark, path)
        return cls(
            store.read(_GLOBAL_MEAN).first().mean,
            store.read(_MOVIE_BIASES),
            store.read(_USER_BIASES),
        )


def backtest_rating_predictions(
    ratings: DataFrame, model_path: str, cutoff: date
) -> DataFrame:
    """Train on ratings before ``cutoff``, save the model and predict the held-out ratings."""
    spark = ratings.sparkSession
    valid_ratings = filter_valid_ratings(ratings, "user_id", "rated_at")
    before_cutoff = col("rated_at") < start_of_day(cutoff)
    BiasModel.fit(valid_ratings.where(before_cutoff), iterations=3, damping=2.0).save(
        spark, model_path
    )
    actual = avg("rating").alias("actual")
    holdout = (
        valid_ratings.where(~before_cutoff).groupBy("user_id", "movie_id").agg(actual)
    )
    return BiasModel.load(spark, model_path).predict(holdout)


def write_rating_predictions(
    pairs: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score user-movie pairs with a saved model, without retraining, and write the predictions."""
    return write_table(
        BiasModel.load(pairs.sparkSession, model_path).predict(pairs), output_path
    )
