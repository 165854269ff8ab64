"""Running counts and sums that accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.numbers import rounded_sort_key
from tallymill.functions.text import space_pieces
from tallymill.jobs.movies.records import FANTASY, contains_genre
from tallymill.jobs.ratings.records import (
    filter_eligible_movies,
    aggregate_rating_totals,
)
from tallymill.jobs.trips.records import parse_trips
from tallymill.jobs.trips.weekdays import aggregate_weekday_totals
from tallymill.operators.ranking import top_k
from tallymill.plans.workspace import materialize
from tallymill.sinks.merge import build_additive_upserts
from tallymill.sinks.store import Table
from tallymill.streaming.job import StreamJob

WORD_COUNTS = Table(
    "word_counts",
    "word string, occurrences bigint, first_arrived_at timestamp_ntz",
    keys=("word",),
)
WEEKDAY_TRIPS = Table(
    "weekday_trips",
    "region_code string, day_label string, trips bigint, vehicles bigint",
    keys=("region_code", "day_label"),
)
GENRE_TOTALS = Table(
    "genre_totals",
    "movie_id bigint, rating_count bigint, points double",
    keys=("movie_id",),
)
LEADERBOARD = Table(
    "leaderboard",
    "place int, movie_id bigint, title string, rating_count bigint, mean_rating double",
)


class WordCountStream(StreamJob):
    """Maintains each word's count and first arrival time over a stream of text lines."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        tokens = source.select(
            explode(space_pieces(col("line"))).alias("word"), "arrived_at"
        )
        counts = tokens.groupBy("word").agg(
            count("*").alias("occurrences"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        return {"counts": self._upserting(counts, WORD_COUNTS)}

    def result(self) -> DataFrame:
        return self.store.read(WORD_COUNTS)


class WeekdayTripStream(StreamJob):
    """Sums trips and vehicles per region and weekday; malformed lines go to ``rejected``."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_trips(source)
        return {
            "totals": self._upserting(
                aggregate_weekday_totals(parsed.accepted), WEEKDAY_TRIPS
            ),
            "rejected": self._appending(parsed.rejected, "rejected"),
        }

    def result(self) -> DataFrame:
        return self.store.read(WEEKDAY_TRIPS)


class GenreLeaderboardStream(StreamJob):
    """Publishes the ``k`` best-rated movies of a genre after each batch of ratings.

    A movie can drop out of the top ``k``, so the job stores the rating count and sum for every
    movie in the genre and upserts those that change. Ratings are aggregated before the join with
    the movies table so that a popular movie does not skew the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        movies: DataFrame,
        genre: str = FANTASY,
        k: int = 10,
        min_ratings: int = 5,
    ):
        super().__init__(spark, path)
        self.titles = movies.where(contains_genre(genre)).select("movie_id", "title")
        self.k = k
        self.min_ratings = min_ratings

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "leaderboard": self._committing(
                source.select("movie_id", "rating"), self._publish
            )
        }

    def _publish(self, batch_df: DataFrame, version: int) -> None:
        batch_totals = aggregate_rating_totals(batch_df).join(
            self.titles, "movie_id", "semi"
        )
        changed_df = materialize(
            build_additive_upserts(self.store, GENRE_TOTALS, batch_totals)
        )
        unchanged_df = self.store.read(GENRE_TOTALS).join(
            changed_df, "movie_id", "anti"
        )
        eligible_movies = filter_eligible_movies(
            changed_df.unionByName(unchanged_df), self.min_ratings
        )
        top_movies = top_k(
            eligible_movies,
            [rounded_sort_key("mean_rating").desc(), "movie_id"],
            self.k,
        )
        self.store.commit(
            upsert={GENRE_TOTALS: changed_df},
            replace={LEADERBOARD: top_movies.join(self.titles, "movie_id")},
            version=version,
        )

    def result(self) -> DataFrame:
        return self.store.read(LEADERBOARD)
