"""Event-time aggregations of ratings: sliding windows per movie and sessions per user."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    make_interval,
    sequence,
    session_window,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.dates import seconds_between, to_instant
from tallymill.jobs.ratings.records import aggregate_rating_totals
from tallymill.plans.workspace import materialize_with_metrics
from tallymill.sinks.store import Table
from tallymill.streaming.job import MIN_TIMESTAMP, OrderedStreamJob, StreamJob

# Maximum difference between event time and arrival time, in either direction, for on-time ratings.
MAX_DELAY_SECONDS = 24 * 60 * 60

DAILY_TOTALS = Table(
    "daily_totals", "movie_id bigint, day int, rating_count bigint, points double"
)
WINDOWS = Table(
    "windows",
    "window_start date, movie_id bigint, rating_count bigint, mean_rating double",
    keys=("window_start", "movie_id"),
)

_SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, row_count bigint"
CLOSED_SESSIONS = Table("closed_sessions", _SESSION_SCHEMA)
OPEN_SESSIONS = Table("open_sessions", _SESSION_SCHEMA)

_MICROS_PER_SECOND = 10**6


def _filter_on_time(ratings_df: DataFrame) -> DataFrame:
    delay = seconds_between(col("rated_at"), col("received_at"))
    return ratings_df.where(F.abs(delay) <= MAX_DELAY_SECONDS)


class RatingWindowStream(StreamJob):
    """Aggregates on-time ratings per movie in sliding windows of ``days`` days, one per midnight.

    A window is written once it reaches ``min_ratings`` and updated as it grows. Most never reach
    that threshold, so the job avoids the per-window state of a sliding aggregation. It stores
    daily totals instead, and uses them to recompute the windows affected by each batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, days: int = 7, min_ratings: int = 3
    ):
        super().__init__(spark, path)
        self.reach = days - 1
        self.min_ratings = min_ratings

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        ratings_df = _filter_on_time(source).withColumn(
            "day", unix_date(col("rated_at").cast("date"))
        )
        return {"windows": self._committing(ratings_df, self._apply)}

    def _apply(self, ratings_df: DataFrame, version: int) -> None:
        new_totals_df, day_range = materialize_with_metrics(
            aggregate_rating_totals(ratings_df, "day"),
            first=F.min("day"),
            last=F.max("day"),
        )
        first_start = lit(day_range["first"]) - self.reach
        last_start = lit(day_range["last"])
        stored_totals_df = self.store.read(DAILY_TOTALS).where(
            col("day").between(first_start, last_start + self.reach)
        )
        windows_df = self._windows(new_totals_df.unionByName(stored_totals_df))
        affected_df = windows_df.where(col("start").between(first_start, last_start))
        self.store.commit(
            append={DAILY_TOTALS: new_totals_df},
            upsert={WINDOWS: affected_df},
            version=version,
        )

    def _windows(self, daily_totals_df: DataFrame) -> DataFrame:
        # Before exploding, drop days with too few nearby ratings for any window to qualify.
        range_window = (
            Window.partitionBy("movie_id")
            .orderBy("day")
            .rangeBetween(-self.reach, self.reach)
        )
        count = F.sum("rating_count")
        return (
            daily_totals_df.withColumn("around", count.over(range_window))
            .where(col("around") >= self.min_ratings)
            .withColumn("start", explode(sequence(col("day") - self.reach, "day")))
            .groupBy("movie_id", "start")
            .agg(
                count.alias("rating_count"),
                (F.sum("points") / count).alias("mean_rating"),
            )
            .where(col("rating_count") >= self.min_ratings)
            .withColumn("window_start", date_from_unix_date("start"))
        )

    def result(self) -> DataFrame:
        return self.store.read(WINDOWS)


def _to_epoch_micros(timestamp_column: str) -> Column:
    return unix_micros(to_instant(col(timestamp_column)))


class RatingSessionStream(OrderedStreamJob):
    """Sessionizes each user's on-time ratings, splitting on gaps longer than ``gap_minutes``.

    A session is appended to ``CLOSED_SESSIONS`` once arrival time has advanced far enough that no
    on-time rating can extend it. If a rating arrives out of order after that, the job fails instead
    of silently dropping it as a Spark watermark would.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self.gap_seconds = 60 * gap_minutes

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_df = _filter_on_time(source.where("user_id IS NOT NULL"))
        return {"sessions": self._committing(on_time_df, self._apply)}

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        """Merge each user's sessions that overlap or fall within the inactivity gap."""
        window_secs = (
            seconds_between(col("session_start"), col("session_end")) + self.gap_seconds
        )
        window = session_window(
            to_instant(col("session_start")), make_interval(secs=window_secs)
        )
        return sessions_df.groupBy("user_id", window).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
            F.min("rated_at").alias("rated_at"),
            F.max("received_at").alias("received_at"),
        )

    def _apply(self, ratings_df: DataFrame, version: int) -> None:
        event_time = col("rated_at")
        new_sessions_df = ratings_df.withColumns(
            {
                "session_start": event_time,
                "session_end": event_time,
                "row_count": lit(1),
            }
        )
        combined_df = new_sessions_df.unionByName(
            self.store.read(OPEN_SESSIONS), allowMissingColumns=True
        )
        sessions_df, metrics = materialize_with_metrics(
            self._merged(combined_df).drop("session_window"),
            earliest_rating=F.min(_to_epoch_micros("rated_at")),
            latest_receipt=coalesce(
                F.max(_to_epoch_micros("received_at")), lit(MIN_TIMESTAMP)
            ),
        )
        prev_watermark = self._clock()
        max_delay = MAX_DELAY_SECONDS * _MICROS_PER_SECOND
        self._require_open(
            metrics["earliest_rating"], prev_watermark - max_delay, "a rating"
        )
        watermark = max(prev_watermark, metrics["latest_receipt"])
        is_closed = (
            _to_epoch_micros("session_end")
            < watermark - max_delay - self.gap_seconds * _MICROS_PER_SECOND
        )
        self.store.commit(
            append={CLOSED_SESSIONS: sessions_df.where(is_closed)},
            replace={
                OPEN_SESSIONS: sessions_df.where(~is_closed),
                **self._clock_at(watermark),
            },
            version=version,
        )

    def result(self) -> DataFrame:
        """Return all sessions, both closed and open."""
        return self.store.read(CLOSED_SESSIONS).union(self.store.read(OPEN_SESSIONS))
