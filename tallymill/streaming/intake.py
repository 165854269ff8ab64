"""Rating ingestion: deduplicate redelivered events and route early, late or untimed ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.dates import seconds_between
from tallymill.jobs.ratings.records import filter_valid_ratings
from tallymill.operators.joins import prefilter_by_keys
from tallymill.plans.workspace import materialize, materialize_with_metrics
from tallymill.sinks.store import Table
from tallymill.streaming.activity import MAX_DELAY_SECONDS
from tallymill.streaming.job import StreamJob

EVENTS = Table(
    "events",
    "user_id bigint, movie_id bigint, rated_at timestamp_ntz, rating double, "
    "received_at timestamp_ntz, rated_day int",
)
RECEIPT_CORRECTIONS = Table("earlier_receipts", EVENTS.schema)
DELAYS = Table(
    "delays",
    "received_date date, status string, row_count bigint, max_delay_seconds bigint",
    keys=("received_date", "status"),
)

_DEDUP_KEYS = ["user_id", "movie_id", "rated_at", "rating"]


class RatingDedupStream(StreamJob):
    """Deduplicates ratings, keeping the earliest ``received_at`` regardless of batch order.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. Batches are
    deduplicated against the output table instead. Its files are sorted by rating day, so a batch
    reads only the data for its own days. A duplicate received before the stored row is recorded
    in ``RECEIPT_CORRECTIONS``, which stays empty as long as batches arrive in order.
    """

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = filter_valid_ratings(source, "user_id", "rated_at")
        return {"events": self._committing(valid_df, self._append_new)}

    def _append_new(self, ratings_df: DataFrame, version: int) -> None:
        events_df = (
            ratings_df.groupBy(*_DEDUP_KEYS)
            .agg(F.min("received_at").alias("received_at"))
            .withColumn("rated_day", unix_date(col("rated_at").cast("date")))
        )
        corrections = {}
        if not self.store.is_new():
            events_df, metrics = materialize_with_metrics(
                events_df, days=collect_set("rated_day")
            )
            stored_df = self.store.read(EVENTS).where(
                col("rated_day").isin(metrics["days"])
            )
            stored_df = prefilter_by_keys(stored_df, events_df.select(*_DEDUP_KEYS))
            stored_df = stored_df.select(
                *_DEDUP_KEYS, col("received_at").alias("known_at")
            )
            joined_df = materialize(events_df.join(stored_df, _DEDUP_KEYS, "left"))
            events_df = joined_df.where("known_at IS NULL")
            corrections_df = joined_df.where("received_at < known_at")
            corrections = (
                {}
                if corrections_df.isEmpty()
                else {RECEIPT_CORRECTIONS: corrections_df}
            )
        sorted_df = events_df.sortWithinPartitions("rated_day")
        self.store.commit(append={EVENTS: sorted_df, **corrections}, version=version)

    def result(self) -> DataFrame:
        corrections_by_key = self.store.read(RECEIPT_CORRECTIONS).groupBy(*_DEDUP_KEYS)
        earliest_df = corrections_by_key.agg(F.min("received_at").alias("earliest"))
        joined_df = self.store.read(EVENTS).join(earliest_df, _DEDUP_KEYS, "left")
        return joined_df.selectExpr(
            *_DEDUP_KEYS, "least(received_at, earliest) AS received_at"
        )


class LateRatingStream(StreamJob):
    """Routes ratings to the ``on_time`` or ``irregular`` directory, and reports daily delays.

    An irregular rating's ``status`` is ``untimed`` if it has no event time, ``early`` if it arrived
    before its event time, and ``late`` if it arrived more than a day after.
    """

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        delay = seconds_between(col("rated_at"), col("received_at"))
        status = (
            when(col("rated_at").isNull(), "untimed")
            .when(delay < 0, "early")
            .when(delay > MAX_DELAY_SECONDS, "late")
            .otherwise("on_time")
        )
        classified_df = source.withColumn("status", status)
        delays_df = classified_df.groupBy(
            to_date("received_at").alias("received_date"), "status"
        ).agg(
            count("*").alias("row_count"),
            floor(F.max(delay)).cast("bigint").alias("max_delay_seconds"),
        )
        return {
            "on_time": self._appending(source.where(status == "on_time"), "on_time"),
            "irregular": self._appending(
                classified_df.where("status <> 'on_time'"), "irregular"
            ),
            "delays": self._upserting(delays_df, DELAYS),
        }

    def result(self) -> DataFrame:
        return self.store.read(DELAYS)
