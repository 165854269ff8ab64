"""Incremental loads of incoming rating files into tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, lit, when

from tallymill.jobs.ratings.records import (
    filter_valid_ratings,
    parse_ratings,
    filter_rating_lines,
)
from tallymill.plans.parallel import run_together
from tallymill.sinks.ledger import (
    PROCESSED_FILES,
    REJECTED_LINES,
    build_ledger_entries,
    filter_unprocessed_lines,
)
from tallymill.sinks.merge import build_additive_upserts, build_precedence_upserts
from tallymill.sinks.quarantine import quarantine_path
from tallymill.sinks.store import Table, TableStore
from tallymill.sinks.tables import append_unseen

CURRENT_RATINGS = Table(
    "current_ratings",
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, delivered boolean",
    keys=("user_id", "movie_id"),
)
MOVIE_TOTALS = Table(
    "movie_totals",
    "movie_id bigint, rating_count bigint, delivered_count bigint, points double",
    keys=("movie_id",),
)

_RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def load_ratings(lines: DataFrame, table_path: str) -> DataFrame:
    """Load rating files into a table partitioned by rating month and return the table.

    Invalid lines are quarantined in ``<table_path>_rejected`` with a reason. Both writes skip
    existing line IDs, so reloading a file is idempotent and rerunning an interrupted load
    completes it.
    """
    parsed = parse_ratings(filter_rating_lines(lines)).computed()
    month = date_format(col("rated_at").cast("date"), "yyyy-MM").alias("rated_month")
    valid_ratings = parsed.accepted.select("line_id", *_RATING_COLUMNS, month)
    loaded, _ = run_together(
        lines.sparkSession,
        partial(
            append_unseen,
            valid_ratings,
            table_path,
            "line_id",
            partition_by="rated_month",
        ),
        partial(append_unseen, parsed.rejected, quarantine_path(table_path), "line_id"),
    )
    return loaded


def _with_delivered_flag(ratings: DataFrame, delivered: bool) -> DataFrame:
    return ratings.select(*_RATING_COLUMNS, lit(delivered).alias("delivered"))


def merge_current_ratings(
    ratings: DataFrame, lines: DataFrame, store_path: str
) -> DataFrame:
    """Upsert rating files into the table of latest ratings per user and movie, and return it.

    Timestamp ties prefer incoming over stored ratings, then the higher rating. Duplicates and file
    order do not affect the result. The stored ``ratings`` are read only on the initial load, and
    previously merged lines are not parsed again.
    """
    store = TableStore(lines.sparkSession, store_path)
    new_lines = filter_unprocessed_lines(store, filter_rating_lines(lines))
    parsed = parse_ratings(new_lines)
    upserts = build_precedence_upserts(
        store,
        CURRENT_RATINGS,
        _with_delivered_flag(parsed.accepted, delivered=True),
        ["rated_at", "delivered", "rating"],
        initial=_with_delivered_flag(
            filter_valid_ratings(ratings, "user_id", "rated_at"), delivered=False
        ),
    )
    store.commit(
        upsert={CURRENT_RATINGS: upserts},
        append={
            PROCESSED_FILES: build_ledger_entries(new_lines),
            REJECTED_LINES: parsed.rejected,
        },
    )
    origin = when(col("delivered"), "delivered").otherwise("stored")
    return store.read(CURRENT_RATINGS).select(*_RATING_COLUMNS, origin.alias("origin"))


def _build_total_increments(ratings: DataFrame, delivered: bool) -> DataFrame:
    return ratings.select(
        "movie_id",
        lit(1).alias("rating_count"),
        lit(int(delivered)).alias("delivered_count"),
        col("rating").alias("points"),
    )


def refresh_movie_totals(
    ratings: DataFrame, lines: DataFrame, store_path: str
) -> DataFrame:
    """Apply unprocessed rating files to the per-movie totals and return the counts and means.

    The totals and the processed-files ledger are committed atomically, so an interrupted run cannot
    skip or double-count a file. The stored ``ratings`` are read only on the initial load.
    """
    store = TableStore(lines.sparkSession, store_path)
    new_lines = filter_unprocessed_lines(store, filter_rating_lines(lines))
    parsed = parse_ratings(new_lines)
    increments = _build_total_increments(parsed.accepted, delivered=True)
    if store.is_new():
        increments = increments.union(
            _build_total_increments(filter_valid_ratings(ratings), delivered=False)
        )
    store.commit(
        upsert={MOVIE_TOTALS: build_additive_upserts(store, MOVIE_TOTALS, increments)},
        append={
            PROCESSED_FILES: build_ledger_entries(new_lines),
            REJECTED_LINES: parsed.rejected,
        },
    )
    mean_rating = col("points") / col("rating_count")
    return (
        store.read(MOVIE_TOTALS).withColumn("mean_rating", mean_rating).drop("points")
    )
