"""Launch a streaming job by name against a growing source table."""

from pyspark.sql import SparkSession

from tallymill.sources.tables import read_table
from tallymill.streaming.activity import RatingSessionStream, RatingWindowStream
from tallymill.streaming.intake import LateRatingStream, RatingDedupStream
from tallymill.streaming.job import OrderedStreamJob
from tallymill.streaming.labelling import ProductLabelStream
from tallymill.streaming.matrix import MatrixProductStream
from tallymill.streaming.payroll import DeptPayrollStream
from tallymill.streaming.sources import BATCH_BYTES, stream_table
from tallymill.streaming.totals import (
    GenreLeaderboardStream,
    WeekdayTripStream,
    WordCountStream,
)

# Job name -> (job class, streaming source table, *static tables passed to the constructor).
STREAMS = {
    "word-count": (WordCountStream, "text_lines"),
    "weekday-trips": (WeekdayTripStream, "trip_lines"),
    "fantasy-leaderboard": (GenreLeaderboardStream, "ratings", "movies"),
    "rating-windows": (RatingWindowStream, "ratings"),
    "rating-sessions": (RatingSessionStream, "ratings"),
    "rating-dedup": (RatingDedupStream, "ratings"),
    "late-ratings": (LateRatingStream, "ratings"),
    "product-labels": (ProductLabelStream, "relation_lines"),
    "dept-payroll": (DeptPayrollStream, "employee_lines"),
    "matrix-product": (MatrixProductStream, "matrix_lines"),
}


def run_stream(
    spark: SparkSession, name: str, data_dir: str, job_path: str, every_seconds: int = 0
) -> None:
    """Start or resume a streaming job that reads a table's files from ``data_dir``.

    The job stops after processing all available files, or keeps polling if ``every_seconds`` is
    set. Order-dependent jobs read all pending files as a single batch, within which order does not
    matter. They fail without committing if a later file contains data too late for their results.
    """
    if name not in STREAMS:
        raise ValueError(
            f"there is no stream {name!r}; choose from {', '.join(STREAMS)}"
        )
    job_cls, source_table, *static_tables = STREAMS[name]
    job = job_cls(
        spark,
        job_path,
        *(read_table(spark, data_dir, table) for table in static_tables),
    )
    batch_bytes = None if isinstance(job, OrderedStreamJob) else BATCH_BYTES
    source = stream_table(spark, data_dir, source_table, batch_bytes)
    if every_seconds:
        job.start(source, processingTime=f"{every_seconds} seconds")
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(source)
