"""Tests for streaming jobs across micro-batches, including restarts and mid-batch crashes."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.jobs.trips import sql as trips_sql
from tallymill.plans.sizing import session_settings
from tallymill.sources.tables import SCHEMAS, read_table
from tallymill.streaming import sql
from tallymill.streaming.activity import (
    CLOSED_SESSIONS,
    RatingSessionStream,
    RatingWindowStream,
)
from tallymill.streaming.intake import LateRatingStream, RatingDedupStream
from tallymill.streaming.labelling import JOINED, ProductLabelStream
from tallymill.streaming.launch import STREAMS, run_stream
from tallymill.streaming.matrix import MatrixProductStream
from tallymill.streaming.payroll import DeptPayrollStream
from tallymill.streaming.sources import replay, stream_table, stream_text_files
from tallymill.streaming.totals import (
    GENRE_TOTALS,
    GenreLeaderboardStream,
    WeekdayTripStream,
    WordCountStream,
)
from tests.helpers import (
    FIRST_ARRIVAL,
    assert_same_rows,
    make_line_rows,
    run_sql,
    stopping_at_commit,
    make_table_df,
    write_files,
    write_parquet,
)

NOON = datetime(2023, 5, 1, 12)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamHarness:
    """Append files to a source table and restart a streaming job to process each one."""

    def __init__(self, spark, folder, table, job_type, *job_args):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.job = lambda: job_type(spark, folder / "job", *job_args)
        self.files = 0

    def add(self, rows):
        self.files += 1
        write_parquet(
            self.folder / f"{self.table}.parquet" / str(self.files), self.table, rows
        )

    def run(self):
        return self.job().catch_up(stream_table(self.spark, self.folder, self.table))

    def deliver(self, rows):
        self.add(rows)
        return self.run()


def split_into_thirds(data_dir, table):
    """Split a table into three batches in arrival order. Equal timestamps may span batches."""
    order_column = "received_at" if "received_at" in SCHEMAS[table] else "line_id"
    rows = run_sql(data_dir, f"FROM {table} ORDER BY {order_column}")
    batch_size = len(rows) // 3
    return rows[:batch_size], rows[batch_size : 2 * batch_size], rows[2 * batch_size :]


def rating(rated_at, delay=timedelta(0), mark=4.0):
    return (1, 7, mark, rated_at, rated_at + delay)


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        pytest.param(job_type, table, statement, id=job_type.__name__)
        for job_type, table, statement in [
            (WordCountStream, "text_lines", sql.WORD_ARRIVALS),
            (WeekdayTripStream, "trip_lines", trips_sql.WEEKDAY_TOTALS),
            (GenreLeaderboardStream, "ratings", sql.FANTASY_LEADERBOARD),
            (RatingDedupStream, "ratings", sql.RATING_EVENTS),
            (LateRatingStream, "ratings", sql.RATING_DELAYS),
            (RatingWindowStream, "ratings", sql.RATING_WINDOWS),
            (ProductLabelStream, "relation_lines", sql.LABELLED_PRODUCTS),
            (DeptPayrollStream, "employee_lines", sql.DEPT_PAYROLL),
            (MatrixProductStream, "matrix_lines", sql.NONZERO_PRODUCT),
        ]
    ],
)
def test_batches_apply_exactly_once_despite_crashes_around_commit(
    spark, awkward_dir, tmp_path, job_type, table, statement
):
    job_args = [read_table(spark, awkward_dir, "movies")] * (
        job_type is GenreLeaderboardStream
    )
    harness = StreamHarness(spark, tmp_path, table, job_type, *job_args)
    first_batch, second_batch, third_batch = split_into_thirds(awkward_dir, table)
    harness.deliver(first_batch)
    harness.add(second_batch)
    for after_marker in (False, True):
        with stopping_at_commit(after_marker):
            harness.run()
    assert_same_rows(
        harness.deliver(third_batch).result(), run_sql(awkward_dir, statement)
    )


def test_each_rating_is_routed_to_exactly_one_output(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "ratings", LateRatingStream)
    for rows in split_into_thirds(awkward_dir, "ratings"):
        job = harness.deliver(rows)
    status_counts = job.folder("irregular").groupBy("status").count().collect()
    status_counts.append(("on_time", job.folder("on_time").count()))
    totals_sql = (
        f"SELECT status, sum(row_count) FROM ({sql.RATING_DELAYS}) GROUP BY status"
    )
    assert_same_rows(status_counts, run_sql(awkward_dir, totals_sql))


def test_text_stream_quarantines_invalid_lines_and_reads_old_files(spark, tmp_path):
    job = WeekdayTripStream(spark, tmp_path / "job")
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["Z,1/1/2015,1,2", "Z,2/30/2015,1,2"]}
    )
    job.catch_up(stream_text_files(spark, input_dir))
    write_files(Path(input_dir), {"years-old.csv": ["Z,1/8/2015,10,20"]})
    os.utime(Path(input_dir, "years-old.csv"), (10**9, 10**9))
    job.catch_up(stream_text_files(spark, input_dir))
    assert_same_rows(job.result(), [("Z", "THR", 22, 11)])
    rejected_df = job.folder("rejected").select("file_name", "reason")
    assert_same_rows(rejected_df, [("a.csv", "impossible_date")])


def test_stream_fails_if_store_is_ahead_of_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "text_lines", WordCountStream)
    harness.job().store.commit(version=5)
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        harness.deliver(make_line_rows({"f": ["word"]}))


def test_payroll_recomputes_max_salary_and_deletes_empty_departments(spark, tmp_path):
    stale, *rows = make_line_rows(
        {"f": ["2|old|1|x", "1|a|900|x", "2|a|100|x", "1|b|50|x", "2|b|60|x"]}
    )
    harness = StreamHarness(spark, tmp_path, "employee_lines", DeptPayrollStream)
    assert_same_rows(harness.deliver(rows[:2]).result(), [("a", 2, 1000, 900)])
    expected_after_transfer = [("a", 1, 100, 100), ("b", 1, 50, 50)]
    assert_same_rows(
        harness.deliver([rows[2], stale]).result(), expected_after_transfer
    )
    assert_same_rows(harness.deliver(rows[3:]).result(), [("b", 2, 110, 60)])


def test_matrix_product_tolerates_intermediate_overflow_between_batches(
    spark, tmp_path
):
    overflow_lines = ["matrix_a,0,0,2000000000", "matrix_b,0,0,2000000000"] * 3 + [
        "matrix_b,0,1,1"
    ]
    rows = make_line_rows({"f": overflow_lines + ["matrix_b,0,0,-2000000000"] * 3})
    harness = StreamHarness(spark, tmp_path, "matrix_lines", MatrixProductStream)
    harness.deliver(rows[: len(overflow_lines)])
    assert_same_rows(
        harness.deliver(rows[len(overflow_lines) :]).result(), [(0, 1, 6_000_000_000)]
    )


def test_late_event_merges_sessions_and_closed_sessions_are_written(spark, tmp_path):
    half_hour = timedelta(minutes=30)
    day = timedelta(days=1)
    midpoint_ts = NOON + half_hour
    early_ts = NOON + half_hour + 2 * day
    harness = StreamHarness(spark, tmp_path, "ratings", RatingSessionStream)
    job = harness.deliver(
        [rating(NOON), rating(NOON + 2 * half_hour), rating(early_ts, -day)]
    )
    assert job.result().count() == 3 and job.store.read(CLOSED_SESSIONS).isEmpty()
    job = harness.deliver([rating(midpoint_ts, day), rating(NOON + 4 * day)])
    closed_sessions = [(1, NOON, NOON + 2 * half_hour, 3), (1, early_ts, early_ts, 1)]
    assert_same_rows(job.store.read(CLOSED_SESSIONS), closed_sessions)
    assert_same_rows(
        job.result(), [*closed_sessions, (1, NOON + 4 * day, NOON + 4 * day, 1)]
    )


def test_windows_are_emitted_at_min_count_and_updated_by_late_events(spark, tmp_path):
    day = timedelta(days=1)
    harness = StreamHarness(spark, tmp_path, "ratings", RatingWindowStream)
    job = harness.deliver([rating(NOON), rating(NOON), rating(NOON + 2 * day, -day)])
    window_starts = [date(2023, 4, 25) + i * day for i in range(7)]
    assert_same_rows(job.result(), [(start, 7, 3, 4.0) for start in window_starts[2:]])
    job = harness.deliver([rating(NOON, day, mark=1.0), rating(NOON, 2 * day)])
    new_windows = [(start, 7, 3, 3.0) for start in window_starts[:2]]
    assert_same_rows(
        job.result(), new_windows + [(start, 7, 4, 3.25) for start in window_starts[2:]]
    )


def test_product_join_accepts_labels_up_to_two_weeks_late(spark, tmp_path):
    def make_row(line_id, file_name, days, text):
        return (line_id, file_name, FIRST_ARRIVAL + timedelta(days=days), text)

    harness = StreamHarness(spark, tmp_path, "relation_lines", ProductLabelStream)
    pending = [
        make_row(1, "relation_a", 0, "1|1|soon"),
        make_row(2, "relation_a", 0, "2|1|tardy"),
    ]
    harness.deliver(
        [
            *pending,
            make_row(3, "labels", 0, "old|O"),
            make_row(4, "labels", 14, "unused|U"),
        ]
    )
    labels = [make_row(5, "labels", 14, "soon|S"), make_row(6, "labels", 15, "tardy|T")]
    products = [
        make_row(7, "relation_a", 90, "3|1|old"),
        make_row(8, "relation_a", 90, "4|1|new"),
    ]
    job = harness.deliver(labels + products)
    committed_rows = [(1, 5, "S"), (2, None, None), (7, 3, "O")]
    columns = ("product_line_id", "label_line_id", "description")
    assert_same_rows(job.store.read(JOINED).select(*columns), committed_rows)
    assert_same_rows(job.result().select(*columns), [*committed_rows, (8, None, None)])


def test_leaderboard_writes_only_changed_genre_totals(spark, tmp_path):
    movies_df = make_table_df(
        spark, "movies", [(1, "A", "Fantasy"), (2, "B", "Fantasy"), (3, "C", "War")]
    )
    harness = StreamHarness(
        spark, tmp_path, "ratings", GenreLeaderboardStream, movies_df
    )
    harness.deliver(
        [(9, movie_id, 5.0 - movie_id, NOON, NOON) for movie_id in (1, 2, 3)] * 5
    )
    job = harness.deliver([(9, movie_id, 1.0, NOON, NOON) for movie_id in (1, 3)] * 5)
    assert_same_rows(job.result(), [(1, 2, "B", 5, 3.0), (2, 1, "A", 10, 2.5)])
    written_df = spark.read.schema(GENRE_TOTALS.schema).parquet(
        f"{job.store.path}/*1-*/genre_*"
    )
    assert_same_rows(written_df, [(1, 10, 25.0)])


class TestFilesInReverseOrder:
    LATER = NOON + timedelta(days=9)
    PRODUCTS = [
        (1, "relation_a", NOON, "1|5|k"),
        (3, "labels", NOON + timedelta(days=30), "x|X"),
    ]
    CASES = {
        "rating-sessions": (
            [[rating(LATER)], [rating(NOON)]],
            [(1, NOON, NOON, 1), (1, LATER, LATER, 1)],
        ),
        "rating-dedup": (
            [[rating(NOON, LATER - NOON)], [rating(NOON)]],
            [(1, 7, NOON, 4.0, NOON)],
        ),
        "product-labels": (
            [PRODUCTS, [(2, "labels", LATER, "k|K")]],
            [(1, 2, "k", 1, 5, "K")],
        ),
    }

    def feed(self, spark, folder, name):
        job_type, table = STREAMS[name]
        return StreamHarness(spark, folder, table, job_type)

    @pytest.mark.parametrize("name", CASES)
    def test_processes_out_of_order_backlog(self, spark, tmp_path, monkeypatch, name):
        monkeypatch.setattr("tallymill.streaming.launch.BATCH_BYTES", 1)
        harness, (files, expected) = self.feed(spark, tmp_path, name), self.CASES[name]
        for rows in files:
            harness.add(rows)
        run_stream(spark, name, tmp_path, tmp_path / "job")
        assert_same_rows(harness.job().result(), expected)

    @pytest.mark.parametrize("name", CASES)
    def test_late_file_is_processed_or_rejected_before_commit(
        self, spark, tmp_path, name
    ):
        harness, ((first_rows, late_rows), expected) = (
            self.feed(spark, tmp_path, name),
            self.CASES[name],
        )
        harness.deliver(first_rows)
        harness.add(late_rows)
        if name == "rating-dedup":
            run_stream(spark, name, tmp_path, tmp_path / "job")
            assert_same_rows(harness.job().result(), expected)
        else:
            with pytest.raises(StreamingQueryException, match="out of order"):
                run_stream(spark, name, tmp_path, tmp_path / "job")
            assert harness.job().store.version() == 0


def test_replay_emits_all_rows_in_order_with_one_file_per_period(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "trip_lines").repartition(16, "line_id")
    snapshots = []
    options = {"path": f"{tmp_path}/copy", "checkpointLocation": f"{tmp_path}/progress"}
    for stream in replay(lines_df, "arrived_at", f"{tmp_path}/periods", deliveries=4):
        stream.writeStream.trigger(availableNow=True).start(
            **options
        ).awaitTermination()
        snapshots.append(sorted(spark.read.parquet(options["path"]).collect()))
    expected = sorted(lines_df.collect())
    assert len(snapshots) == 4 and snapshots[-1] == expected
    assert all(rows == expected[: len(rows)] for rows in snapshots)
    assert len(list(tmp_path.glob("periods/*/*.parquet"))) == 4
