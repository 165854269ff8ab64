"""Incremental jobs give the same result regardless of batching, reruns and failed commits."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import count

from tallymill.cli import main
from tallymill.jobs.deliveries.ingest import ingest_text_files
from tallymill.jobs.movies import sql as movies_sql
from tallymill.jobs.movies.catalog import upsert_catalog
from tallymill.jobs.products import sql as products_sql
from tallymill.jobs.products.history import update_price_history
from tallymill.jobs.ratings import sql as ratings_sql
from tallymill.jobs.ratings.loads import (
    load_ratings,
    merge_current_ratings,
    refresh_movie_totals,
)
from tallymill.jobs.ratings.records import filter_rating_lines
from tallymill.jobs.trips import sql as trips_sql
from tallymill.jobs.trips.restatements import restate_trip_days
from tallymill.plans.sizing import session_settings
from tallymill.sinks.ledger import REJECTED_LINES
from tallymill.sinks.quarantine import quarantine_path
from tallymill.sinks.store import TableStore
from tallymill.sources.tables import read_table, read_tables
from tests.helpers import (
    FIRST_ARRIVAL,
    assert_same_rows,
    make_lines_df,
    run_sql,
    stopping_at_commit,
    make_table_df,
    write_files,
)

EARLY_FILES = "file_name < '05'"


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (
            merge_current_ratings,
            ["ratings", "movie_lines"],
            ratings_sql.CURRENT_RATINGS,
        ),
        (refresh_movie_totals, ["ratings", "movie_lines"], ratings_sql.MOVIE_TOTALS),
        (
            restate_trip_days,
            ["trip_reports", "trip_lines"],
            trips_sql.RESTATED_TRIP_DAYS,
        ),
        (update_price_history, ["relation_lines"], products_sql.PRICE_HISTORY),
    ],
    ids=["current ratings", "movie totals", "trip days", "price history"],
)
def test_interrupted_and_repeated_runs_match_single_run(
    spark, awkward_dir, tmp_path, job, tables, statement
):
    *base_dfs, lines_df = read_tables(spark, awkward_dir, *tables)
    job(*base_dfs, lines_df.where(EARLY_FILES), tmp_path)
    with stopping_at_commit():
        job(*base_dfs, lines_df, tmp_path)
    for rerun_df in (lines_df, lines_df.where(EARLY_FILES)):
        assert_same_rows(
            job(*base_dfs, rerun_df, tmp_path), run_sql(awkward_dir, statement)
        )
    rejected_ids = [
        row.line_id
        for row in TableStore(spark, tmp_path).read(REJECTED_LINES).collect()
    ]
    assert 0 < len(rejected_ids) == len(set(rejected_ids))


def test_late_delivery_does_not_overwrite_newer_data(spark, tmp_path):
    old_files = {"old": ["Z,1/1/2024,1,1", "Z,1/2/2024,2,2"]}
    new_files = {"new": ["Z,1/1/2024,5,5"]}
    lines_df = make_lines_df(spark, old_files, new_files)
    reports_df = make_table_df(spark, "trip_reports", [])
    restate_trip_days(reports_df, lines_df.where("file_name = 'new'"), tmp_path)
    totals_df = restate_trip_days(
        reports_df, lines_df.where("file_name = 'old'"), tmp_path
    )
    assert {row.report_date.day: row.trips for row in totals_df.collect()} == {
        1: 5,
        2: 2,
    }


class TestDeliveryOfTwoFiles:
    FILES = {"a": ["Z,1/1/2024,1,10"], "b": ["Z,1/1/2024,2,20"]}
    TOTAL = [("Z", date(2024, 1, 1), 2, 3, 30, "delivered")]

    @pytest.fixture
    def restate(self, spark, tmp_path):
        reports_df = make_table_df(
            spark, "trip_reports", [("Z", date(2024, 1, 1), 7, 7)]
        )
        return lambda lines_df: restate_trip_days(
            reports_df, lines_df, tmp_path / "store"
        )

    @pytest.mark.parametrize("second_run", ["true", "file_name = 'b'"])
    def test_totals_accumulate_across_runs_and_rerun_is_idempotent(
        self, spark, restate, second_run
    ):
        lines_df = make_lines_df(spark, self.FILES)
        restate(lines_df.where("file_name = 'a'"))
        assert_same_rows(restate(lines_df.where(second_run)), self.TOTAL)
        assert_same_rows(restate(lines_df), self.TOTAL)

    def test_arrived_at_option_overrides_differing_mtimes(
        self, spark, tmp_path, restate
    ):
        input_dir = write_files(tmp_path / "in", self.FILES)
        table_path = str(tmp_path / "lines")
        os.utime(tmp_path / "in" / "a", (60, 60))
        main(
            ["ingest", input_dir, table_path, "--arrived-at", "2024-01-08T07:00+01:00"]
        )
        lines_df = spark.read.parquet(table_path)
        assert_same_rows(lines_df.select("arrived_at"), [(FIRST_ARRIVAL,)] * 2)
        assert_same_rows(restate(lines_df), self.TOTAL)


def test_merge_parses_only_new_lines(spark, tmp_path):
    empty_df = make_table_df(spark, "ratings", [])
    merge_current_ratings(
        empty_df, make_lines_df(spark, {"r": ["1::1::1::0"]}), tmp_path
    )
    extended_df = make_lines_df(spark, {"r": ["1::1::5::9", "2::1::2::0"]})
    merged_df = merge_current_ratings(empty_df, extended_df, tmp_path)
    assert_same_rows(merged_df.select("user_id", "rating"), [(1, 1.0), (2, 2.0)])


class TestCatalog:
    def test_upsert_outcomes_reflect_current_run(self, spark, tmp_path):
        movies_df = make_table_df(
            spark, "movies", [(1, "A", "War"), (2, "B", None), (3, None, None)]
        )
        input_lines = ["01::X::War", "1::A::War", "2::B::", "4::D::Noir"]
        lines_df = make_lines_df(spark, {"movies.dat": input_lines})
        merged_rows = [(1, "A", "War"), (2, "B", ""), (3, None, None), (4, "D", "Noir")]
        for outcomes in (
            ["unchanged", "updated", "unchanged", "inserted"],
            ["unchanged"] * 4,
        ):
            expected = [
                (*movie, outcome) for movie, outcome in zip(merged_rows, outcomes)
            ]
            assert_same_rows(upsert_catalog(movies_df, lines_df, tmp_path), expected)

    def test_upsert_handles_out_of_order_files(self, spark, awkward_dir, tmp_path):
        movies_df, lines_df = read_tables(spark, awkward_dir, "movies", "movie_lines")
        upsert_catalog(movies_df, lines_df.where(f"NOT {EARLY_FILES}"), tmp_path)
        with stopping_at_commit():
            upsert_catalog(movies_df, lines_df.where(EARLY_FILES), tmp_path)
        merged_df = upsert_catalog(
            movies_df, lines_df.where(EARLY_FILES), tmp_path
        ).drop("outcome")
        expected = run_sql(awkward_dir, movies_sql.MERGED_CATALOG)
        assert_same_rows(merged_df, [row[:3] for row in expected])


class TestPriceHistory:
    @pytest.fixture
    def lines(self, spark):
        return make_lines_df(
            spark,
            {"0-relation_a": ["1|10|k", "1|11|k", "2|20|k"]},
            {"1-relation_a": ["1|11|k", "1|10|k", "2|20|k"]},
        )

    def test_later_delivery_closes_and_inserts_versions(self, lines, tmp_path):
        update_price_history(lines.where("file_name < '1'"), tmp_path)
        first_arrival = FIRST_ARRIVAL
        second_arrival = FIRST_ARRIVAL + timedelta(weeks=1)
        expected = [
            (1, 1, 10, "k", first_arrival, first_arrival),
            (1, 2, 11, "k", first_arrival, second_arrival),
            (1, 3, 10, "k", second_arrival, None),
            (2, 1, 20, "k", first_arrival, None),
        ]
        assert_same_rows(
            update_price_history(lines.where("file_name > '1'"), tmp_path), expected
        )

    def test_rejects_out_of_order_files(self, lines, tmp_path):
        update_price_history(lines.where("file_name > '1'"), tmp_path)
        with pytest.raises(ValueError, match="older than"):
            update_price_history(lines, tmp_path)


def test_each_rating_line_is_loaded_or_quarantined_once(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "movie_lines")
    table_path = tmp_path / "ratings"
    for batch_df in (
        lines_df.where(EARLY_FILES),
        lines_df,
        lines_df,
        lines_df.limit(0),
    ):
        loaded_df = load_ratings(batch_df, table_path)
    assert_same_rows(loaded_df, run_sql(awkward_dir, ratings_sql.LOADED_RATINGS))
    assert (table_path / "rated_month=2023-03").is_dir()
    rejected_df = spark.read.parquet(quarantine_path(table_path))
    processed_df = loaded_df.select("line_id").union(
        rejected_df.where("reason IS NOT NULL").select("line_id")
    )
    assert_same_rows(processed_df, filter_rating_lines(lines_df).select("line_id"))


class TestIngest:
    def deliver(self, input_dir, file_name, lines, mtime):
        write_files(input_dir, {file_name: lines})
        os.utime(input_dir / file_name, (mtime, mtime))
        return [
            (file_name, datetime(1970, 1, 1) + timedelta(seconds=mtime), line)
            for line in lines
        ]

    def test_preserves_line_order_across_splits_and_runs(self, spark, tmp_path):
        input_dir = tmp_path / "in"
        table_path = tmp_path / "lines"
        long_text = [f"line {n}" if n % 9 else "" for n in range(900)]
        expected = self.deliver(input_dir, "z.txt", long_text, 60)
        expected += self.deliver(input_dir, "a b.txt", ["same", "same"], 120)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            ingest_text_files(spark, input_dir, table_path)
        expected += self.deliver(input_dir, "m.txt", ["last"], 180)
        lines_df = ingest_text_files(spark, input_dir, table_path)
        assert_same_rows(
            lines_df, [(line_id, *row) for line_id, row in enumerate(expected, 1)]
        )
        assert ingest_text_files(spark, input_dir, table_path).agg(count("*")).first()[
            0
        ] == len(expected)

    def test_rejects_modified_file(self, spark, tmp_path):
        input_dir = tmp_path / "in"
        table_path = tmp_path / "lines"
        self.deliver(input_dir, "a.txt", ["one"], 60)
        ingest_text_files(spark, input_dir, table_path)
        self.deliver(input_dir, "a.txt", ["one", "two"], 120)
        with pytest.raises(ValueError, match="a.txt has 2 lines"):
            ingest_text_files(spark, input_dir, table_path)
