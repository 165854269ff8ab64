"""Test summary reports against actual job output and hand-computed results."""

from tallymill.jobs.deliveries.queries import rejected_line_summary
from tallymill.jobs.employees.moves import summarize_department_transfers
from tallymill.jobs.employees.salaries import write_top_salaries
from tallymill.jobs.matrices.products import publish_matrix_product
from tallymill.jobs.movies.best_of_genre import write_top_genre_movies
from tallymill.jobs.movies.catalog import upsert_catalog
from tallymill.jobs.products.joins import write_product_lookup
from tallymill.jobs.ratings.loads import load_ratings
from tallymill.jobs.trips.weekdays import (
    write_lenient_weekday_trips,
    write_weekday_trips,
)
from tallymill.jobs.videos.charts import write_top_video_categories
from tallymill.jobs.videos.flows import compute_category_flows
from tallymill.sinks.ledger import REJECTED_LINES
from tallymill.sinks.quarantine import quarantine_path
from tallymill.sinks.store import TableStore
from tallymill.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows, make_lines_df


def test_rejected_line_summary_matches_quarantined_rows(spark, awkward_dir, tmp_path):
    summary = rejected_line_summary(spark, awkward_dir).collect()

    def assert_matches_summary(rejected_df, *layouts):
        summary_counts = [row[2:5] for row in summary if row.layout in layouts]
        assert summary_counts
        assert_same_rows(
            rejected_df.groupBy("file_name", "reason").count(), summary_counts
        )

    jobs = {
        ("trip",): ("trip_lines", write_weekday_trips),
        ("lenient_trip",): ("trip_lines", write_lenient_weekday_trips),
        ("listing", "mark"): ("movie_lines", write_top_genre_movies),
        ("rating",): ("movie_lines", lambda _, *args: load_ratings(*args)),
        ("video",): ("video_lines", write_top_video_categories),
        ("employee",): ("employee_lines", write_top_salaries),
        ("product", "label"): ("relation_lines", write_product_lookup),
        ("cell",): ("matrix_lines", lambda _, *args: publish_matrix_product(*args)),
    }
    for layouts, (table, job) in jobs.items():
        output_path = str(tmp_path / layouts[0])
        job(spark, read_table(spark, awkward_dir, table), output_path)
        assert_matches_summary(
            spark.read.parquet(quarantine_path(output_path)), *layouts
        )
    upsert_catalog(
        *read_tables(spark, awkward_dir, "movies", "movie_lines"), tmp_path / "store"
    )
    assert_matches_summary(
        TableStore(spark, tmp_path / "store").read(REJECTED_LINES), "catalog_entry"
    )
    assert {row.layout for row in summary} == {"catalog_entry", *sum(jobs, ())}


def test_transfers_ignore_duplicates_and_count_distinct_employees(spark):
    lines_with_duplicate = ["1|a|100|x", "1|b|130|x", "1|a|100|x"]
    repeat_transfer_lines = ["2|a|100|x", "2|b|110|x", "2|a|115|x", "2|b|135|x"]
    transfers_df = summarize_department_transfers(
        make_lines_df(spark, {"f": lines_with_duplicate + repeat_transfer_lines})
    )
    assert_same_rows(transfers_df, [("a", "b", 2, 3, 20.0), ("b", "a", 1, 1, 5.0)])


def test_top_movies_exclude_movie_whose_ratings_sum_to_zero(spark, tmp_path):
    rating_lines = ["9::1::0.1", "9::1::0.2", "9::1::-0.3", "9::2::0.001"]
    lines_df = make_lines_df(
        spark, {"movies.dat": ["1::A::Fantasy", "2::B::Fantasy"], "marks": rating_lines}
    )
    top_movies_df = write_top_genre_movies(spark, lines_df, str(tmp_path / "out"))
    assert_same_rows(top_movies_df, [(1, "2", "B", 0.001)])


def test_category_flows_use_latest_listing_without_duplicate_or_self_links(spark):
    listings = [
        "a|u|1|Old|1|1|b|4",
        "a|u|1|Art|1|1|a|b|b||c|gone|4",
        "b|u|1|Fun|3",
        "c|u|1|Fun|x",
    ]
    flows_df = compute_category_flows(
        make_lines_df(spark, {"f": [*listings, "d|u|1|Art|1|1|b|5"]})
    )
    assert_same_rows(
        flows_df, [("Art", "Fun", 2, 2, 1, 0.5), ("Art", None, 2, 1, 2, 0.5)]
    )
