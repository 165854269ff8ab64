"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tallymill.jobs.employees.queries import employee_distinct_records
from tallymill.jobs.matrices.queries import matrix_transpose
from tallymill.jobs.movies.records import movie_lines
from tallymill.jobs.products.codes import code_sequences
from tallymill.jobs.products.records import Relations
from tallymill.jobs.ratings.records import aggregate_rating_totals
from tallymill.jobs.trips.queries import trip_rolling_week, trip_weekday_pivot
from tallymill.jobs.trips.records import parse_trips
from tallymill.jobs.trips.weekdays import aggregate_weekday_totals
from tallymill.operators.joins import balanced_join, repeated_join
from tallymill.plans.sizing import fixed_partitioning, session_settings
from tallymill.plans.workspace import checkpoint
from tallymill.sources.lines import read_lines
from tallymill.sources.tables import read_table
from tests.helpers import physical_plan, write_files

# The JVM does not JIT-compile larger methods, and interpreting them is ten times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (matrix_transpose, 1),
        (employee_distinct_records, 1),
        (trip_weekday_pivot, 1),
        (trip_rolling_week, 2),
    ],
)
def test_plan_has_partial_aggregation_and_expected_shuffle_count(
    spark, awkward_dir, query, shuffles
):
    plan = physical_plan(query(spark, awkward_dir))
    assert plan.count("Exchange") == shuffles
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "Python" not in plan


def test_lines_are_parsed_once_and_codegen_fits_jit_limit(spark, awkward_dir, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = aggregate_weekday_totals(
            parse_trips(read_table(spark, awkward_dir, "trip_lines")).accepted
        )
        assert physical_plan(totals_df).count("split(line") == 1
        totals_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            aggregate_rating_totals(read_table(spark, awkward_dir, "ratings"))
        )
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "LessThanOrEqual(rating,5.0)" in plan


def test_scan_prunes_unrelated_text_files(spark, tmp_path):
    # The ratings file is not valid gzip, so reading it would fail.
    input_dir = write_files(
        tmp_path, {"movies.dat": ["1::A::War"], "ratings.dat.gz": ["9::1::5"]}
    )
    assert [
        row.line for row in movie_lines(read_lines(spark, input_dir)).collect()
    ] == ["1::A::War"]


def test_product_label_join_uses_sort_merge_join(spark, awkward_dir):
    relations = Relations.from_mixed_lines(
        read_table(spark, awkward_dir, "relation_lines")
    )
    joined_df = balanced_join(relations.products, relations.labels, "code")
    assert "SortMergeJoin" in physical_plan(joined_df)


def test_repeated_join_shuffles_once_per_iteration(spark):
    edges_df = spark.range(100).selectExpr("id % 10 AS node", "id % 7 AS target")
    with fixed_partitioning(spark, 100_000), repeated_join(
        edges_df, "node", "target"
    ) as edges_by_source:
        state_df = checkpoint(edges_df.groupBy("target").count()).toDF("node", "score")
        plan = physical_plan(
            edges_by_source.join(state_df).groupBy("target").sum("score")
        )
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "Broadcast" not in plan


def test_sorting_and_row_numbering_share_one_range_shuffle(spark, awkward_dir):
    plan = physical_plan(
        code_sequences(read_table(spark, awkward_dir, "relation_lines"))
    )
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
