"""CLI tests covering one command of each type."""

import pytest

from tallymill.cli import COMMANDS, main
from tallymill.jobs.trips.sql import WEEKDAY_TOTALS
from tallymill.sources.tables import literal_table, table_path
from tallymill.streaming.totals import WeekdayTripStream
from tests.helpers import assert_same_rows, read_report, run_sql, write_files


def run(*args):
    main([str(arg) for arg in args])


def write_rows(spark, path, rows, schema):
    literal_table(spark, rows, schema).write.parquet(str(path))
    return path


def test_every_command_has_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            run(command, "--help")
        assert f"usage: tallymill {command}" in capsys.readouterr().out


def test_text_job_with_options(spark, tmp_path):
    files = {"movies.dat": ["1::A::War", "2::B::War"], "marks": ["9::1::4", "9::2::5"]}
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    run(
        "top-genre-movies",
        input_dir,
        output_dir,
        "--k",
        1,
        "--genre",
        "War",
        "--strict",
    )
    assert read_report(output_dir) == ["B\t5.0"]


def test_table_job(spark, tmp_path, awkward_dir):
    run("trip-rejects", table_path(awkward_dir, "trip_lines"), tmp_path / "out")
    reasons = ["bad_number", "impossible_date", "too_few_fields", "unreadable_date"]
    partition_dirs = sorted(path.name for path in (tmp_path / "out").glob("reason=*"))
    assert partition_dirs == [f"reason={reason}" for reason in reasons]


def test_named_query(spark, tmp_path, awkward_dir, capsys):
    run("queries")
    assert "matrix_transpose" in capsys.readouterr().out
    run("query", "matrix_transpose", awkward_dir, tmp_path / "out")
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_stream_resumes_from_checkpoint(spark, tmp_path, awkward_dir):
    for _ in range(2):
        run("stream", "weekday-trips", awkward_dir, tmp_path)
    totals_df = WeekdayTripStream(spark, tmp_path).result()
    assert_same_rows(totals_df, run_sql(awkward_dir, WEEKDAY_TOTALS))


@pytest.mark.parametrize(
    ("model", "table", "cutoff", "unseen", "schema"),
    [
        (
            "ratings",
            "ratings",
            "2023-10-01",
            (-1, -1),
            "user_id bigint, movie_id bigint",
        ),
        (
            "video-ratings",
            "video_lines",
            "2024-03-05",
            ("new", "new", 60, 0),
            "uploader string, category string, length bigint, views bigint",
        ),
    ],
)
def test_saved_model_scores_unseen_rows(
    spark, tmp_path, awkward_dir, model, table, cutoff, unseen, schema
):
    run(f"learn-{model}", table_path(awkward_dir, table), tmp_path / "model", cutoff)
    input_path = write_rows(spark, tmp_path / "rows", [unseen], schema)
    run(f"predict-{model}", input_path, tmp_path / "model", tmp_path / "out")
    (scored_row,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert 1 < scored_row.predicted < 5
