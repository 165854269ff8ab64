"""End-to-end tests that run jobs on text files and compare their reports to hand-computed results.

All input lines, including the malformed ones, are synthetic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tallymill.jobs.employees.salaries import write_top_salaries
from tallymill.jobs.matrices.products import write_matrix_product
from tallymill.jobs.movies.best_of_genre import write_top_genre_movies
from tallymill.jobs.movies.genre_counts import (
    write_genre_counts,
    write_untrimmed_genre_counts,
)
from tallymill.jobs.products.joins import (
    write_code_joins,
    write_product_lookup,
    write_sorted_join,
)
from tallymill.jobs.trips.weekdays import (
    write_lenient_weekday_trips,
    write_weekday_trips,
)
from tallymill.jobs.videos.charts import write_top_video_categories
from tallymill.jobs.words.counts import write_word_counts
from tallymill.sinks.quarantine import RejectedLineError, quarantine_path
from tests.helpers import read_report, write_files

MOVIES = {
    "movies.dat": [
        '1::"Alpha (1990)::Fantasy| Drama',
        "2::Beta (1991)::Drama",
        " 3::Gamma (1992)::Fantasy ",
        "4::Delta (1993)::Fantasy||Comedy",
        "5::Eps (1994)::Fantasy-like",
        "6::Zeta (1995)::Fantasy",
        "7::Eta (1996)::",
    ],
    "ratings.dat": [
        *("9::1::5::100", "8::1::4::101", "9::2::5::102", "9::3::3", "9::5::5::103"),
        *("9::6::0::104", "9::77::5::105", "broken-line"),
    ],
}
TRIPS = {
    "trips.csv": [
        *(
            "B1,1/1/2015,190,1132",
            "B1,1/8/2015,10,2147483647",
            "B1 x,1/2/2015,225,1765",
        ),
        *("B2,2/30/2015,1,2", "B3,nonsense,5,7", "B3,1/1/2015,5,many"),
    ]
}
VIDEOS = {
    "videos.txt": [
        *(
            "v1|u1|10|Music|200|4.0",
            "v2|u2|11|Music|150|7|v1|v3|2.0",
            "v3|u3|12|News|90|3.5",
        ),
        *("v4|u4|13|Sports|80|1.0", "v5|u5|14|News|90|4,25"),
    ]
}
EMPLOYEES = {
    "a.txt": ["1|d1|100|a", "2|d1|+300|b", "3|d2|200|c", "6|d1|x|f"],
    "b.txt": ["03|d2| 200 |c", "4||d2|200|d", "5|d3|200|e"],
}
PRODUCTS = {"relation_a.txt": ["2|200|c2", "1|100|c1", "3|50|c9", "4|free|c1"]}
LABELS = {"relation_b.txt": ["c1|Desc One", "c1|Another", "c2|D,two", "c3|z"]}


@dataclass(frozen=True)
class JobCase:
    """A job with its input and expected output. Jobs that overwrite their report also sort it."""

    job: Callable
    files: dict[str, list[str]]
    report: list[str]
    rejects: list[str]
    replaces: bool


CASES = {
    "words": JobCase(
        write_word_counts,
        {"a.txt": ["a b  c  ", " a"], "b.txt": ["", "   "]},
        ["(,3)", "(a,2)", "(b,1)", "(c,1)"],
        rejects=[],
        replaces=False,
    ),
    "genres": JobCase(
        write_genre_counts,
        MOVIES,
        ["Comedy\t1", "Drama\t2", "Fantasy\t4", "Fantasy-like\t1"],
        rejects=["7::Eta (1996)::"],
        replaces=True,
    ),
    "untrimmed genres": JobCase(
        write_untrimmed_genre_counts,
        MOVIES,
        [
            " Drama 1",
            "Comedy 1",
            "Drama 1",
            "Fantasy  1",
            "Fantasy 3",
            "Fantasy-like 1",
        ],
        rejects=["7::Eta (1996)::"],
        replaces=False,
    ),
    "weekdays": JobCase(
        write_weekday_trips,
        TRIPS,
        ["B1 x,FRI\t1765,225", "B1,THR\t2147484779,200"],
        rejects=["B2,2/30/2015,1,2", "B3,1/1/2015,5,many", "B3,nonsense,5,7"],
        replaces=True,
    ),
    "lenient weekdays": JobCase(
        write_lenient_weekday_trips,
        TRIPS,
        ["(B1 x,FRI,1765,225)", "(B1,THR,2147484779,200)", "(B2,MON,2,1)", "(B3,,7,5)"],
        rejects=["B3,1/1/2015,5,many"],
        replaces=False,
    ),
    "fantasy": JobCase(
        partial(write_top_genre_movies, k=5),
        MOVIES,
        ["Gamma (1992)\t3.0", '"Alpha (1990)\t4.5'],
        rejects=["7::Eta (1996)::", "broken-line"],
        replaces=True,
    ),
    "categories": JobCase(
        partial(write_top_video_categories, k=2),
        VIDEOS,
        ["Music\t3.0", "News\t3.5"],
        rejects=["v5|u5|14|News|90|4,25"],
        replaces=True,
    ),
    "salaries": JobCase(
        write_top_salaries,
        EMPLOYEES,
        ["4|d2|200|d", "3|d2|200|c", "2|d1|300|b"],
        rejects=["6|d1|x|f"],
        replaces=True,
    ),
    "lookup": JobCase(
        write_product_lookup,
        PRODUCTS | LABELS,
        ["1\t100 Desc One", "2\t200 D,two", "3\t50 "],
        rejects=["4|free|c1"],
        replaces=True,
    ),
    "sorted join": JobCase(
        write_sorted_join,
        PRODUCTS | LABELS,
        ["1\t100 Another", "1\t100 Desc One", "2\t200 D,two"],
        rejects=["4|free|c1"],
        replaces=True,
    ),
}


def parametrize_cases(predicate=lambda case: True):
    params = [
        pytest.param(case, id=name) for name, case in CASES.items() if predicate(case)
    ]
    return pytest.mark.parametrize("case", params)


def read_quarantined_lines(spark, output_dir):
    return sorted(
        row.line for row in spark.read.parquet(quarantine_path(output_dir)).collect()
    )


def write_previous_report(output_dir):
    return write_files(output_dir, {"part-0": ["earlier"]})


@parametrize_cases()
def test_writes_report_and_quarantines_invalid_lines(spark, tmp_path, case):
    output_dir = (
        write_previous_report(tmp_path / "out") if case.replaces else tmp_path / "out"
    )
    case.job(spark, write_files(tmp_path / "in", case.files), output_dir)
    report = read_report(output_dir)
    assert (report if case.replaces else sorted(report)) == case.report
    if case.rejects:
        assert read_quarantined_lines(spark, output_dir) == case.rejects


@parametrize_cases(lambda case: not case.replaces)
def test_existing_output_is_not_overwritten(spark, tmp_path, case):
    output_dir = write_previous_report(tmp_path / "out")
    with pytest.raises(FileExistsError):
        case.job(spark, write_files(tmp_path / "in", case.files), output_dir)
    assert read_report(output_dir) == ["earlier"]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


@parametrize_cases(lambda case: case.rejects)
def test_strict_mode_fails_before_writing(spark, tmp_path, case):
    with pytest.raises(RejectedLineError):
        case.job(
            spark,
            write_files(tmp_path / "in", case.files),
            tmp_path / "out",
            strict=True,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_strict_mode_accepts_valid_input(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"trips.csv": ["B1,1/1/2015,1,2"]})
    write_weekday_trips(spark, input_dir, tmp_path / "out", strict=True)
    assert read_report(tmp_path / "out") == ["B1,THR\t2,1"]


def test_top_genre_movies_tolerates_single_field_lines_in_strict_mode(spark, tmp_path):
    files = {
        "movies.dat": ["1::A::Fantasy", "", "stray::"],
        "marks": ["9::1::4", "broken"],
    }
    input_dir = write_files(tmp_path / "in", files)
    write_top_genre_movies(spark, input_dir, tmp_path / "out", strict=True)
    assert read_report(tmp_path / "out") == ["A\t4.0"]


def test_report_does_not_overwrite_its_input(spark, tmp_path):
    input_dir = write_files(tmp_path / "my data" / "in", TRIPS)
    with pytest.raises(ValueError, match="own input"):
        write_weekday_trips(spark, input_dir, tmp_path / "my data")
    assert (tmp_path / "my data" / "in" / "trips.csv").exists()


def test_skewed_join_key_is_sorted_across_multiple_files(spark, tmp_path, as_if_large):
    files = {"relation_a": [f"{n}|1|hot" for n in range(400)], "labels": ["hot|x"]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted_join(spark, write_files(tmp_path / "in", files), tmp_path / "out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert read_report(tmp_path / "out") == [f"{n}\t1 x" for n in range(400)]
    assert len(list((tmp_path / "out").glob("part-*"))) > 4


class TestFourJoins:
    @pytest.fixture
    def run(self, spark, tmp_path):
        products_dir = write_files(
            tmp_path / "a", {"any": [*PRODUCTS["relation_a.txt"], "5|1|c3 "]}
        )
        labels_dir = write_files(tmp_path / "b", LABELS)
        return partial(
            write_code_joins, spark, products_dir, labels_dir, tmp_path / "out"
        )

    def test_writes_report_for_each_join_type(self, spark, tmp_path, run):
        run()
        matched = ["c1|1|100|Another", "c1|1|100|Desc One", "c2|2|200|D,two"]
        unmatched_products = ["c3 |5|1|", "c9|3|50|"]
        unmatched_labels = ["c3|||z"]
        expected = {
            "out_join": matched,
            "out_leftOuterJoin": matched + unmatched_products,
            "out_rightOuterJoin": matched + unmatched_labels,
            "out_fullOuterJoin": matched + unmatched_products + unmatched_labels,
        }
        for dir_name, lines in expected.items():
            assert sorted(read_report(tmp_path / dir_name)) == sorted(lines)
        assert read_quarantined_lines(spark, tmp_path / "out") == ["4|free|c1"]

    def test_writes_nothing_if_any_output_exists(self, tmp_path, run):
        write_previous_report(tmp_path / "out_fullOuterJoin")
        with pytest.raises(FileExistsError):
            run()
        assert [path.name for path in tmp_path.glob("out*")] == ["out_fullOuterJoin"]

    def test_strict_mode_fails_on_invalid_number(self, run):
        with pytest.raises(RejectedLineError, match="bad_number"):
            run(strict=True)


class TestMatrixProduct:
    @pytest.fixture
    def run(self, spark, tmp_path):
        def multiply(lines_a, lines_b, **options):
            paths = (
                write_files(tmp_path / name, {"cells": lines})
                for name, lines in zip("ab", (lines_a, lines_b))
            )
            write_matrix_product(spark, *paths, tmp_path / "out", **options)
            return sorted(read_report(tmp_path / "out"))

        return multiply

    def test_assigns_cells_by_matrix_name_regardless_of_input_path(
        self, spark, tmp_path, run
    ):
        lines_a = [
            "matrix_a,0,0,1",
            "matrix_a,0,1,2",
            "matrix_a,1,0,3",
            "matrix_b,1,1,8",
        ]
        lines_b = [
            "matrix_b,0,0,5",
            "matrix_b,0,1,6",
            "matrix_b,1,0,7",
            "matrix_x,0,0,9",
        ]
        lines_b += ["matrix_a,1,1,2", "matrix_a,1,1,2", "matrix_a,0,0, 1"]
        expected_cells = ["0,0\t19", "0,1\t22", "1,0\t43", "1,1\t50"]
        assert run(lines_a, lines_b) == [f"matrix_c,{cell}" for cell in expected_cells]
        assert read_quarantined_lines(spark, tmp_path / "out") == ["matrix_a,0,0, 1"]

    def test_tolerates_intermediate_terms_exceeding_64_bits(self, run):
        lines_a = ["matrix_a,0,0,2000000000", "matrix_a,0,1,2000000000"] * 3
        lines_b = ["matrix_b,0,0,2000000000", "matrix_b,1,0,-2000000000"] * 3 + [
            "matrix_b,1,0,1"
        ]
        assert run(lines_a, lines_b) == ["matrix_c,0,0\t6000000000"]

    def test_fails_if_result_overflows_64_bits(self, tmp_path, run):
        with pytest.raises(PySparkException, match="overflow"):
            run(["matrix_a,0,0,2000000000"] * 3, ["matrix_b,0,0,2000000000"] * 3)
        assert not (tmp_path / "out").exists()

    def test_strict_mode_fails_on_missing_fields(self, run):
        with pytest.raises(RejectedLineError, match="too_few_fields"):
            run(["matrix_a,0,0"], [], strict=True)

    def test_fails_if_output_exists(self, tmp_path, run):
        write_previous_report(tmp_path / "out")
        with pytest.raises(FileExistsError):
            run(["matrix_a,0,0,1"], ["matrix_b,0,0,1"])
