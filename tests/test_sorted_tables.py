"""Sorted tables preserve their global sort order across part files."""

import pyarrow.parquet as pq
import pytest

from tallymill.jobs.employees.salaries import write_salary_ranking
from tallymill.jobs.products.codes import write_code_sequences
from tallymill.jobs.words.search import write_word_index
from tallymill.plans.sizing import session_settings
from tallymill.sources.tables import read_table
from tests.helpers import LARGE_SCALE_SETTINGS


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (write_word_index, "text_lines", ["word", "file_name"]),
        (write_code_sequences, "relation_lines", ["code", "seq"]),
        (write_salary_ranking, "employee_lines", ["place"]),
    ],
)
@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "hot keys split"]
)
def test_rows_are_globally_sorted_across_part_files(
    spark, awkward_dir, tmp_path, job, table, order, settings
):
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, settings | no_coalesce_settings):
        job(read_table(spark, awkward_dir, table), tmp_path / "out")
    parts = [
        pq.read_table(path, columns=order)
        for path in sorted(tmp_path.glob("out/part-*"))
    ]
    sort_keys = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert len(parts) > 1
    assert sort_keys == sorted(set(sort_keys))
