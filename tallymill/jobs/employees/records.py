"""Parsing of employee lines in the format ``emp_id|dept_id|salary|info``."""

from pyspark.sql import DataFrame

from tallymill.functions.numbers import int32
from tallymill.functions.text import split_nonempty_fields, trimmed
from tallymill.operators.ranking import latest_per_key
from tallymill.sources.lines import ParsedLines, any_null, field, parse_lines

RECORD_COLUMNS = ("emp_id", "dept_id", "salary", "emp_info")


def parse_employees(lines: DataFrame) -> ParsedLines:
    """Parse employee lines, skipping empty fields and trimming the rest."""
    return parse_lines(
        lines,
        split_nonempty_fields("line", "|"),
        columns={
            "emp_id": int32(field(0)),
            "dept_id": trimmed(field(1)),
            "salary": int32(field(2)),
            "emp_info": trimmed(field(3)),
        },
        faults={
            "too_few_fields": any_null("emp_info"),
            "bad_number": any_null("emp_id", "salary"),
        },
    )


def get_current_employees(lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``emp_id`` and the requested columns from each employee's latest valid record."""
    records = parse_employees(lines).accepted.select("emp_id", *columns, "line_id")
    return latest_per_key(records, ["emp_id"], "line_id").drop("line_id")
