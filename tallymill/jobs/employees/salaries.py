"""Salary rankings and statistics, overall and by department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, desc, expr

from tallymill.jobs.employees.records import (
    RECORD_COLUMNS,
    get_current_employees,
    parse_employees,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordered import ordered_window
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.ranking import top_k_distinct, top_per_group
from tallymill.plans.workspace import materialize_with_count
from tallymill.sinks.tables import write_sorted_table
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines


def top_salaries(records: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` distinct records by salary; duplicates count only once."""
    return top_k_distinct(
        records.select(*RECORD_COLUMNS), "salary", ["emp_id", "dept_id", "emp_info"], k
    )


def write_top_salaries(
    spark: SparkSession,
    source: LineSource,
    output_path: str,
    k: int = 3,
    *,
    strict: bool = False,
) -> DataFrame:
    """Find the distinct records with the highest salaries in employee files.

    Writes ``emp_id|dept_id|salary|info`` lines in ascending salary order, overwriting any existing
    report. Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = parse_employees(read_lines(spark, source))
    result = top_salaries(parsed.accepted, k).withColumn(
        "out_line", concat_ws("|", *RECORD_COLUMNS)
    )
    report = TextReport(output_path, order=[desc("place")], replace=True)
    return report.publish(result, parsed.rejected, strict=strict)


def deduplicate_records(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed records, adding an occurrence count (``copies``) and the first line id."""
    return (
        parse_employees(lines)
        .accepted.groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("copies"), F.min("line_id").alias("first_line_id"))
    )


def get_top_salaries_per_dept(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` highest-paid employees per department, based on their latest records."""
    employees = get_current_employees(lines, "dept_id", "salary", "emp_info")
    return top_per_group(employees, ["dept_id"], [desc("salary"), "emp_id"], k)


def compute_dept_salary_stats(lines: DataFrame) -> DataFrame:
    """Compute each department's current headcount, payroll and exact salary quartiles."""
    employees = get_current_employees(lines, "dept_id", "salary")
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    stats = exact_quantiles(employees, ["dept_id"], "salary", quartiles)
    return stats.withColumnsRenamed(
        {"value_count": "headcount", "value_sum": "payroll"}
    )


def salary_ranking(lines: DataFrame) -> DataFrame:
    """Rank all current employees globally by salary, highest first.

    ``place`` is a unique row number, with ties broken by ascending id. Equal salaries share a
    ``salary_rank``. ``decile`` ranges from 1 (highest paid) to 10.
    """
    employees = get_current_employees(lines, "salary")
    numbered, headcount = materialize_with_count(
        ordered_window(employees, [], [desc("salary"), "emp_id"], number="place")
    )
    ranks = numbered.groupBy("salary").agg(F.min("place").alias("salary_rank"))
    decile = expr(f"1 + 10 * (place - 1) div {max(headcount, 1)}").cast("int")
    return lookup_join(numbered, ranks, "salary").select(
        *numbered.columns, "salary_rank", decile.alias("decile")
    )


def write_salary_ranking(lines: DataFrame, output_path: str) -> DataFrame:
    """Rank all current employees by salary and write them as a table in that order."""
    return write_sorted_table(salary_ranking(lines), output_path, ["place"])
