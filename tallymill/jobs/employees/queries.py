"""Employee queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.employees import moves, salaries
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table


def top_salaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distinct employee records by salary and write them as a text report."""
    lines = read_table(spark, data_dir, "employee_lines")
    return salaries.write_top_salaries(
        spark, lines, make_temp_path(spark, "top_salaries")
    )


def employee_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct employee records with their occurrence counts."""
    return salaries.deduplicate_records(read_table(spark, data_dir, "employee_lines"))


def top_salaries_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-paid current employees in each department."""
    return salaries.get_top_salaries_per_dept(
        read_table(spark, data_dir, "employee_lines")
    )


def dept_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, payroll and salary quartiles for each department."""
    return salaries.compute_dept_salary_stats(
        read_table(spark, data_dir, "employee_lines")
    )


def salary_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each current employee's row number, rank and decile by salary as a sorted table."""
    lines = read_table(spark, data_dir, "employee_lines")
    return salaries.write_salary_ranking(lines, make_temp_path(spark, "salary_ranking"))


def department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employee transfer counts and the mean raise for each pair of departments."""
    return moves.summarize_department_transfers(
        read_table(spark, data_dir, "employee_lines")
    )
