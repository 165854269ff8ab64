"""Employee transfers between departments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from tallymill.jobs.employees.salaries import deduplicate_records
from tallymill.operators.ordered import ordered_window
from tallymill.plans.workspace import materialize


def summarize_department_transfers(lines: DataFrame) -> DataFrame:
    """Compute the employee count, transfer count and mean raise per from/to department pair.

    A transfer is a record whose department differs from the employee's previous record. Duplicate
    records keep only their first occurrence, so a resent record never counts as a transfer.
    """
    job = struct("dept_id", col("salary").cast("bigint").alias("salary")).alias("job")
    records = materialize(
        deduplicate_records(lines).select("emp_id", "first_line_id", job)
    )
    job_history = ordered_window(
        records, ["emp_id"], ["first_line_id"], previous={"earlier": "job"}
    )
    return (
        job_history.where("job.dept_id <> earlier.dept_id")
        .groupBy(
            col("earlier.dept_id").alias("from_dept"),
            col("job.dept_id").alias("to_dept"),
        )
        .agg(
            count_distinct("emp_id").alias("employee_count"),
            count("*").alias("move_count"),
            avg(col("job.salary") - col("earlier.salary")).alias("mean_raise"),
        )
    )
