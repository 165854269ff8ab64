"""Incremental department payroll aggregates over a stream of hires, transfers and raises."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallymill.jobs.employees.records import parse_employees
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.workspace import materialize
from tallymill.sinks.merge import join_existing_rows
from tallymill.sinks.store import TOMBSTONE_COLUMN, Table
from tallymill.streaming.job import StreamJob

EMPLOYEES = Table(
    "employees",
    "emp_id int, dept_id string, salary int, line_id bigint",
    keys=("emp_id",),
)
SALARIES = Table(
    "salaries",
    "dept_id string, salary int, headcount bigint",
    keys=("dept_id", "salary"),
    lookup_depth=1,
)
DEPARTMENTS = Table(
    "departments",
    "dept_id string, headcount bigint, payroll bigint, top_salary int",
    keys=("dept_id",),
)


class DeptPayrollStream(StreamJob):
    """Maintains each department's headcount, payroll and top salary.

    A running maximum does not support retraction when the top earner leaves, so the job stores the
    headcount per department and salary and re-aggregates the departments affected by each batch.
    Each employee's stored record determines what to retract when an update arrives. Malformed lines
    go to ``rejected``.
    """

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_employees(source)
        records = parsed.accepted.select("emp_id", "dept_id", "salary", "line_id")
        return {
            "payroll": self._committing(records, self._apply),
            "rejected": self._appending(parsed.rejected, "rejected"),
        }

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        latest_df = latest_per_key(batch_df, ["emp_id"], "line_id")
        joined_df = join_existing_rows(self.store, EMPLOYEES, latest_df)
        changed_df = materialize(
            joined_df.where("_stored IS NULL OR line_id > _stored.line_id")
        )
        additions = changed_df.selectExpr(
            "dept_id", "salary", "1L AS headcount", "true AS touched"
        )
        retractions = changed_df.selectExpr(
            "_stored.dept_id", "_stored.salary", "-1L", "true"
        ).dropna()
        deltas = additions.union(retractions)
        affected_depts = materialize(deltas.select("dept_id").distinct())
        stored_salaries = self.store.matching(SALARIES, affected_depts).withColumn(
            "touched", lit(False)
        )
        headcount = F.sum("headcount").alias("headcount")
        is_empty = col("headcount") == 0
        by_salary = deltas.union(stored_salaries).groupBy(*SALARIES.keys)
        salaries = materialize(
            by_salary.agg(headcount, bool_or("touched").alias("touched"))
        )
        departments = salaries.groupBy("dept_id").agg(
            headcount,
            F.sum(col("headcount") * col("salary")).alias("payroll"),
            F.max(when(~is_empty, col("salary"))).alias("top_salary"),
        )
        upserts = {
            EMPLOYEES: changed_df,
            SALARIES: salaries.where("touched").withColumn(TOMBSTONE_COLUMN, is_empty),
            DEPARTMENTS: departments.withColumn(TOMBSTONE_COLUMN, is_empty),
        }
        self.store.commit(upsert=upserts, version=version)

    def result(self) -> DataFrame:
        return self.store.read(DEPARTMENTS)
