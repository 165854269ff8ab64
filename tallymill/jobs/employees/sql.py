"""DuckDB reference queries for the employee jobs."""

from tallymill.functions.sql import parse_int32, split_trimmed_fields

RECORDS = f"""
    SELECT line_id, {parse_int32("f[1]")} AS emp_id, f[2] AS dept_id, {parse_int32("f[3]")} AS salary,
           f[4] AS emp_info
    FROM (SELECT line_id, {split_trimmed_fields("line", "|")} AS f FROM employee_lines)
    WHERE len(f) >= 4 AND emp_id IS NOT NULL AND salary IS NOT NULL
"""

CURRENT_EMPLOYEES = (
    f"FROM ({RECORDS}) QUALIFY line_id = max(line_id) OVER (PARTITION BY emp_id)"
)

DISTINCT_RECORDS = f"""
    SELECT emp_id, dept_id, salary, emp_info, count(*) AS copies, min(line_id) AS first_line_id
    FROM ({RECORDS}) GROUP BY emp_id, dept_id, salary, emp_info
"""

TOP_SALARIES = f"""
    SELECT (row_number() OVER (ORDER BY salary DESC, emp_id, dept_id, emp_info))::INT AS place,
           emp_id, dept_id, salary, emp_info,
           concat_ws('|', emp_id, dept_id, salary, emp_info) AS out_line
    FROM ({DISTINCT_RECORDS}) QUALIFY place <= 3
"""

TOP_SALARIES_PER_DEPT = f"""
    SELECT dept_id,
           (row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id))::INT AS place,
           emp_id, salary, emp_info
    FROM ({CURRENT_EMPLOYEES}) QUALIFY place <= 3
"""

DEPT_SALARY_STATS = f"""
    SELECT dept_id, count(*) AS headcount, sum(salary)::BIGINT AS payroll,
           quantile_cont(salary::DOUBLE, 0.25) AS p25, quantile_cont(salary::DOUBLE, 0.5) AS p50,
           quantile_cont(salary::DOUBLE, 0.75) AS p75
    FROM ({CURRENT_EMPLOYEES}) GROUP BY dept_id
"""

SALARY_RANKING = f"""
    SELECT emp_id, salary, row_number() OVER (ORDER BY salary DESC, emp_id) AS place,
           rank() OVER (ORDER BY salary DESC) AS salary_rank,
           (1 + 10 * (place - 1) // count(*) OVER ())::INT AS decile
    FROM ({CURRENT_EMPLOYEES})
"""

DEPARTMENT_TRANSFERS = f"""
    SELECT from_dept, to_dept, count(DISTINCT emp_id) AS employee_count, count(*) AS move_count,
           avg(raise) AS mean_raise
    FROM (SELECT emp_id, lag(dept_id) OVER w AS from_dept, dept_id AS to_dept,
                 salary::BIGINT - lag(salary) OVER w AS raise
          FROM ({DISTINCT_RECORDS}) WINDOW w AS (PARTITION BY emp_id ORDER BY first_line_id))
    WHERE from_dept <> to_dept GROUP BY from_dept, to_dept
"""
