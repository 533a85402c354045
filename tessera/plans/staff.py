"""Staff summaries over ``employees`` and ``departments``: per-department
statistics, joins, embedded employee lists and a collection refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import documents as docs
from tessera.operators.relational import join_inner, join_lookup


def department_summary(staff: DataFrame) -> DataFrame:
    """Average age and total salary per department name."""
    return staff.groupBy("department").agg(
        F.avg("age").alias("avg_age"), F.sum("salary").cast("long").alias("total_salary")
    )


def salary_stats(employees: DataFrame) -> DataFrame:
    """Average, count and total salary per department id, highest average first."""
    return (
        employees.groupBy("dept_id")
        .agg(
            F.avg("salary").alias("avg_salary"),
            F.count(F.lit(1)).alias("count"),
            F.sum("salary").cast("long").alias("total_salary"),
        )
        .orderBy(F.col("avg_salary").desc_nulls_last(), F.col("dept_id").asc_nulls_first())
    )


def employee_department_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with their department's name and location."""
    joined = join_inner(employees, departments, "dept_id")
    return joined.select("dept_id", "emp_id", "name", "age", "salary", "department", "dept_name", "location")


def departments_with_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department with its employees embedded as an array."""
    return join_lookup(departments, employees, "dept_id", "dept_id", "employees", ["emp_id", "name"], "emp_id").select(
        "dept_id", "dept_name", "location", "employees"
    )


def raise_first_salary(employees: DataFrame, pct: str = "1.05") -> DataFrame:
    """The employee with the smallest ``emp_id`` gets ``round(salary * pct)``,
    half up, in exact decimal arithmetic; a NULL salary stays NULL."""
    factor = F.lit(pct).cast("decimal(10,4)")
    raised = F.round(F.col("salary").cast("decimal(18,2)") * factor, 0).cast("int")
    return docs.update_one(employees, F.lit(True), {"salary": raised}, id_col="emp_id")


def remove_department(departments: DataFrame, dept_id: int = 20) -> DataFrame:
    """The departments without ``dept_id``."""
    return docs.delete_many(departments, F.col("dept_id") == dept_id)


DEPARTMENT_SUMMARY_SQL = """
SELECT department, avg(age) AS avg_age, CAST(sum(salary) AS BIGINT) AS total_salary FROM employees GROUP BY department
"""

SALARY_STATS_SQL = """
SELECT dept_id, avg(salary) AS avg_salary, count(*) AS count, CAST(sum(salary) AS BIGINT) AS total_salary
FROM employees GROUP BY dept_id
"""

EMPLOYEE_DEPARTMENT_JOIN_SQL = """
SELECT e.dept_id, e.emp_id, e.name, e.age, e.salary, e.department, d.dept_name, d.location
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""

DEPARTMENTS_WITH_EMPLOYEES_SQL = """
SELECT d.dept_id, d.dept_name, d.location,
       coalesce((SELECT list({'emp_id': e.emp_id, 'name': e.name} ORDER BY e.emp_id)
                 FROM employees e WHERE e.dept_id = d.dept_id), []) AS employees
FROM departments d
"""

EMPLOYEE_COLLECTION_REFRESH_SQL = """
WITH e AS (
  SELECT dept_id,
         CASE WHEN emp_id = (SELECT min(emp_id) FROM employees)
              THEN CAST(round(CAST(salary AS DECIMAL(18,2)) * CAST(1.05 AS DECIMAL(10,4)), 0) AS INT)
              ELSE salary END AS salary
  FROM employees
)
SELECT dept_id, avg(salary) AS avg_salary, count(*) AS count, CAST(sum(salary) AS BIGINT) AS total_salary
FROM e GROUP BY dept_id
"""
