"""Staff jobs over ``employees`` and ``departments``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import staff as plan
from tessera.session import run_folder
from tessera.sources.files import scan_csv
from tessera.sources.sinks import replace_collection, sink_csv
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)


def _e(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _d(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


def department_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Average age and total salary per department, written as CSV with a header."""
    result = plan.department_summary(_e(spark, root))
    target = out or run_folder(spark, "department_summary") + "/department_summary"
    sink_csv(result, target, header=True)
    return scan_csv(spark, target, schema=result.schema, header=True)


def employee_department_join(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Employees with their department's name and location, written as CSV;
    refuses an output path that overlaps either input."""
    employees, departments = _e(spark, root), _d(spark, root)
    result = plan.employee_department_join(employees, departments)
    target = out or run_folder(spark, "employee_department_join") + "/employees"
    sink_csv(result, target, header=True)
    return scan_csv(spark, target, schema=result.schema, header=True)


def departments_with_employees(spark: SparkSession, root: str) -> DataFrame:
    return plan.departments_with_employees(_e(spark, root), _d(spark, root))


def salary_stats(spark: SparkSession, root: str) -> DataFrame:
    return plan.salary_stats(_e(spark, root))


def employee_collection_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reload the staff collections from empty, raise the first employee's
    salary by 5%, remove department 20, log each collection's size and return
    the salary statistics of the new employee collection."""
    base = out or run_folder(spark, "employee_collection_refresh")
    n_emp = replace_collection(_e(spark, root), f"{base}/employees")
    n_dep = replace_collection(_d(spark, root), f"{base}/departments")
    employees = spark.read.parquet(f"{base}/employees")
    departments = spark.read.parquet(f"{base}/departments")
    n_emp2 = replace_collection(plan.raise_first_salary(employees), f"{base}/employees_v2")
    n_dep2 = replace_collection(plan.remove_department(departments), f"{base}/departments_v2")
    log.info("employees %d -> %d, departments %d -> %d", n_emp, n_emp2, n_dep, n_dep2)
    return plan.salary_stats(spark.read.parquet(f"{base}/employees_v2"))
