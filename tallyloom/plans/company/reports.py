"""Employee, department and project reports. Name lookups resolve to the smallest matching ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyloom.operators.changes import get_min_matching_key
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.company.documents import CompanyTables


def build_pay_report(company: CompanyTables) -> DataFrame:
    """Return the roster of employees with a department, plus the highest-paid employee overall."""
    with_salary = company.employees.dropna(subset="salary")
    top_paid = with_salary.orderBy(desc("salary"), "doc_id").limit(1)

    def build_section(name: str, employees: DataFrame, how: str) -> DataFrame:
        output_cols = ("employee_id", "employee_name", "salary", "department_name")
        joined = _with_department(employees, company.departments, how)
        return joined.select(lit(name).alias("section"), *output_cols)

    roster = build_section("roster", company.employees, "inner")
    return roster.unionByName(build_section("top_paid", top_paid, "left"))


def join_projects_with_owners(company: CompanyTables) -> DataFrame:
    """Left join each project to its owner and the owner's department, with nulls if unmatched."""
    employees = _with_department(company.employees, company.departments, "left")
    owners = employees.select("employee_id", "employee_name", "department_name")
    return lookup_join(company.projects, owners, "employee_id").select(
        col("doc_id").alias("project_id"), "title", "employee_name", "department_name"
    )


def projects_of_employee(company: CompanyTables, name: str) -> DataFrame:
    """Return the named employee's projects, using the smallest ID if several employees match."""
    projects = _get_children_by_parent_name(
        company.projects, "employee_id", "title", company.employees, name
    )
    return _with_relation_label("projects_of_employee", projects)


def employees_of_department(company: CompanyTables, name: str) -> DataFrame:
    """Return the named department's employees, using the smallest ID if several match."""
    employees = _get_children_by_parent_name(
        company.employees, "department_id", "name", company.departments, name
    )
    return _with_relation_label("employees_of_department", employees)


def count_children_by_parent(company: CompanyTables) -> DataFrame:
    """Count employees per department name and projects per employee name."""
    employee_counts = _count_by_parent_name(
        company.employees, "department_id", company.departments
    )
    project_counts = _count_by_parent_name(
        company.projects, "employee_id", company.employees
    )
    return _with_relation_label(
        "employees_per_department", employee_counts
    ).unionByName(_with_relation_label("projects_per_employee", project_counts))


def _with_department(
    employees: DataFrame, departments: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        employees.withColumnsRenamed(
            {"doc_id": "employee_id", "name": "employee_name"}
        ),
        departments.withColumnsRenamed(
            {"doc_id": "department_id", "name": "department_name"}
        ),
        "department_id",
        how,
    )


def _get_children_by_parent_name(
    children: DataFrame,
    foreign_key: str,
    label_col: str,
    parents: DataFrame,
    parent_name: str,
) -> DataFrame:
    parent_id = get_min_matching_key(parents, col("name") == parent_name, "doc_id")
    return children.filter(col(foreign_key) == parent_id).select(
        col("doc_id").alias("child_id"),
        col(foreign_key).alias("parent_id"),
        col(label_col).alias("child_label"),
    )


def _count_by_parent_name(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Count children per parent name, pre-aggregating by parent ID to avoid join skew."""
    counts_by_id = children.groupBy(col(foreign_key).alias("doc_id")).count()
    by_name = counts_by_id.join(parents, "doc_id").groupBy(
        col("name").alias("parent_name")
    )
    return by_name.agg(F.sum("count").alias("child_count"))


def _with_relation_label(relation: str, df: DataFrame) -> DataFrame:
    return df.select(lit(relation).alias("relation"), "*")
