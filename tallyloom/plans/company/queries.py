"""Entry points that run the company jobs and reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.company import reports
from tallyloom.plans.company.documents import CompanyTables, load_documents
from tallyloom.plans.company.maintenance import DocumentEditor
from tallyloom.sources.stores import FolderStore
from tallyloom.sources.tables import read_table


def company_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table per collection and return all parsed documents."""
    return load_documents(
        _read_company_docs(spark, data_dir), FolderStore.scratch(spark, "company")
    )


def company_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collections, apply the maintenance changes and return the saved documents."""
    store = FolderStore.scratch(spark, "company")
    load_documents(_read_company_docs(spark, data_dir), store)
    editor = DocumentEditor(store)
    editor.set_age("Orvel Tanmisk", 27)
    editor.close_department("Audit")
    editor.add_project("new-project", "Lantern Survey", employee="Izbeth Quorane")
    editor.rename_department("PR", "Outreach")
    editor.add_employee("new-employee", "Maudric Velsk", 28, department="Logistics")
    editor.delete_project("Harbor Ledger")
    editor.add_years(1)
    editor.save()
    return CompanyTables.read(store).stacked()


def employee_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees with their department and salary, and identify the highest paid."""
    documents = _read_company_docs(spark, data_dir).filter(
        "collection_name <> 'projects'"
    )
    return reports.build_pay_report(CompanyTables.parse(documents))


def project_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each project to its employee and that employee's department."""
    return reports.join_projects_with_owners(
        CompanyTables.parse(_read_company_docs(spark, data_dir))
    )


def named_parent_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one employee's projects and one department's employees, both looked up by name."""
    company = CompanyTables.parse(_read_company_docs(spark, data_dir))
    projects = reports.projects_of_employee(company, "Orvel Tanmisk")
    return projects.unionByName(reports.employees_of_department(company, "Logistics"))


def company_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per department name and projects per employee name."""
    return reports.count_children_by_parent(
        CompanyTables.parse(_read_company_docs(spark, data_dir))
    )


def _read_company_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_docs")
