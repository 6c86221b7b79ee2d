"""Tests for loading the company collections and applying sequential edits."""

import pytest

from tallyloom.plans.company.documents import (
    MALFORMED_DOCUMENTS_TABLE,
    CompanyTables,
    load_documents,
    read_export,
)
from tallyloom.plans.company.maintenance import DocumentEditor
from tallyloom.plans.company.reports import join_projects_with_owners
from tallyloom.sources.tables import read_table
from tests.comparison import collect_rows


@pytest.fixture
def loaded(spark, odd_dir, store):
    load_documents(read_table(spark, odd_dir, "company_docs"), store)
    return store


def test_load_creates_table_per_collection_and_preserves_malformed_documents(loaded):
    assert [df.count() for df in CompanyTables.read(loaded)] == [5, 8, 8]
    malformed_docs = dict(
        collect_rows(loaded.read(MALFORMED_DOCUMENTS_TABLE).select("doc_id", "body"))
    )
    assert sorted(malformed_docs) == ["11", "12", "13", "19", "20", "21"]
    assert malformed_docs["20"] == "null"


def test_object_ids_are_parsed_from_database_export(spark, tmp_path):
    dept_oid, employee_oid, project_oid = (
        f'{{"$oid": "{digit * 24}"}}' for digit in "abc"
    )
    (tmp_path / "departments.json").write_text(
        f'{{"name": "Data", "_id": {dept_oid}}}\n'
    )
    (tmp_path / "employees.json").write_text(
        f'{{"_id": {employee_oid}, "department_id": {dept_oid}}}\n'
    )
    (tmp_path / "projects.json").write_text(
        f'{{"_id": {project_oid}, "employee_id": {employee_oid}}}\n{{"_id": "cut off", "tit\n'
    )
    joined_df = join_projects_with_owners(
        CompanyTables.parse(read_export(spark, str(tmp_path)))
    )
    assert sorted(collect_rows(joined_df)) == [
        ("c" * 24, None, None, "Data"),
        ("cut off", None, None, None),
    ]


def test_edits_are_applied_sequentially(loaded):
    editor = DocumentEditor(loaded)
    editor.close_department("Audit")
    editor.rename_department("Audit", "Review")
    editor.add_employee("e", "Newcomer", 28, department="Review")
    editor.add_employee("never", "Nobody", 28, department="Audit")
    editor.add_project("p", "First Task", employee="Newcomer")
    editor.set_age("Newcomer", 30)
    editor.add_years(2)
    assert [count for _, count in editor.save()] == [1, 1, 1, 1, 0, 1, 1, 9]

    company = CompanyTables.read(loaded)
    assert collect_rows(company.employees.filter("doc_id = 'e'")) == [
        ("e", "Newcomer", 32, None, "02")
    ]
    joined_df = join_projects_with_owners(company).filter("project_id = 'p'")
    assert collect_rows(joined_df) == [("p", "First Task", "Newcomer", "Review")]
