"""Apply inserts, updates and deletes to the company collections and write them in one batch."""

from __future__ import annotations

import logging
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyloom.operators import changes
from tallyloom.operators.changes import ChangeResult
from tallyloom.plans.company.documents import CompanyTables
from tallyloom.sources.stores import Store, replace_tables

logger = logging.getLogger(__name__)


class DocumentEditor:
    """Stage a sequence of changes, each applied to the result of the previous one.

    Lookups by name or title resolve to the matching document with the smallest ID. A change with
    no match is skipped. Writes are deferred until ``save``, which overwrites each collection once
    regardless of the number of changes.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._company = CompanyTables.read(store)
        self._steps: list[tuple[str, DataFrame]] = []

    def set_age(self, employee: str, age: int) -> None:
        """Set an employee's age."""
        matches_name = col("name") == employee
        change = changes.update_first(
            self._company.employees, matches_name, {"age": age}, "doc_id"
        )
        self._record(f"set the age of {employee}", employees=change)

    def add_years(self, years: int = 1) -> None:
        """Increment every employee's age by ``years``, treating a null age as 0."""
        updates = {"age": coalesce("age", lit(0)) + years}
        change = changes.update_where(self._company.employees, lit(True), updates)
        self._record(f"add {years} to every age", employees=change)

    def add_employee(self, doc_id: str, name: str, age: int, department: str) -> None:
        """Add an employee to the named department."""
        row = self._document(
            doc_id=doc_id, name=name, age=age, department_id=department
        )
        departments, employees, _ = self._company
        change = changes.insert_with_lookup(
            employees, row, departments, "department_id", "name", "doc_id"
        )
        self._record(f"add employee {name}", employees=change)

    def rename_department(self, name: str, new_name: str) -> None:
        """Rename a department."""
        matches_name = col("name") == name
        change = changes.update_first(
            self._company.departments, matches_name, {"name": new_name}, "doc_id"
        )
        self._record(f"rename department {name}", departments=change)

    def close_department(self, name: str) -> None:
        """Delete a department and set its employees' ``department_id`` to null."""
        departments, employees, _ = self._company
        deleted, unlinked = changes.delete_first_and_unlink(
            departments, employees, col("name") == name, "doc_id", "department_id"
        )
        self._record(
            f"close department {name}", departments=deleted, employees=unlinked
        )

    def add_project(self, doc_id: str, title: str, employee: str) -> None:
        """Add a project for the named employee."""
        row = self._document(doc_id=doc_id, title=title, employee_id=employee)
        change = changes.insert_with_lookup(
            self._company.projects,
            row,
            self._company.employees,
            "employee_id",
            "name",
            "doc_id",
        )
        self._record(f"add project {title}", projects=change)

    def delete_project(self, title: str) -> None:
        """Delete a project."""
        change = changes.delete_first(
            self._company.projects, col("title") == title, "doc_id"
        )
        self._record(f"delete project {title}", projects=change)

    def save(self) -> list[tuple[str, int]]:
        """Write the collections and return each change's description and affected row count."""
        if not self._steps:
            return []
        step_id_dfs = [
            df.select(lit(i).alias("step")) for i, (_, df) in enumerate(self._steps)
        ]
        counts = dict(
            reduce(DataFrame.union, step_id_dfs).groupBy("step").count().collect()
        )
        affected_counts = [
            (step, counts.get(i, 0)) for i, (step, _) in enumerate(self._steps)
        ]
        self._company = CompanyTables(
            **replace_tables(self._store, self._company._asdict())
        )
        self._steps = []
        for step, count in affected_counts:
            logger.info("%s: %d affected", step, count)
        return affected_counts

    def _document(self, **fields: Any) -> DataFrame:
        return self._store.spark.createDataFrame(pa.Table.from_pylist([fields]))

    def _record(self, step: str, **changes_by_collection: ChangeResult) -> None:
        for collection, change in changes_by_collection.items():
            self._company = self._company._replace(**{collection: change.table})
            self._steps.append((f"{step} ({collection})", change.affected))
