"""Database integrity constraints, validated over entire tables.

As in SQL, null satisfies every constraint except ``NotNull``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    length,
    lit,
    struct,
    when,
)

from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import materialize, run_for_each


@dataclass(frozen=True)
class NotNull:
    """The column must not be null."""

    column: str
    name: ClassVar[str] = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class OneOf:
    """The column must exactly match one of the allowed values."""

    column: str
    values: tuple[str, ...]
    name: ClassVar[str] = "enum"

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class MaxLength:
    """The column's string length must not exceed ``characters``."""

    column: str
    characters: int
    name: ClassVar[str] = "length"

    def broken(self) -> Column:
        return length(self.column) > self.characters


@dataclass(frozen=True)
class Unique:
    """The column must be unique. Every row sharing a duplicate value violates the rule."""

    column: str
    name: ClassVar[str] = "unique"

    def repeated_values(self, df: DataFrame) -> DataFrame:
        """Return the non-null values that appear in more than one row."""
        counts_df = (
            df.dropna(subset=self.column)
            .groupBy(self.column)
            .agg(count("*").alias("_n"))
        )
        return counts_df.filter(col("_n") > 1).select(self.column)


@dataclass(frozen=True)
class ForeignKey:
    """The column's value must exist in ``parent_column`` of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    name: ClassVar[str] = "foreign_key"

    def known_values(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the distinct parent keys, aliased to the foreign key column name."""
        return (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )


ValueRule = NotNull | OneOf | MaxLength
Rule = ValueRule | Unique | ForeignKey


@dataclass(frozen=True)
class TableRules:
    """A table's primary key, which must be non-null and unique, and any additional rules."""

    key: str
    further: Sequence[Rule] = ()

    def of_kind(self, rule_type: type) -> list:
        rules = dict.fromkeys([NotNull(self.key), Unique(self.key), *self.further])
        return [rule for rule in rules if isinstance(rule, rule_type)]


def find_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> DataFrame:
    """Return one row per violation: ``table_name``, ``row_id``, ``column_name``, ``rule``.

    A table's value rules are checked in one scan. A uniqueness rule shuffles only its own column.
    Duplicate values are materialized so a small set can be broadcast, avoiding a second shuffle.
    """

    def find_table_violations(table_name: str) -> DataFrame:
        df = tables[table_name]
        table_rules = rules[table_name]
        id_cols = [
            lit(table_name).alias("table_name"),
            col(table_rules.key).alias("row_id"),
        ]
        value_rules = table_rules.of_kind(ValueRule)
        violations = array(
            *[when(rule.broken(), _violation_struct(rule)) for rule in value_rules]
        )
        invalid_df = df.filter(_any_rule_violated(value_rules))
        violations_df = invalid_df.select(
            *id_cols, explode(array_compact(violations)).alias("breach")
        )
        for rule in table_rules.of_kind(Unique | ForeignKey):
            non_null_df = df.select(*{table_rules.key, rule.column}).dropna(
                subset=rule.column
            )
            if isinstance(rule, Unique):
                lookup_df = materialize(rule.repeated_values(df))
                how = "left_semi"
            else:
                lookup_df = rule.known_values(tables)
                how = "left_anti"
            failed_df = lookup_join(non_null_df, lookup_df, rule.column, how)
            violations_df = violations_df.unionByName(
                failed_df.select(*id_cols, _violation_struct(rule).alias("breach"))
            )
        return violations_df.select("table_name", "row_id", "breach.*")

    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.unionByName,
        run_for_each(spark, find_table_violations, rules).values(),
    )


def validate_rows(
    df: DataFrame, rules: TableRules, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``refusal`` column with each row's rejection reason, or null if the row is valid.

    The first applicable reason is used: ``bad_value``, ``repeated_value`` or ``no_parent``.
    """
    rejection_reason = when(_any_rule_violated(rules.of_kind(ValueRule)), "bad_value")
    flagged_df = df
    for i, rule in enumerate([*rules.of_kind(Unique), *rules.of_kind(ForeignKey)]):
        flag_col = f"_listed_{i}"
        if isinstance(rule, Unique):
            lookup_df = materialize(rule.repeated_values(df))
            rejection_reason = rejection_reason.when(col(flag_col), "repeated_value")
        else:
            lookup_df = rule.known_values(parent_tables)
            is_orphan = col(rule.column).isNotNull() & col(flag_col).isNull()
            rejection_reason = rejection_reason.when(is_orphan, "no_parent")
        flagged_df = lookup_join(
            flagged_df, lookup_df.withColumn(flag_col, lit(True)), rule.column
        )
    return flagged_df.select(*df.columns, rejection_reason.alias("refusal"))


def sort_tables_by_dependency(rules: Mapping[str, TableRules]) -> list[str]:
    """Return table names topologically sorted by foreign key, with parents before children."""
    dependencies = {
        table_name: [
            rule.parent
            for rule in table_rules.of_kind(ForeignKey)
            if rule.parent in rules
        ]
        for table_name, table_rules in rules.items()
    }
    return list(TopologicalSorter(dependencies).static_order())


def _any_rule_violated(rules: Sequence[ValueRule]) -> Column:
    return reduce(or_, (rule.broken() for rule in rules))


def _violation_struct(rule: Rule) -> Column:
    return struct(lit(rule.column).alias("column_name"), lit(rule.name).alias("rule"))
