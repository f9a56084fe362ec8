"""Declarative data quality checks and a runner that evaluates a whole suite at once.

Unique, not-null, accepted-values and relationship checks can all be derived from per-table value counts.
A suite therefore scans each table once, counts values in a single pre-aggregated shuffle and needs no joins,
regardless of the number of checks. Only business rules run as separate queries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_or_zero
from storemart.models.catalog import Tables
from storemart.operators.combine import (
    Record,
    explode_records,
    aggregate_to_rows,
    union_all,
)
from storemart.session import run_concurrently

RESULT_SCHEMA = "model string, check_name string, column_name string, failures bigint, status string"


@dataclass(frozen=True)
class ColumnCheck:
    """A check on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str

    def models(self) -> tuple[str, ...]:
        """Return the models whose value counts this check needs."""
        return (self.model,)

    def failures(self, count_columns: Mapping[str, str]) -> Column:
        """Return the failure count for one distinct `value`. `count_columns` maps each model to its count column."""
        raise NotImplementedError


class Unique(ColumnCheck):
    """Counts the distinct non-null values that are duplicated."""

    name = "unique"

    def failures(self, count_columns: Mapping[str, str]) -> Column:
        return F.expr(
            f"if(value IS NOT NULL AND {count_columns[self.model]} > 1, 1, 0)"
        )


class NotNull(ColumnCheck):
    """Counts the rows where the column is null."""

    name = "not_null"

    def failures(self, count_columns: Mapping[str, str]) -> Column:
        return F.expr(f"if(value IS NULL, {count_columns[self.model]}, 0)")


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    """Counts the distinct non-null values that are not in the accepted list."""

    name = "accepted_values"
    accepted: tuple[str, ...]

    def failures(self, count_columns: Mapping[str, str]) -> Column:
        return F.when(
            ~F.col("value").isin(*self.accepted)
            & (F.col(count_columns[self.model]) > 0),
            1,
        )


@dataclass(frozen=True)
class Relationship(ColumnCheck):
    """Counts the rows whose non-null foreign key is missing from the parent's column of the same name."""

    name = "relationships"
    parent: str

    def models(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def failures(self, count_columns: Mapping[str, str]) -> Column:
        return F.expr(
            f"if(value IS NOT NULL AND {count_columns[self.parent]} = 0, {count_columns[self.model]}, 0)"
        )


@dataclass(frozen=True)
class Rule:
    """Counts the rows that a business rule returns for the tables named in `inputs`."""

    model: str
    name: str
    find: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    column: str = "*"

    def offending_rows(self, tables: Tables) -> DataFrame:
        """Return the rows that violate the rule."""
        return self.find(*[tables[name] for name in self.inputs])


Check = ColumnCheck | Rule


def _build_result_record(check: Check, failures: Column) -> Record:
    return {
        "model": check.model,
        "check_name": check.name,
        "column_name": check.column,
        "failures": failures,
    }


def _get_models_by_column(checks: Sequence[ColumnCheck]) -> dict[str, list[str]]:
    """Map each checked column name to the models in which its values must be counted."""
    models_by_column: dict[str, list[str]] = {}
    for check in checks:
        models = models_by_column.setdefault(check.column, [])
        models.extend(model for model in check.models() if model not in models)
    return models_by_column


def _count_values(tables: Tables, models_by_column: dict[str, list[str]]) -> DataFrame:
    """Return one row per `column_no` and `value`, where `rows_<n>` is its row count in that column's nth model."""
    records_by_model: dict[str, list[Record]] = {}
    for column_index, (column, models) in enumerate(models_by_column.items()):
        value = F.col(column).cast("string")
        for model_index, model in enumerate(models):
            records_by_model.setdefault(model, []).append(
                {"column_no": column_index, "holder": model_index, "value": value}
            )
    count_exprs = [
        F.expr(f"count_if(holder = {n}) AS rows_{n}")
        for n in range(max(map(len, models_by_column.values())))
    ]
    unpivoted = union_all(
        tables[model].select(explode_records(records))
        for model, records in records_by_model.items()
    )
    return unpivoted.groupBy("column_no", "value").agg(*count_exprs)


def _run_column_checks(tables: Tables, checks: Sequence[ColumnCheck]) -> DataFrame:
    models_by_column = _get_models_by_column(checks)
    column_filters = {
        column: F.expr(f"column_no = {column_index}")
        for column_index, column in enumerate(models_by_column)
    }

    def count_failures(check: ColumnCheck) -> Column:
        count_columns = {
            model: f"rows_{model_index}"
            for model_index, model in enumerate(models_by_column[check.column])
        }
        return sum_or_zero(
            F.when(column_filters[check.column], check.failures(count_columns))
        )

    return aggregate_to_rows(
        _count_values(tables, models_by_column),
        [_build_result_record(check, count_failures(check)) for check in checks],
    )


def quality_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count and `pass` or `fail`. All checks run even if some fail."""

    def count_violations(rule: Rule) -> DataFrame:
        return aggregate_to_rows(
            rule.offending_rows(tables), [_build_result_record(rule, F.count("*"))]
        )

    column_checks = [check for check in checks if isinstance(check, ColumnCheck)]
    results = [_run_column_checks(tables, column_checks)] if column_checks else []
    # Rules with joins first run a job to detect hot keys. Those jobs are independent, so run them concurrently.
    results += run_concurrently(
        tables.spark,
        count_violations,
        [check for check in checks if isinstance(check, Rule)],
    )
    return union_all(results).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
