"""Write-audit-publish quality gates: a table that fails its checks is never published."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_or_zero
from storemart.models.catalog import MARTS, PUBLISHED, STAGING, Tables, upstream
from storemart.operators.combine import count_table_rows
from storemart.operators.dedupe import get_latest_records
from storemart.plans.build import (
    stage_marts,
    iter_dependency_layers,
    register_published_views,
)
from storemart.quality.checks import RESULT_SCHEMA, Check, quality_report
from storemart.quality.rules import any_negative
from storemart.quality.suites import MART_CHECKS, STAGING_CHECKS
from storemart.session import create_local_df
from storemart.sources.schemas import SNAPSHOT_KEY, STOCK_QUANTITIES
from storemart.sources.warehouse import Warehouse

CHECK_RESULTS = "check_results"


@dataclass
class BuildReport:
    """The outcome of a gated build: the result of every check that ran and the row count of each published mart."""

    marts: Sequence[str]
    results: list[Row] = field(default_factory=list)
    published_rows: dict[str, int] = field(default_factory=dict)

    def failing(self, models: Collection[str]) -> list[Row]:
        """Return the failed checks for the given models."""
        return [
            result
            for result in self.results
            if result.status == "fail" and result.model in models
        ]

    def status(self, mart: str) -> str:
        """Return `published`, `skipped` if an upstream check failed, or `failed` if the mart's own checks did."""
        if mart in self.published_rows:
            return "published"
        return "skipped" if self.failing(upstream(mart)) else "failed"

    def outcomes(self) -> list[tuple[str, str, int, int | None]]:
        """Return (name, status, failed staging check count, row count if published) for each mart."""
        return [
            (
                mart,
                self.status(mart),
                len(self.failing(upstream(mart) & STAGING.keys())),
                self.published_rows.get(mart),
            )
            for mart in self.marts
        ]


def _run_checks(
    tables: Tables, suite: Sequence[Check], models: Collection[str]
) -> list[Row]:
    checks = [check for check in suite if check.model in models]
    return quality_report(tables, checks).collect() if checks else []


def build_with_checks(
    tables: Tables,
    warehouse: Warehouse,
    marts: Collection[str] | None = None,
    by_date: bool = False,
) -> BuildReport:
    """Build the given marts (default: all) with quality checks, and write the results to `check_results`.

    A failing model blocks only its downstream models. A blocked or failed mart keeps serving its
    previous version.
    """
    report = BuildReport(list(MARTS if marts is None else marts))
    layers = list(iter_dependency_layers(report.marts))
    staging_models = STAGING if marts is None else set().union(*map(upstream, marts))
    report.results += _run_checks(tables, STAGING_CHECKS, staging_models)

    candidate_tables = tables.using_stored(warehouse, MARTS.keys() - set(report.marts))
    for layer in layers:
        drafts = stage_marts(
            candidate_tables,
            warehouse,
            [m for m in layer if not report.failing(upstream(m))],
            by_date,
        )
        candidate_tables = candidate_tables.using(
            {mart: warehouse.open(draft) for mart, draft in drafts.items()}
        )
        views = [view for view, model in PUBLISHED.items() if model.inputs[0] in drafts]
        report.results += _run_checks(candidate_tables, MART_CHECKS, [*drafts, *views])
        passed_marts = [mart for mart in drafts if not report.failing([mart])]
        for mart in passed_marts:
            warehouse.publish(drafts[mart])
        report.published_rows |= count_table_rows(candidate_tables.pick(passed_marts))

    warehouse.replace(
        CHECK_RESULTS, create_local_df(tables.spark, report.results, RESULT_SCHEMA)
    )
    register_published_views(tables, warehouse)
    return report


class AuditResult(NamedTuple):
    """The result of auditing a candidate table before publishing."""

    candidate_rows: int
    offending_rows: int
    published: bool


def write_audit_publish(
    warehouse: Warehouse,
    table: str,
    candidate_df: DataFrame,
    key_columns: Sequence[str],
    is_invalid: Column,
) -> AuditResult:
    """Write `candidate_df` as a draft, audit the written data, and publish it as `table` only if every row is valid.

    A row is invalid if its key contains a null or is duplicated, or if `is_invalid` is true for it.
    """
    draft = warehouse.draft(table, candidate_df)
    key_counts_df = (
        warehouse.open(draft)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("rows"), F.count_if(is_invalid).alias("bad"))
    )
    has_invalid_key = F.greatest(
        F.col("rows") > 1, *[F.col(name).isNull() for name in key_columns]
    )
    row_count, invalid_count = key_counts_df.agg(
        sum_or_zero("rows"),
        sum_or_zero(F.when(has_invalid_key, F.col("rows")).otherwise(F.col("bad"))),
    ).first()
    if not invalid_count:
        warehouse.publish(draft)
    return AuditResult(row_count, invalid_count, published=not invalid_count)


def publish_stock(
    warehouse: Warehouse, table: str, snapshots: DataFrame
) -> AuditResult:
    """Publish a stock table only if its keys are unique and non-null and no quantity is negative."""
    return write_audit_publish(
        warehouse, table, snapshots, SNAPSHOT_KEY, any_negative(*STOCK_QUANTITIES)
    )


def repair_stock_feed(snapshots: DataFrame) -> DataFrame:
    """Deduplicate the stock feed to the latest record per key, then drop records with a negative quantity."""
    has_negative_quantity = F.coalesce(any_negative(*STOCK_QUANTITIES), F.lit(False))
    return get_latest_records(snapshots, *SNAPSHOT_KEY).filter(~has_negative_quantity)
