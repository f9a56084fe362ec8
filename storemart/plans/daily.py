"""The daily job: load the ops sheet, build the marts with quality checks, then scan the raw layer.

It writes two tables, both partitioned by run date: `run_log`, with each stage's status and timing and the
overall run status, and `failed_checks` for alerting. An interrupted run resumes after the last successful
stage. A completed run, even one with failed checks, restarts from the first stage and so picks up corrections.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.models.catalog import MODELS, Tables
from storemart.plans.gates import build_with_checks
from storemart.quality.scan import scan, get_overall_status
from storemart.session import create_local_df
from storemart.sources.schemas import TABS
from storemart.sources.sheets import load_sheets
from storemart.sources.warehouse import Warehouse

RUN_LOG = "run_log"
FAILED_CHECKS = "failed_checks"

_LOG_SCHEMA = (
    "run_date date, run_status string, stage_no bigint, stage string, status string, good_count bigint, "
    "bad_count bigint, started_at timestamp_ntz, seconds double, error string"
)
_ALERT_SCHEMA = "run_date date, stage string, model string, check_name string, column_name string, measured double"


@dataclass
class StageLog:
    """One row of the run log. A stage is `skipped` until it has run."""

    stage_no: int
    stage: str
    status: str = "skipped"
    good_count: int | None = None
    bad_count: int | None = None
    started_at: datetime | None = None
    seconds: float | None = None
    error: str | None = None


@dataclass(frozen=True)
class StageResult:
    """The result of a stage. Each alert is a failed check: (model, check name, column, measured value)."""

    good_count: int
    bad_count: int
    succeeded: bool
    alerts: tuple[tuple[str, str, str | None, float], ...] = ()


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class DailyRun:
    """The daily pipeline run for the date of `tables.as_of`. Sheet tabs are loaded from `sheets_dir`."""

    def __init__(
        self,
        tables: Tables,
        sheets_dir: str,
        warehouse: Warehouse,
        by_date: bool = False,
    ):
        self._tables = tables
        self._sheets_dir = sheets_dir
        self._warehouse = warehouse
        self._by_date = by_date
        self._stages: dict[str, Callable[[], StageResult]] = {
            "load_ops_sheets": self._load_sheets,
            "gated_build": self._build,
            "raw_quality_scan": self._scan,
        }
        self.run_date: date = tables.as_of.date()

    def run(self, resume: bool = True) -> str:
        """Run the pending stages, stopping at the first failure, and return `succeeded` or `failed`.

        Failed checks end the run without raising. An exception is logged against its stage and re-raised.
        """
        completed_stages = self._done_before_stop() if resume else {}
        stage_logs = [
            completed_stages.get(stage) or StageLog(stage_no, stage)
            for stage_no, stage in enumerate(self._stages, start=1)
        ]
        for entry in stage_logs:
            if entry.stage not in completed_stages:
                try:
                    self._run_stage(entry)
                finally:
                    self._store_log(stage_logs)
            if entry.status != "succeeded":
                break
        return self._run_status(stage_logs)

    def log(self) -> DataFrame:
        """Return the run log rows for this run date."""
        return self._warehouse.read(RUN_LOG, [self.run_date])

    def _load_sheets(self) -> StageResult:
        loaded_tabs = load_sheets(self._warehouse, self._sheets_dir)
        return StageResult(
            len(loaded_tabs), len(TABS) - len(loaded_tabs), succeeded=True
        )

    def _build(self) -> StageResult:
        report = build_with_checks(
            self._tables.using_stored_tabs(self._warehouse),
            self._warehouse,
            by_date=self._by_date,
        )
        unpublished_count = len(report.marts) - len(report.published_rows)
        failed_checks = report.failing(MODELS)
        alerts = tuple(
            (row.model, row.check_name, row.column_name, float(row.failures))
            for row in failed_checks
        )
        return StageResult(
            len(report.published_rows), unpublished_count, not unpublished_count, alerts
        )

    def _scan(self) -> StageResult:
        results = scan(self._tables).collect()
        failed_checks = [row for row in results if row.status == "fail"]
        alerts = tuple(
            (row.table_name, row.check_name, None, float(row.measured))
            for row in failed_checks
        )
        return StageResult(
            len(results) - len(alerts),
            len(alerts),
            get_overall_status(results) == "pass",
            alerts,
        )

    def _run_stage(self, entry: StageLog) -> None:
        entry.status, entry.started_at = "failed", _utc_now()
        try:
            result = self._stages[entry.stage]()
            self._store_alerts(entry, result)
        except Exception as error:
            entry.error = f"{type(error).__name__}: {error}"
            raise
        finally:
            entry.seconds = (_utc_now() - entry.started_at).total_seconds()
        entry.good_count, entry.bad_count = result.good_count, result.bad_count
        if result.succeeded:
            entry.status = "succeeded"

    @staticmethod
    def _run_status(stage_logs: list[StageLog]) -> str:
        statuses = {entry.status for entry in stage_logs}
        if "failed" in statuses:
            return "failed"
        return "succeeded" if statuses == {"succeeded"} else "running"

    def _done_before_stop(self) -> dict[str, StageLog]:
        """Return the successful stages of an interrupted attempt. A completed attempt has nothing to resume."""
        rows = (
            self.log().drop("run_date", "run_status").collect()
            if self._warehouse.exists(RUN_LOG)
            else []
        )
        stage_logs = [StageLog(**row.asDict()) for row in rows]
        interrupted = self._run_status(stage_logs) == "running" or any(
            entry.error for entry in stage_logs
        )
        return {
            entry.stage: entry
            for entry in stage_logs
            if interrupted and entry.status == "succeeded"
        }

    def _store_log(self, stage_logs: list[StageLog]) -> None:
        rows = [
            (self.run_date, self._run_status(stage_logs), *astuple(entry))
            for entry in stage_logs
        ]
        self._replace_today(
            RUN_LOG, create_local_df(self._warehouse.spark, rows, _LOG_SCHEMA)
        )

    def _store_alerts(self, entry: StageLog, result: StageResult) -> None:
        """Write this stage's alerts, keeping those of earlier stages and dropping stale ones for this or later stages."""
        rows = [(self.run_date, entry.stage, *alert) for alert in result.alerts]
        is_earlier_stage = F.col("stage").isin(list(self._stages)[: entry.stage_no - 1])
        alerts_df = create_local_df(self._warehouse.spark, rows, _ALERT_SCHEMA)
        if self._warehouse.exists(FAILED_CHECKS):
            alerts_df = alerts_df.unionByName(
                self._warehouse.read(FAILED_CHECKS, [self.run_date]).filter(
                    is_earlier_stage
                )
            )
        self._replace_today(FAILED_CHECKS, alerts_df)

    def _replace_today(self, table: str, df: DataFrame) -> None:
        self._warehouse.publish(
            self._warehouse.draft_days(table, df, "run_date", [self.run_date])
        )
