"""Run mart checks against published marts, or against marts materialized once for the checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from storemart.models.catalog import INTERMEDIATE, MARTS, Tables
from storemart.quality.checks import RESULT_SCHEMA, quality_report
from storemart.quality.suites import MART_CHECKS
from storemart.session import run_concurrently, materialize, create_local_df
from storemart.sources.warehouse import Warehouse

# Fact tables shared by several checks, mapped to the columns that no check reads. Pruning those columns avoids
# work, such as the sort needed to look up each snapshot's previous row.
SHARED_FACTS = {
    "fct_orders": ("channel", "delivery_zone_id"),
    "fct_order_items": (
        "order_date",
        "order_status",
        "channel",
        "customer_id",
        "line_cost",
        "line_margin",
    ),
    "fct_deliveries": ("driver_id", "zone_id"),
    "fct_inventory_snapshots": ("prev_qty_on_hand", "qty_change_day"),
    "fct_supplier_orders": (),
    "dim_warehouses": (),
}


class AuditReport(NamedTuple):
    """The result of every check, and whether all of them passed."""

    results: DataFrame
    passed: bool


def audit(warehouse: Warehouse) -> AuditReport:
    """Check the stored marts and the views over them. This is read-only and does not access the sources.

    Raises `MissingTableError` with the mart's name if a mart is not stored.
    """
    stored_tables = Tables(warehouse.spark, warehouse.read).using(
        {mart: warehouse.read(mart) for mart in MARTS}
    )
    results = quality_report(stored_tables, MART_CHECKS).collect()
    return AuditReport(
        create_local_df(warehouse.spark, results, RESULT_SCHEMA),
        not any(row.failures for row in results),
    )


def materialize_shared_facts(tables: Tables) -> Tables:
    """Materialize each shared fact that is not already stored. Columns are pruned, so use the result only for checks."""
    fact_names = [fact for fact in SHARED_FACTS if not tables.is_given(fact)]
    fact_dfs = run_concurrently(
        tables.spark,
        lambda fact: materialize(tables[fact].drop(*SHARED_FACTS[fact])),
        fact_names,
    )
    materialized_facts = dict(zip(fact_names, fact_dfs, strict=True))
    intermediate_overrides = {
        model: materialized_facts[fact]
        for fact in fact_names
        for model in MARTS[fact].inputs
        if model in INTERMEDIATE
    }
    return tables.using(materialized_facts | intermediate_overrides)
