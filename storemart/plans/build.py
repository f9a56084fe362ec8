"""Full refreshes of the staging layer and star schema. Data quality checks are added separately by `gates`."""

from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_money
from storemart.functions.numbers import MONEY_TOTAL_TYPE
from storemart.models.catalog import MARTS, PUBLISHED, Tables, upstream
from storemart.models.staging import get_staging_model_name
from storemart.operators.combine import union_with_label
from storemart.session import run_concurrently
from storemart.sources.schemas import SOURCES
from storemart.sources.warehouse import TableVersion, Warehouse


class DatePartitionSpec(NamedTuple):
    """Date partitioning for a fact table: the partition column, its source column and the clustering column."""

    partition_by: str
    dated_by: str
    cluster_by: str

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the date partition column to a fact table."""
        return df.withColumn(self.partition_by, F.to_date(self.dated_by))


DATE_PARTITION_SPECS = {
    "fct_orders": DatePartitionSpec("order_date", "order_date", "customer_id"),
    "fct_order_items": DatePartitionSpec("order_date", "order_date", "product_id"),
    "fct_deliveries": DatePartitionSpec("delivered_date", "delivered_at", "zone_id"),
}

# Column used for each staging model's distinct key count. Unlisted models use their first column.
SUMMARY_KEYS = {
    "stg_inventory_snapshots": "product_id",
    "stg_ops_driver_roster": "driver_name_raw",
    "stg_ops_vehicle_log": "vehicle_reg",
}

# Derived column that is summed as a control total to reconcile two builds of a mart.
CONTROL_COLUMNS = {
    "fct_orders": "gross_margin",
    "fct_order_items": "line_margin",
    "fct_deliveries": "delivery_minutes",
    "fct_inventory_snapshots": "qty_change_day",
    "fct_supplier_orders": "actual_lead_days",
    "metrics_daily": "net_revenue",
}


def staging_summary(tables: Tables) -> DataFrame:
    """Count the source rows, staged rows and distinct keys of each staging model. Only sheet models drop rows."""
    source_counts = {
        get_staging_model_name(source): tables[source].agg(
            F.count("*").alias("source_rows")
        )
        for source in SOURCES
    }
    key_dfs = {
        model: df.select(F.col(SUMMARY_KEYS.get(model, df.columns[0])).alias("key"))
        for model, df in tables.pick(source_counts).items()
    }
    staged_counts = (
        union_with_label("model", key_dfs)
        .groupBy("model")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("key").alias("distinct_keys"),
        )
    )
    return (
        union_with_label("model", source_counts)
        .join(staged_counts, "model", "left")
        .fillna(0)
    )


def iter_dependency_layers(marts: Collection[str]) -> Iterator[list[str]]:
    """Yield layers of marts in topological order. Marts within a layer can be built concurrently."""
    unknown_marts = set(marts) - MARTS.keys()
    if unknown_marts:
        raise ValueError(f"Unknown marts: {', '.join(sorted(unknown_marts))}")
    pending = list(dict.fromkeys(marts))
    while pending:
        layer = [mart for mart in pending if upstream(mart).isdisjoint(pending)]
        pending = [mart for mart in pending if mart not in layer]
        yield layer


def is_partitioned_by_date(warehouse: Warehouse, fact: str) -> bool:
    """Return whether the published version of a fact table is partitioned by date."""
    version = warehouse.current(fact)
    return bool(version and version.partition_by)


def stage_marts(
    tables: Tables, warehouse: Warehouse, marts: list[str], by_date: bool = False
) -> dict[str, TableVersion]:
    """Write independent marts concurrently without publishing them."""

    def stage_mart(mart: str) -> TableVersion:
        if mart not in DATE_PARTITION_SPECS or not (
            by_date or is_partitioned_by_date(warehouse, mart)
        ):
            return warehouse.draft(mart, tables[mart])
        spec = DATE_PARTITION_SPECS[mart]
        return warehouse.draft(
            mart, spec.dated(tables[mart]), spec.partition_by, [spec.cluster_by]
        )

    return dict(
        zip(marts, run_concurrently(tables.spark, stage_mart, marts), strict=True)
    )


def register_published_views(tables: Tables, warehouse: Warehouse) -> None:
    """Register each published view over the stored version of its mart, skipping marts that are not stored."""
    views = {
        view: model.inputs[0]
        for view, model in PUBLISHED.items()
        if warehouse.exists(model.inputs[0])
    }
    tables.using_stored(warehouse, views.values()).register(views)


def refresh_marts(
    tables: Tables,
    warehouse: Warehouse,
    marts: Collection[str] = MARTS,
    by_date: bool = False,
) -> Tables:
    """Fully refresh the given marts and return a `Tables` that reads them. Other stored marts are reused.

    With `by_date`, the order, order item and delivery facts are partitioned by date, at the cost of an extra shuffle.
    Fact tables that are already partitioned by date remain partitioned.
    """
    tables = tables.using_stored(warehouse, MARTS.keys() - set(marts))
    for layer in iter_dependency_layers(marts):
        staged_versions = stage_marts(tables, warehouse, layer, by_date)
        for version in staged_versions.values():
            warehouse.publish(version)
        tables = tables.using(
            {mart: warehouse.open(version) for mart, version in staged_versions.items()}
        )
    register_published_views(tables, warehouse)
    return tables


def refresh_dependants(tables: Tables, warehouse: Warehouse, mart: str) -> Tables:
    """Refresh only the stored marts directly or transitively downstream of `mart`, using stored marts as inputs."""
    return refresh_marts(
        tables,
        warehouse,
        warehouse.published(name for name in MARTS if mart in upstream(name)),
    )


def mart_summary(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count and, if it has a control column, its control total."""

    def summarize_mart(mart: str) -> DataFrame:
        control_total = (
            sum_money(CONTROL_COLUMNS[mart])
            if mart in CONTROL_COLUMNS
            else F.lit(None).cast(MONEY_TOTAL_TYPE)
        )
        return marts[mart].agg(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )

    return union_with_label("mart", {mart: summarize_mart(mart) for mart in marts})


def partition_summary(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct orders in each partition of the date-partitioned fact tables."""
    partition_dfs = {
        fact: df.select(
            F.col(DATE_PARTITION_SPECS[fact].partition_by).alias("partition_date"),
            "order_id",
        )
        for fact, df in facts.items()
    }
    return (
        union_with_label("fact", partition_dfs)
        .groupBy("fact", "partition_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
