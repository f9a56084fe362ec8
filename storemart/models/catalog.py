"""The model dependency graph and table lookup by name."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.defaults import AS_OF
from storemart.models import dimensions, facts, metrics, published, staging
from storemart.operators.dedupe import get_latest_records
from storemart.operators.joins import filter_to_key_range
from storemart.sources.parquet import read_source
from storemart.sources.schemas import EXPORTS, FEEDS, PRIMARY_KEYS, SOURCES, TABS
from storemart.sources.sheets import read_stored_tab
from storemart.sources.warehouse import Warehouse


class Model(NamedTuple):
    """A model's build function and the names of its input tables.

    `context` lists extra arguments supplied by the run (`spark`, `as_of`). `checked_as` lists models
    that are not read but whose data quality checks cover an input.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    context: Sequence[str] = ()
    checked_as: Sequence[str] = ()


def _alias_model(name: str) -> Model:
    return Model(lambda df: df, [name])


def _latest_rows_model(feed: str) -> Model:
    return Model(lambda df: get_latest_records(df, *PRIMARY_KEYS[feed]), [feed])


STAGING = {
    staging.get_staging_model_name(table): Model(staging.stage_export, [table])
    for table in EXPORTS
} | {
    "stg_deliveries": Model(staging.stage_deliveries, ["raw_deliveries"]),
    "stg_ops_zone_master": Model(staging.stage_zones, ["ops_zone_master"]),
    "stg_ops_driver_roster": Model(
        staging.stage_roster, ["ops_driver_roster", "stg_ops_zone_master"]
    ),
    "stg_ops_vehicle_log": Model(staging.stage_vehicle_log, ["ops_vehicle_log"]),
}

# Each feed deduplicated to the latest record per primary key: `latest_orders`, `latest_payments` and so on.
LATEST = {feed.replace("raw_", "latest_"): _latest_rows_model(feed) for feed in FEEDS}

INTERMEDIATE = {
    "int_order_totals": Model(facts.order_totals, ["stg_orders", "stg_order_items"]),
    "int_delivery_times": Model(facts.delivery_times, ["stg_deliveries"]),
    # Reads the raw feed because recounts are ordered by `loaded_at`, which staging drops.
    "int_inventory_movements": Model(
        facts.inventory_movements,
        ["raw_inventory_snapshots"],
        checked_as=["stg_inventory_snapshots"],
    ),
    "int_supplier_lead_times": Model(
        facts.supplier_lead_times, ["stg_supplier_orders"]
    ),
    "int_stock_levels": Model(facts.stock_levels, ["fct_inventory_snapshots"]),
    "int_line_tallies": Model(facts.line_tallies, ["fct_order_items"]),
    "int_order_times": Model(facts.order_times, ["fct_orders"]),
}

# Cheaper equivalent definitions, used when a model's input mart has not been materialized.
SHORTCUTS = {
    "int_stock_levels": Model(facts.stock_levels, ["stg_inventory_snapshots"]),
    "int_line_tallies": Model(
        facts.line_tallies_from_staging, ["stg_order_items", "stg_orders"]
    ),
    "int_order_times": Model(facts.order_times, ["stg_orders"]),
    "published_products_summary": Model(published.products_summary, ["stg_products"]),
}

MARTS = {
    "fct_orders": _alias_model("int_order_totals"),
    "fct_order_items": Model(facts.order_lines, ["stg_order_items", "stg_orders"]),
    "fct_deliveries": _alias_model("int_delivery_times"),
    "fct_inventory_snapshots": _alias_model("int_inventory_movements"),
    "fct_supplier_orders": _alias_model("int_supplier_lead_times"),
    "dim_customers": _alias_model("stg_customers"),
    "dim_suppliers": _alias_model("stg_suppliers"),
    "dim_products": Model(dimensions.dim_products, ["stg_products", "stg_suppliers"]),
    "dim_warehouses": Model(dimensions.dim_warehouses, ["stg_orders"]),
    "dim_delivery_zones": _alias_model("stg_ops_zone_master"),
    "dim_drivers": Model(dimensions.dim_drivers, ["stg_ops_driver_roster"]),
    "dim_vehicles": Model(dimensions.dim_vehicles, ["stg_ops_vehicle_log"]),
    "dim_dates": Model(dimensions.dim_dates, context=["spark"]),
    "metrics_daily": Model(
        metrics.metrics_daily, ["fct_orders", "fct_deliveries", "int_stock_levels"]
    ),
    "mart_health": Model(
        metrics.mart_health,
        [
            "metrics_daily",
            "fct_orders",
            "fct_deliveries",
            "int_stock_levels",
            "int_line_tallies",
        ],
        context=["as_of"],
    ),
}

PUBLISHED = {
    "published_daily_metrics": _alias_model("metrics_daily"),
    "published_customers_summary": Model(
        published.customers_summary, ["dim_customers"]
    ),
    "published_products_summary": Model(published.products_summary, ["dim_products"]),
}

MODELS = STAGING | LATEST | INTERMEDIATE | MARTS | PUBLISHED


@cache
def upstream(name: str) -> frozenset[str]:
    """Return all sources and models that a table depends on, directly or transitively."""
    parents = [*MODELS[name].inputs, *MODELS[name].checked_as] if name in MODELS else []
    return frozenset(parents).union(*map(upstream, parents))


class Tables:
    """Resolves any source or model by name to a lazy DataFrame: `tables["fct_orders"]`.

    A table with an override, usually its materialized version, is used as is. Any other is built from its
    inputs. Only the required sources are opened, and the only Spark jobs triggered are for hot key detection.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_source: Callable[[str], DataFrame],
        as_of: datetime = AS_OF,
        overrides: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self._open_source = cache(open_source)
        self._given = dict(overrides or {})
        self._known: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
    ) -> "Tables":
        """Create a catalog over the raw sources in a directory: `<name>.parquet` files or previously loaded tables."""
        warehouse = Warehouse(spark, data_dir)

        def open_source(name: str) -> DataFrame:
            is_loaded_tab = name in TABS and warehouse.exists(name)
            return (
                read_stored_tab(warehouse, name)
                if is_loaded_tab
                else read_source(spark, data_dir, name)
            )

        return cls(spark, open_source, as_of)

    @classmethod
    def as_served(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
    ) -> "Tables":
        """Create the catalog that consumers see: materialized marts where available, the rest built from sources."""
        return cls.from_folder(spark, data_dir, as_of).using_stored(
            Warehouse(spark, data_dir)
        )

    def for_days(self, model: str, wanted: Callable[[Column], Column]) -> DataFrame:
        """Build a model from feeds filtered by the `wanted` date predicate. It is complete only for those dates.

        Order lines have no date, so they are filtered to the id range of the matching orders, which runs one job.
        """
        dependencies = upstream(model)
        date_cols = {
            feed: F.to_date(col)
            for feed, col in metrics.DATE_COLUMN_BY_TABLE.items()
            if feed in dependencies
        }
        feeds = {
            feed: self[feed].filter(wanted(date_col))
            for feed, date_col in date_cols.items()
        }
        if "raw_order_items" in dependencies:
            feeds["raw_order_items"] = filter_to_key_range(
                self["raw_order_items"], feeds["raw_orders"], "order_id"
            )
        return self.using(feeds)[model]

    def using(self, overrides: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy with some tables overridden. Downstream models are rebuilt from the overrides."""
        loaders = {name: partial(dict(overrides).get, name) for name in overrides}
        return Tables(self.spark, self._open_source, self.as_of, self._given | loaders)

    def using_stored(
        self, warehouse: Warehouse, names: Iterable[str] = MARTS
    ) -> "Tables":
        """Return a copy that reads the published version of each of `names`, where one exists."""
        loaders = {
            name: partial(warehouse.read, name) for name in warehouse.published(names)
        }
        return Tables(self.spark, self._open_source, self.as_of, self._given | loaders)

    def using_stored_tabs(self, warehouse: Warehouse) -> "Tables":
        """Return a copy that reads the spreadsheet tabs stored by the last load."""
        return self.using({tab: read_stored_tab(warehouse, tab) for tab in TABS})

    def is_given(self, name: str) -> bool:
        """Return whether a table is overridden rather than built from its inputs."""
        return name in self._given

    def pick(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def register(self, names: Iterable[str]) -> None:
        """Register the tables as temporary views in this Spark session."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = self._open(name)
        return self._known[name]

    def _open(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]()
        if name in SOURCES:
            return self._open_source(name)
        model = MODELS[name]
        if name in SHORTCUTS and not all(map(self.is_given, model.inputs)):
            model = SHORTCUTS[name]
        context = {argument: getattr(self, argument) for argument in model.context}
        return model.build(*[self[table] for table in model.inputs], **context)
