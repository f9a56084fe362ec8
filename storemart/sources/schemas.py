"""Declared schemas and keys for the twelve raw sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from storemart.functions.columns import quoted
from storemart.functions.numbers import MONEY_TYPE

TEXT = StringType()
COUNT = LongType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a source's columns or types do not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# One row per primary key.
MASTER_TABLES = {
    "raw_suppliers": _build_schema(
        supplier_id=TEXT,
        supplier_name=TEXT,
        lead_time_days=COUNT,
        payment_terms=TEXT,
        country=TEXT,
    ),
    "raw_products": _build_schema(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        brand=TEXT,
        unit_cost=MONEY_TYPE,
        unit_price=MONEY_TYPE,
        supplier_id=TEXT,
        perishable_flag=FLAG,
    ),
    "raw_customers": _build_schema(
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        city=TEXT,
        signup_date=DAY,
        acquisition_channel=TEXT,
        segment=TEXT,
    ),
}

# Append-only feeds. A key may reappear with updated values and a later `loaded_at`.
FEEDS = {
    "raw_orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=DAY,
        order_timestamp=TIME,
        order_status=TEXT,
        channel=TEXT,
        delivery_zone_id=TEXT,
        warehouse_id=TEXT,
        gross_amount=MONEY_TYPE,
        discount_amount=MONEY_TYPE,
        delivery_fee=MONEY_TYPE,
        net_revenue=MONEY_TYPE,
        loaded_at=TIME,
    ),
    "raw_order_items": _build_schema(
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=COUNT,
        unit_price=MONEY_TYPE,
        unit_cost=MONEY_TYPE,
        line_total=MONEY_TYPE,
        loaded_at=TIME,
    ),
    "raw_payments": _build_schema(
        payment_id=TEXT,
        order_id=TEXT,
        method=TEXT,
        amount=MONEY_TYPE,
        status=TEXT,
        paid_at=TIME,
        loaded_at=TIME,
    ),
    "raw_deliveries": _build_schema(
        delivery_id=TEXT,
        order_id=TEXT,
        dispatch_at=TIME,
        delivered_at=TIME,
        promised_at=TIME,
        delivery_status=TEXT,
        driver_id=TEXT,
        zone_id=TEXT,
        loaded_at=TIME,
    ),
    "raw_inventory_snapshots": _build_schema(
        snapshot_date=DAY,
        product_id=TEXT,
        warehouse_id=TEXT,
        qty_on_hand=COUNT,
        qty_reserved=COUNT,
        qty_available=COUNT,
        loaded_at=TIME,
    ),
    "raw_supplier_orders": _build_schema(
        supplier_order_id=TEXT,
        supplier_id=TEXT,
        product_id=TEXT,
        ordered_qty=COUNT,
        received_qty=COUNT,
        ordered_at=TIME,
        received_at=TIME,
        loaded_at=TIME,
    ),
}

EXPORTS = MASTER_TABLES | FEEDS

# Optional partition column for stored feeds, derived from `loaded_at`.
LOAD_DATE = "load_date"

# The columns that the models read from each spreadsheet tab, left to right.
TAB_COLUMNS = {
    "ops_zone_master": ("zone_id", "zone_name", "county", "dispatch_hub", "active"),
    "ops_driver_roster": ("date", "driver_name", "phone", "zone", "status"),
    "ops_vehicle_log": (
        "vehicle_reg",
        "description",
        "last_service",
        "cost",
        "remarks",
    ),
}

TABS = {
    tab: _build_schema(
        row_no=COUNT, **dict.fromkeys(columns, TEXT), extra_cells=ArrayType(TEXT)
    )
    for tab, columns in TAB_COLUMNS.items()
}

SOURCES = EXPORTS | TABS

STOCK_SERIES_KEY = ("product_id", "warehouse_id")
SNAPSHOT_KEY = ("snapshot_date", *STOCK_SERIES_KEY)
STOCK_QUANTITIES = ("qty_on_hand", "qty_reserved", "qty_available")

PRIMARY_KEYS = {table: (schema.names[0],) for table, schema in EXPORTS.items()} | {
    "raw_inventory_snapshots": SNAPSHOT_KEY
}

# Foreign keys as (table, column, parent table). The parent's primary key has the same name as the column.
FOREIGN_KEYS = (
    ("raw_products", "supplier_id", "raw_suppliers"),
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_payments", "order_id", "raw_orders"),
    ("raw_deliveries", "order_id", "raw_orders"),
    ("raw_inventory_snapshots", "product_id", "raw_products"),
    ("raw_supplier_orders", "supplier_id", "raw_suppliers"),
    ("raw_supplier_orders", "product_id", "raw_products"),
)


def find_type_mismatches(df: DataFrame, table: str) -> dict[str, str]:
    """Return the actual type of each column that differs from its declared type. Raise if a column is missing."""
    actual_types = dict(df.dtypes)
    missing_columns = [
        name for name in SOURCES[table].names if name not in actual_types
    ]
    if missing_columns:
        raise SchemaError(
            f"{table} lacks the declared column(s) {', '.join(missing_columns)}"
        )
    declared_types = {
        field.name: field.dataType.simpleString() for field in SOURCES[table]
    }
    return {
        name: actual_types[name]
        for name in declared_types
        if actual_types[name] != declared_types[name]
    }


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise a `SchemaError` listing the declared columns that are missing from `df` or have the wrong type."""
    errors = [
        f"{table}.{name} is {dtype}, declared {SOURCES[table][name].dataType.simpleString()}"
        for name, dtype in find_type_mismatches(df, table).items()
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _is_lossless_cast(
    value: Column, cast_value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return whether a cast was lossless. Spark's casts round numbers and ignore trailing text in dates and times."""
    if source_type != TEXT:
        return (
            F.lit(True)
            if target_type == TEXT
            else cast_value.try_cast(source_type) == value
        )
    date_pattern = r"\A\s*[+-]?\d{4,}-\d\d?-\d\d?"
    match target_type:
        case DecimalType():
            return cast_value == value.try_cast(
                DecimalType(38, 38 - target_type.precision + target_type.scale)
            )
        case DateType():
            return value.rlike(date_pattern + r"(?:[ T][0:.]+)?\s*\z")
        case TimestampNTZType():
            return value.rlike(
                date_pattern
                + r"(?:[ T][\d:]+(?:\.\d{0,6}0*)?(?:Z| ?UTC|\+00:?00)?)?\s*\z"
            )
        case _:
            return F.lit(True)


def strict_cast(df: DataFrame, field: StructField, table: str) -> Column:
    """Cast a column to its declared type, failing on invalid or lossy casts regardless of ANSI mode."""
    value = quoted(field.name)
    source_type = df.schema[field.name].dataType
    if source_type.simpleString() == field.dataType.simpleString():
        return value
    cast_value = value.try_cast(field.dataType)
    is_valid = value.isNull() | cast_value.isNotNull() & _is_lossless_cast(
        value, cast_value, source_type, field.dataType
    )
    message = f"{table}.{field.name} holds a value that is not {field.dataType.simpleString()}: "
    return (
        F.when(is_valid, cast_value)
        .otherwise(F.raise_error(F.concat(F.lit(message), value.cast(TEXT))))
        .alias(field.name)
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select exactly the declared columns, casting only those whose type differs from the declared schema."""
    type_mismatches = find_type_mismatches(df, table)
    return df.select(
        [
            (
                strict_cast(df, field, table)
                if field.name in type_mismatches
                else field.name
            )
            for field in SOURCES[table]
        ]
    )


def validate_casts(df: DataFrame, table: str) -> None:
    """Eagerly run the `conform_to_schema` casts, so that a bad value fails the build instead of a downstream read."""
    type_mismatches = find_type_mismatches(df, table)
    if type_mismatches:
        conform_to_schema(df, table).select(*type_mismatches).write.format("noop").mode(
            "append"
        ).save()
