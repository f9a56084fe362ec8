"""Split order lines into accepted rows and quarantined rows with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.joins import salted_join
from storemart.operators.series import Series
from storemart.session import run_concurrently, materialize
from storemart.sources.warehouse import Warehouse

ACCEPTED_LINES = "order_items_accepted"
QUARANTINED_LINES = "order_items_quarantine"


def classify_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each input line exactly once, with a `verdict` of `accepted` or the first matching rejection reason."""
    newest_first = Series(["order_item_id"], ["loaded_at"], descending=True)
    versions_df = newest_first.preceding(
        newest_first.split(lines), F.max, newest_rival="loaded_at"
    )
    order_keys_df = (
        orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    )
    product_keys_df = products.select("product_id", F.lit(True).alias("has_product"))
    verdict = (
        F.when(F.col("newest_rival") > F.col("loaded_at"), "superseded")
        .when(F.col("newest_rival").isNotNull(), "copy")
        .when(
            F.col("order_id").isNull() | F.col("product_id").isNull(),
            "missing_reference",
        )
        .when(F.col("has_order").isNull(), "unknown_order")
        .when(F.col("has_product").isNull(), "unknown_product")
        .otherwise("accepted")
    )
    joined_df = salted_join(
        versions_df, order_keys_df, "order_id", "left", unique_right=True
    )
    joined_df = salted_join(
        joined_df, product_keys_df, "product_id", "left", unique_right=True
    )
    return joined_df.select(*lines.columns, verdict.alias("verdict"))


def quarantine_lines(
    warehouse: Warehouse, lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite the accepted and quarantined line tables, and return the union of their stored rows.

    Both are written before either is published.
    """
    classified_df = materialize(classify_order_lines(lines, orders, products))
    is_accepted = F.col("verdict") == "accepted"
    outputs = {
        ACCEPTED_LINES: classified_df.filter(is_accepted).drop("verdict"),
        QUARANTINED_LINES: classified_df.filter(~is_accepted),
    }
    for draft in list(
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.draft(table, outputs[table]),
            outputs,
        )
    ):
        warehouse.publish(draft)
    accepted_df = warehouse.read(ACCEPTED_LINES).withColumn(
        "verdict", F.lit("accepted")
    )
    return accepted_df.unionByName(warehouse.read(QUARANTINED_LINES))
