"""Order status history (SCD Type 2), built from the successive versions of each order in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.numbers import coalesce_zero
from storemart.operators.series import Series

STATUS_HISTORY = "order_status_history"


def build_status_history(orders: DataFrame) -> DataFrame:
    """Return one row per order and status validity period. Periods have no gaps and do not overlap.

    A duplicate row has the same status as the previous row, so it does not start a new period.
    """
    series = Series(["order_id"], ["valid_from"])
    versions_df = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", F.col("loaded_at").alias("valid_from")
    )
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    status = F.struct("order_status")
    status_changes_df = series.previous(
        series.split(versions_df), before=status
    ).filter(~status.eqNullSafe(F.col("before")))
    numbered_df = series.preceding(status_changes_df, F.sum, earlier_versions=F.lit(1))
    return (
        series.reversed()
        .previous(numbered_df, valid_to="valid_from")
        .select(
            "order_id",
            (coalesce_zero("earlier_versions") + 1).alias("version_no"),
            "order_status",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
