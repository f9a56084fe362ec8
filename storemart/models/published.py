"""Published views for a wider audience: summaries without PII, and customers with PII masked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.contacts import mask_email, mask_name, mask_phone
from storemart.functions.numbers import ratio
from storemart.operators.ranking import rank_by_value

# PII columns, which must not appear in any fact table or published view.
PERSONAL_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "driver_name",
    "driver_name_raw",
    "phone_e164",
)


def customers_summary(customers: DataFrame) -> DataFrame:
    """Count customers by segment and acquisition channel."""
    return customers.groupBy("segment", "acquisition_channel").agg(
        F.count("*").alias("customer_count")
    )


def _unrounded_mean(amount: Column) -> Column:
    """Compute the mean from whole cents so equal means tie exactly. Spark's `avg` would round to six decimal places."""
    return ratio(F.sum(amount) * 100, F.count(amount) * 100)


def products_summary(products: DataFrame) -> DataFrame:
    """Return the product count and average price, cost and margin per category, ranked by margin."""
    price = F.col("unit_price")
    cost = F.col("unit_cost")
    categories = products.groupBy("category").agg(
        F.count("*").alias("product_count"),
        _unrounded_mean(price).alias("avg_price"),
        _unrounded_mean(cost).alias("avg_cost"),
        _unrounded_mean(price - cost).alias("avg_margin"),
    )
    return categories.withColumn("margin_rank", rank_by_value("avg_margin", "category"))


def masked_customers(customers: DataFrame) -> DataFrame:
    """Return the customer dimension with names, email and phone masked.

    Columns are selected explicitly so that new dimension columns are not published by accident.
    """
    return customers.select(
        "customer_id",
        mask_name("first_name").alias("first_name"),
        mask_name("last_name").alias("last_name"),
        mask_email("email").alias("email"),
        mask_phone("phone").alias("phone"),
        "city",
        "signup_date",
        "acquisition_channel",
        "segment",
    )
