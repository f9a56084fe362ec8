"""Entity resolution: find records that belong to the same person, for review before merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.contacts import normalize_email_key, normalize_phone_key
from storemart.operators.components import assign_connected_components
from storemart.operators.joins import skew_aware_join
from storemart.session import materialize


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return each account with its master ID and group size, linking accounts transitively by email or phone."""
    # Email keys contain an "@" and phone keys contain only digits, so the two cannot collide.
    contact_key = F.explode(
        F.array(normalize_email_key("email"), normalize_phone_key("phone"))
    ).alias("contact")
    linked_accounts = assign_connected_components(
        customers.select("customer_id"),
        customers.select("customer_id", contact_key),
        "customer_id",
        "master_customer_id",
    )
    duplicate_counts = (
        linked_accounts.filter(F.col("customer_id") != F.col("master_customer_id"))
        .groupBy("master_customer_id")
        .count()
    )
    return skew_aware_join(
        linked_accounts, duplicate_counts, "master_customer_id", "left"
    ).select(
        "customer_id",
        "master_customer_id",
        F.coalesce(F.col("count") + 1, F.lit(1)).alias("group_size"),
    )


def find_driver_aliases(roster: DataFrame) -> DataFrame:
    """Return each roster name with its group's most frequent name, linking names transitively by phone number."""
    name_phone_counts = materialize(
        roster.groupBy(
            F.col("driver_name_raw").alias("driver_name"), "phone_e164"
        ).count()
    )
    name_counts = name_phone_counts.groupBy("driver_name").agg(
        F.sum("count").alias("roster_assignments")
    )
    linked_names = assign_connected_components(
        name_counts,
        name_phone_counts.select("driver_name", "phone_e164"),
        "driver_name",
        "group",
    )
    group_stats = linked_names.groupBy("group").agg(
        F.min_by(
            "driver_name", F.struct(-F.col("roster_assignments"), "driver_name")
        ).alias("main_name"),
        F.count("*").alias("group_names"),
        F.sum("roster_assignments").alias("group_assignments"),
    )
    return skew_aware_join(linked_names, group_stats, "group").drop("group")
