"""Recommend products that a customer has not purchased yet and is likely to buy next.

A product's score is its support (the share of baskets containing it), boosted by association rules on the
customer's past purchases. Unboosted products rank by popularity alone, so scoring only the boosted products and
each customer's most popular unpurchased ones gives the exact top N without a customer-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.numbers import coalesce_zero, ratio
from storemart.models.facts import is_sale
from storemart.operators.combine import explode_records, union_all
from storemart.operators.dedupe import top_n_per_group
from storemart.operators.joins import skew_aware_join
from storemart.operators.pairs import find_frequent_pairs
from storemart.operators.series import Series
from storemart.reports.sales import join_order_lines
from storemart.session import materialize

# Support, confidence and lift thresholds that filter out noisy association rules.
MIN_RULE_BASKETS = 5
MIN_RULE_CONFIDENCE = 0.05
MIN_RULE_LIFT = 2

# Rules are down-weighted: a customer who has not yet bought the consequent is less likely to than the average buyer.
RULE_WEIGHT = 0.2


def _compute_popularity(purchases_df: DataFrame) -> DataFrame:
    """Return each product's basket count, support (`share`) and 1-based popularity rank (`place`)."""
    series = Series(keys=(), order=[-F.col("baskets"), "product_id"])
    counts_df = series.split(
        purchases_df.groupBy("product_id").agg(F.count("*").alias("baskets"))
    )
    return series.preceding(counts_df, F.sum, ahead=F.lit(1)).select(
        "product_id",
        "baskets",
        ratio("baskets", purchases_df.agg(F.count_distinct("order_id")).scalar()).alias(
            "share"
        ),
        (coalesce_zero("ahead") + 1).alias("place"),
    )


def _mine_association_rules(
    purchases_df: DataFrame, popularity_df: DataFrame
) -> DataFrame:
    """Return `product_id` -> `suggested` rules, where `gain` is the confidence minus the consequent's support."""
    a, b = F.col("item_a"), F.col("item_b")
    directed_pairs = explode_records(
        [{"product_id": a, "suggested": b}, {"product_id": b, "suggested": a}]
    )
    pairs_df = find_frequent_pairs(
        purchases_df.select("order_id", "product_id").toDF("basket", "item"),
        MIN_RULE_BASKETS,
    )
    confidence = F.col("together") / F.col("baskets")
    support = F.col("share")
    return (
        pairs_df.select(directed_pairs, F.col("baskets").alias("together"))
        .join(popularity_df.select("product_id", "baskets"), "product_id")
        .join(
            popularity_df.select(F.col("product_id").alias("suggested"), support),
            "suggested",
        )
        .filter(
            (confidence >= MIN_RULE_CONFIDENCE) & (confidence > support * MIN_RULE_LIFT)
        )
        .select("product_id", "suggested", (confidence - support).alias("gain"))
    )


def _get_popular_candidates(
    interactions_df: DataFrame, popularity_df: DataFrame, top_n: int
) -> DataFrame:
    """Return a small candidate set per customer that includes their `top_n` most popular unpurchased products.

    Each of those is either in the overall top `top_n` or at most `top_n` ranks below a purchased product.
    """
    purchased_df = interactions_df.join(popularity_df, "product_id").filter(
        F.col("place") < F.col("products") + top_n
    )
    start_rank_df = interactions_df.select(
        "customer_id", F.lit(0).alias("place")
    ).distinct()
    next_ranks = F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + top_n)
    ).alias("place")
    ranks_df = start_rank_df.union(purchased_df.select(start_rank_df.columns)).select(
        "customer_id", next_ranks
    )
    return ranks_df.join(popularity_df, "place").select("customer_id", "product_id")


def recommend(
    orders_df: DataFrame, lines_df: DataFrame, cutoff: date, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` unpurchased products, ranked by `pick_no`, for each customer with a sale before `cutoff`."""
    sales_df = orders_df.filter(is_sale() & (F.col("order_date") < cutoff))
    purchases_df = materialize(
        join_order_lines(
            sales_df,
            lines_df.select("order_id", "product_id").distinct(),
            "customer_id",
        ).dropna()
    )
    popularity_df = materialize(_compute_popularity(purchases_df))
    customers_df = purchases_df.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
    )
    interactions_df = materialize(
        skew_aware_join(
            purchases_df.groupBy("customer_id", "product_id").count(),
            customers_df,
            "customer_id",
        )
    )

    rule_candidates_df = interactions_df.join(
        _mine_association_rules(purchases_df, popularity_df), "product_id"
    ).select(
        "customer_id",
        F.col("suggested").alias("product_id"),
        (F.col("gain") * ratio("count", "orders")).alias("gain"),
    )
    purchased_df = interactions_df.select(
        "customer_id", "product_id", F.lit(True).alias("bought")
    )
    candidates_df = (
        union_all(
            [
                rule_candidates_df,
                _get_popular_candidates(interactions_df, popularity_df, top_n),
                purchased_df,
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.sum("gain").alias("gain"), F.count("bought").alias("bought"))
        .filter(F.col("bought") == 0)
        .join(popularity_df, "product_id")
    )
    score = F.col("share") + RULE_WEIGHT * coalesce_zero("gain")
    recommendations_df = top_n_per_group(
        candidates_df, ["customer_id"], [score.desc(), "place"], top_n, "pick_no"
    )
    return recommendations_df.select("customer_id", "pick_no", "product_id")
