"""Compare the DataFrame operators with brute-force implementations, including their hot-key code paths."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.combine import merge_single_row_summaries
from storemart.operators.components import assign_connected_components
from storemart.operators.dedupe import dedupe_most_complete, get_latest_records
from storemart.operators.fuzzy import find_fuzzy_matches
from storemart.operators.joins import (
    skew_aware_join,
    flag_unknown_reference,
    semi_join_on_keys,
    salted_join,
    expand_states_as_of,
)
from storemart.operators.pairs import find_frequent_pairs
from storemart.operators.ranking import rank_with_running_share
from storemart.operators.series import Series
from storemart.operators.skew import HOT_KEY_ROWS_CONF
from storemart.session import materialize, settings, create_local_df
from tests.support import edit_distance, plan_of, rows_of

SKEW_SPLIT_SETTINGS = {
    HOT_KEY_ROWS_CONF: "50",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_get_latest_records_deduplicates_and_drops_null_keys(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, "new"),
        ("a", 2, "new"),
        ("b", 1, None),
        (None, 9, "lost"),
    ]
    feed_df = create_local_df(spark, rows, "key string, loaded_at int, value string")
    assert rows_of(get_latest_records(feed_df, "key")) == [
        ("a", 2, "new"),
        ("b", 1, None),
    ]


def test_dedupe_keeps_most_complete_row_and_breaks_ties_by_name(spark):
    rows = [
        ("Z1", "Kilele", None),
        ("Z1", "Kilelo", True),
        ("Z2", "Kilele", True),
        ("Z2", "Kilelo", True),
    ]
    zones_df = create_local_df(spark, rows, "id string, name string, active boolean")
    assert rows_of(
        dedupe_most_complete(zones_df, ["id"], ["name", "active"]), "id", "name"
    ) == [
        ("Z1", "Kilelo"),
        ("Z2", "Kilele"),
    ]


def test_duplicate_reference_values_do_not_duplicate_rows(spark):
    df = create_local_df(
        spark, [("HILL",), ("hill",), ("dale",), ("",), (None,)], "zone string"
    )
    reference_df = create_local_df(
        spark, [("Hill",), ("Hill",), ("",), (None,)], "name string"
    )
    flagged = rows_of(
        flag_unknown_reference(df, reference_df, "zone", "name", "unknown")
    )
    assert flagged == [
        ("", True),
        ("HILL", False),
        ("dale", True),
        ("hill", False),
        (None, True),
    ]


def test_skew_aware_join_enables_aqe_skew_split_unlike_plain_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    summary_df = (
        spark.range(60_000).groupBy((F.col("id") / 2).cast("long").alias("key")).count()
    )
    low_skew_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, low_skew_thresholds):
        plain_df = skewed_df.join(summary_df, "key", "left")
        skew_aware_df = skew_aware_join(skewed_df, summary_df, "key", "left")
        assert rows_of(skew_aware_df) == rows_of(plain_df)
    assert "skew=true" in plan_of(skew_aware_df)
    assert "skew=true" not in plan_of(plain_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_with_skew_on_either_side(spark, how):
    def make_skewed_df(value_col: str, hot_keys: list) -> DataFrame:
        keys = [
            *hot_keys * 120,
            "left",
            "right",
            f"only {value_col}",
            *map(str, range(20)),
        ]
        rows = [(key, n % 7) for n, key in enumerate(keys)]
        return create_local_df(spark, rows, f"key string, {value_col} int").repartition(
            5
        )

    left_df = make_skewed_df("a", ["left", "both", "orphan", None])
    right_df = make_skewed_df("b", ["right", "both", None])
    with settings(spark, SKEW_SPLIT_SETTINGS):
        salted_df = salted_join(left_df, right_df, "key", how)
        assert "_left_salt" in plan_of(salted_df)
        assert rows_of(salted_df) == rows_of(left_df.join(right_df, "key", how))


def test_salted_join_spreads_duplicates_from_one_file_across_partitions(spark):
    duplicates_df = materialize(
        spark.range(64_000, numPartitions=1).selectExpr("greatest(id - 60000, 0) AS id")
    )
    with settings(
        spark, SKEW_SPLIT_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = salted_join(
            duplicates_df, spark.range(4000), "id", unique_right=True
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 16_000


def test_semi_join_handles_duplicate_keys_null_keys_and_empty_key_set(spark):
    df = spark.range(10).toDF("key")
    keys_df = create_local_df(spark, [(7,), (7,), (2,), (None,), (40,)], "key long")
    assert rows_of(semi_join_on_keys(df, keys_df, ["key"])) == [(2,), (7,)]
    assert rows_of(semi_join_on_keys(df, keys_df.limit(0), ["key"])) == []


def test_semi_join_skips_files_outside_key_range(spark):
    df = materialize(
        spark.range(10_000, 90_000, numPartitions=8).selectExpr(
            "concat('O', id) AS key"
        )
    )
    result_df = semi_join_on_keys(
        df,
        materialize(create_local_df(spark, [("O85000",), ("O85010",)], "key string")),
        ["key"],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(result_df.collect()) == 2
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 < scan.metrics().apply("numOutputRows").value() <= 10_000


def test_as_of_join_uses_latest_strictly_earlier_state_regardless_of_age(spark):
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(400)]
    state_rows = [("a", days[1], 5), ("a", days[3], None), ("b", None, 1)]
    states_df = create_local_df(spark, state_rows, "key string, at date, value int")
    event_rows = [("a", days[n]) for n in (0, 1, 2, 2, 3, 399)] + [
        ("b", days[5]),
        ("a", None),
        (None, days[5]),
    ]
    events_df = create_local_df(spark, event_rows, "key string, day date")
    as_of_df = expand_states_as_of(
        states_df, ["key"], "at", events_df.select("day"), keep=F.lit(True)
    )
    assert rows_of(skew_aware_join(events_df, as_of_df, ["key", "day"])) == [
        *[("a", days[2], days[1], 5)] * 2,
        ("a", days[3], days[1], 5),
        ("a", days[399], days[3], None),
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_splitting_skewed_series_preserves_window_results(spark, descending):
    rng = random.Random(3)
    value_by_step = {step: rng.choice([None, 1, 2, 3]) for step in [None, *range(120)]}
    steps = [*value_by_step, *[7] * 60]
    samples = [
        (rng.choice(["hot", "hot", None, f"k{n % 30}"]), rng.choice(steps))
        for n in range(900)
    ]
    rows = [(key, step, value_by_step[step]) for key, step in samples]

    expected = Counter()
    for key in {row[0] for row in rows}:
        ordered = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1] or 0),
        )
        lag_value = running_sum = None
        for row in reversed(ordered) if descending else ordered:
            expected[*row, lag_value, running_sum] += 1
            lag_value = row[2]
            running_sum = running_sum if row[2] is None else (running_sum or 0) + row[2]

    series = Series(["key"], ["step"], descending)
    with settings(spark, SKEW_SPLIT_SETTINGS):
        split_df = series.split(
            create_local_df(spark, rows, "key string, step int, value int").repartition(
                8
            )
        )
        result_df = series.preceding(
            series.previous(split_df, previous="value"), F.sum, before="value"
        )
        assert (
            Counter(rows_of(result_df, "key", "step", "value", "previous", "before"))
            == expected
        )
        assert (
            split_df.groupBy("key", "_piece").count().agg(F.max("count")).first()[0]
            < 150
        )


def test_series_split_distributes_exact_duplicates(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "'hot' AS key", "1 AS step"
    )
    with settings(spark, SKEW_SPLIT_SETTINGS):
        split_df = Series(["key"], ["step"]).split(duplicates_df)
    assert split_df.groupBy("_piece").count().agg(F.max("count")).first()[0] <= 1000


def test_global_rank_and_running_share_are_correct_across_splits(spark):
    rng = random.Random(5)
    rows = [
        (f"c{n:03d}", rng.choice([0, 0, 0, -5, rng.randrange(100)])) for n in range(300)
    ]
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(value for _, value in ordered))
    with settings(spark, SKEW_SPLIT_SETTINGS):
        df = create_local_df(spark, rows, "id string, value int")
        ranked_df = rank_with_running_share(df, "value", "id", "rank", "share")
        actual = rows_of(ranked_df, "rank", "id", "share")
    assert actual == [
        (n + 1, row[0], running_totals[n] / running_totals[-1])
        for n, row in enumerate(ordered)
    ]


def test_connected_components_handle_long_chains_and_shared_placeholders(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(1000), 1000)
    edges = [(nodes[n + offset], f"chain {n}") for n in range(299) for offset in (0, 1)]
    edges += [(node, "placeholder") for node in nodes[300:650]]
    edges += [(rng.choice(nodes[650:900]), f"random {n // 2}") for n in range(300)] + [
        (node, None) for node in nodes
    ]

    components = {node: {node} for node in nodes}
    first_node_by_value = {}
    for node, value in edges:
        if value is not None:
            merged = (
                components[node]
                | components[first_node_by_value.setdefault(value, node)]
            )
            components |= dict.fromkeys(merged, merged)

    result_df = assign_connected_components(
        spark.range(1000),
        create_local_df(spark, edges, "id long, value string"),
        "id",
        "group",
    )
    assert rows_of(result_df) == [(node, min(components[node])) for node in range(1000)]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_find_fuzzy_matches_returns_exactly_the_pairs_within_max_distance(
    spark, max_distance
):
    rng = random.Random(max_distance)
    long_text = "ab" * 150
    inputs, names = (
        {"".join(rng.choices("abé🌿", k=rng.randrange(8))) for _ in range(120)}
        for _ in range(2)
    )
    inputs, names = inputs | {long_text[1:]}, names | {long_text}
    expected = [
        (a, b, distance)
        for a in inputs
        for b in names
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    matches_df = find_fuzzy_matches(
        create_local_df(spark, [(text,) for text in [*inputs, None]], "typed string"),
        create_local_df(spark, [(text,) for text in [*names, *names]], "name string"),
        "typed",
        "name",
        max_distance,
    )
    assert rows_of(matches_df) == sorted(expected)


@pytest.mark.parametrize(
    ("min_baskets", "ordinary_size"), [(5, 100), (5, 6), (3, 2), (1, 6)]
)
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, min_baskets, ordinary_size
):
    rng = random.Random(11)
    sizes = [40, 40, 35, 20, 20, 12, 9, 7, 7, *rng.choices(range(1, 7), k=90)]
    baskets = [rng.sample(range(40), size) for size in sizes]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs_df = find_frequent_pairs(
        create_local_df(spark, basket_items, "basket int, item int"),
        min_baskets,
        ordinary_size,
    )
    assert rows_of(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    # Expanding this basket would generate twenty billion pairs.
    oversized_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    small_df = create_local_df(
        spark,
        [(basket, item) for basket in range(1, 5) for item in (3, 199_999)],
        oversized_df.schema,
    )
    assert rows_of(
        find_frequent_pairs(materialize(oversized_df.union(small_df)), 5)
    ) == [(3, 199_999, 5)]


def test_merge_summaries_returns_one_row_when_an_input_is_empty(spark):
    merged_df = merge_single_row_summaries(
        spark.range(3).agg(F.sum("id").alias("a")), spark.range(0).toDF("b")
    )
    assert rows_of(merged_df) == [(3, None)]
