"""Test that each query with reference SQL returns the same result as running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from storemart import crosscheck
from storemart.cli import COMMANDS
from storemart.operators.skew import HOT_KEY_ROWS_CONF
from storemart.session import settings
from tests.support import assert_matches_sql, assert_scalable_plan, without_broadcasts

# The job log is not one of the shop source tables, so its query is cross-checked in the quality tests.
CROSSCHECKED_QUERIES = [
    name
    for name in COMMANDS
    if name in crosscheck.SQL_FILES and name != "query_cost_by_team"
]

HOT_KEY_QUERIES = [
    "fct_orders",
    "fct_order_items",
    "fct_inventory_snapshots",
    "check_delivery_timing",
    "check_order_totals",
    "check_overpayment",
    "order_status_history",
    "quarantine_order_lines",
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, messy_dir, empty_dir
) -> dict[str, list[Future]]:
    """Cross-check each selected query on three datasets, concurrently because no single query saturates the machine."""

    def compare_with_sql(name: str, data_dir: str) -> int:
        # Use a separate session per comparison because some queries register views.
        session = (
            spark.newSession() if data_dir != messy_dir else without_broadcasts(spark)
        )
        result_df = COMMANDS[name](session, data_dir)
        if data_dir == messy_dir:
            assert_scalable_plan(result_df)
        return assert_matches_sql(result_df, data_dir, crosscheck.sql(name))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = [sample_dir, messy_dir, empty_dir]
    with ThreadPoolExecutor(8) as pool:
        return {
            name: [
                pool.submit(compare_with_sql, name, data_dir) for data_dir in data_dirs
            ]
            for name in query_names
        }


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    sample_row_count, messy_row_count, _ = (
        future.result() for future in comparisons[name]
    )
    assert (
        sample_row_count and messy_row_count
    ), "two empty results would agree without showing anything"


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, name, messy_dir):
    with settings(
        spark,
        {
            HOT_KEY_ROWS_CONF: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_matches_sql(
            COMMANDS[name](spark, messy_dir), messy_dir, crosscheck.sql(name)
        )


def test_every_sql_file_is_used():
    all_sql = "".join(
        path.read_text(encoding="utf-8") for path in crosscheck.SQL_FILES.values()
    )
    assert [
        name
        for name in crosscheck.SQL_FILES
        if name not in COMMANDS and f"{{{{{name}}}}}" not in all_sql
    ] == []
