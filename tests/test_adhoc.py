"""Tests that ad-hoc SQL is restricted to reading the published views. The malicious queries are synthetic."""

import pytest

from storemart.models.catalog import PUBLISHED, Tables
from storemart.reports.adhoc import RejectedQueryError, query_published


@pytest.fixture(scope="module")
def session(spark, sample_dir):
    session = spark.newSession()
    Tables.from_folder(session, sample_dir).register(
        [*PUBLISHED, "raw_customers", "stg_orders", "dim_customers"]
    )
    return session


@pytest.mark.parametrize(
    "text",
    [
        *[f"SELECT * FROM {view}" for view in PUBLISHED],
        "select segment from PUBLISHED_CUSTOMERS_SUMMARY ;\n",
        "SELECT 'FROM raw_customers; DROP' FROM `published_products_summary` -- or raw_orders",
        "WITH s AS (SELECT * FROM published_customers_summary) SELECT * FROM s a JOIN s b USING (segment)",
        "SELECT (SELECT max(avg_margin) FROM published_products_summary)",
    ],
)
def test_allows_select_from_published_views(session, text):
    assert 0 < query_published(session, text).count() <= 100


def test_row_limit_keeps_first_rows_of_ordered_query(session):
    query = "SELECT metric_date FROM published_daily_metrics ORDER BY metric_date DESC"
    assert (
        query_published(session, query).collect() == session.sql(query).collect()[:100]
    )


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW published_daily_metrics",
        "DELETE FROM published_daily_metrics",
        "UPDATE published_daily_metrics SET gmv = 0",
        "SET spark.sql.ansi.enabled = false",
        "EXECUTE IMMEDIATE 'DROP VIEW published_daily_metrics'",
        "BEGIN DROP VIEW published_daily_metrics; END",
        "WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{scratch}' USING csv SELECT * FROM published_daily_metrics",
        "SELECT * FROM published_daily_metrics; DROP VIEW published_daily_metrics",
        "SELECT * FROM raw_customers",
        "SELECT * FROM fct_orders",
        "SELECT * FROM published_daily_metrics, stg_orders",
        "SELECT * FROM dim_customers AS published_daily_metrics",
        "SELECT (SELECT max(email) FROM raw_customers) FROM published_daily_metrics",
        "SELECT * FROM published_customers_summary WHERE segment IN (SELECT segment FROM dim_customers)",
        "SELECT * FROM published_daily_metrics, IDENTIFIER('raw_' || 'customers')",
        "WITH published_daily_metrics AS (SELECT * FROM raw_customers) SELECT * FROM published_daily_metrics",
        "SELECT * FROM published_daily_metrics, parquet.`{data}/raw_customers.parquet`",
        "SELECT upper(reflect('java.lang.System', 'getProperty', 'user.name')) FROM published_daily_metrics",
        "SELECT (SELECT try_reflect('java.util.UUID', 'randomUUID')) FROM published_daily_metrics",
        "SELECT TRANSFORM(gmv) USING 'cat' FROM published_daily_metrics",
        "SELECT 1",
        "",
    ],
)
def test_rejects_disallowed_queries_without_side_effects(
    session, sample_dir, tmp_path, text
):
    with pytest.raises(RejectedQueryError):
        query_published(session, text.format(data=sample_dir, scratch=tmp_path / "out"))
    assert session.catalog.tableExists("published_daily_metrics")
    assert list(tmp_path.iterdir()) == []


def test_variable_substitution_is_disabled(session):
    placeholders = ("${env:HOME}", "${system:user.name}", "${spark.app.name}")
    assert (
        tuple(
            query_published(
                session,
                f"SELECT {str(placeholders)[1:-1]} FROM published_customers_summary",
            ).first()
        )
        == placeholders
    )
