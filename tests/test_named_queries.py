"""Test that named queries return the same columns and rows as their reference SQL in DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from waybill.plans.catalog import has_sql, discover_queries, load_query_sql

QUERIES = discover_queries()
RESUMABLE_QUERIES = (
    "build_order_view",
    "load_order_extract",
    "drain_topic_backlog",
    "archive_landing",
    "message_rejects",
    "recover_missed_rows",
    "extract_to_warehouse",
    "messages_to_scorecard",
    "curate_orders",
    "load_increment",
    "compact_curated_folder",
    "refresh_scorecard_daily",
    "stream_to_landing",
    "stream_curate",
    "stream_landing_lag_alerts",
)


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if has_sql(n) and n not in RESUMABLE_QUERIES]
)
def test_query_matches_reference_sql(spark, rough_dir, name):
    assert_matches_sql(QUERIES[name](spark, rough_dir), load_query_sql(name), rough_dir)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
