"""Tests for incrementally maintained tables."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import at, create_df, landed, record, stopped_at
from waybill.jobs.daily_scorecard import DailyScorecard
from waybill.jobs.order_state import CurrentOrders, StatusHistory
from waybill.reports.regional import state_scorecard
from waybill.schemas import (
    DELIVERED_AT,
    LANDING_SCHEMA,
    RECORD,
    REVIEW_SCHEMA,
    SELLER_SCHEMA,
)
from waybill.storage.journal import WriteAheadLog
from waybill.storage.tables import KeyedTable


def make_order_versions(spark, *versions):
    """Build an order log DataFrame from (order ID, day of March 2024, status) tuples."""
    records = [
        record(order_id=order_id, log_time=at(f"2024-03-{day:02}"), order_status=status)
        for order_id, day, status in versions
    ]
    return create_df(spark, RECORD, records)


def test_upsert_ignores_stale_versions(spark, tmp_path):
    current = CurrentOrders(spark, str(tmp_path))
    current.fill(make_order_versions(spark, ("a", 2, "shipped"), ("b", 2, "shipped")))
    updates = make_order_versions(spark, ("a", 3, "delivered"), ("c", 3, None))
    with stopped_at(KeyedTable, "merge"):
        current.merge(updates)
    assert current.read().count() == 2
    for batch in (
        updates,
        make_order_versions(spark, ("a", 1, "created"), ("b", 1, "created")),
        updates,
    ):
        current.merge(batch)
    assert_rows_equal(
        current.read().select("order_id", "order_status", "change_type"),
        [
            ("a", "delivered", "updated"),
            ("b", "shipped", "kept"),
            ("c", None, "inserted"),
        ],
    )


def test_late_arriving_rows_split_and_merge_validity_periods(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    initial_versions = [
        ("a", 1, "x"),
        ("a", 3, "x"),
        ("b", 1, "y"),
        ("b", 2, "x"),
        ("b", 3, "y"),
    ]
    with stopped_at(KeyedTable, "merge"):
        history.update(make_order_versions(spark, *initial_versions, ("c", 1, "x")))
    history.update(make_order_versions(spark, ("a", 2, "y"), ("b", 2, "y")))
    periods = history.read().select(
        "order_id", "version_no", "order_status", F.day("valid_from"), F.day("valid_to")
    )
    assert_rows_equal(
        periods,
        [
            ("a", 1, "x", 1, 2),
            ("a", 2, "y", 2, 3),
            ("a", 3, "x", 3, None),
            ("b", 1, "y", 1, None),
            ("c", 1, "x", 1, None),
        ],
    )


def test_daily_scorecard_retracts_corrected_orders_without_changing_past_reports(
    spark, tmp_path
):
    correction = {
        "log_time": at("2024-03-02"),
        DELIVERED_AT: at("2023-05-05"),
        "seller_ids": '["s2"]',
    }
    rows = [
        landed(1, "2024-03-01"),
        landed(2, "2024-03-02", order_id="o1", **correction),
        landed(3, "2024-03-04", order_id="o1"),
        landed(4, "2024-03-05", price=None),
    ]
    landing = create_df(spark, LANDING_SCHEMA, rows)
    sellers = create_df(
        spark, SELLER_SCHEMA, [("s1", None, None, "AA"), ("s2", None, None, "BB")]
    )
    reviews = create_df(spark, REVIEW_SCHEMA, [(1, "o1", 3, None, None)])
    scorecard = DailyScorecard(spark, str(tmp_path))

    scorecard.refresh(landing, sellers, reviews.limit(0), through=date(2024, 3, 1))
    first_day = collect_sorted_rows(scorecard.read())
    assert first_day == [(date(2024, 3, 1), "AA", 1, 2.0, None)]
    with stopped_at(WriteAheadLog, "finish"):
        scorecard.refresh(landing, sellers, reviews, through=date(2024, 3, 2))
    for _ in range(2):
        scorecard.refresh(landing, sellers, reviews)
    later_days = [(date(2024, 3, day), "BB", 1, 4.0, 3.0) for day in (2, 4, 5)]
    assert_rows_equal(scorecard.read(), first_day + later_days)


def test_daily_scorecard_recomputes_latest_date_and_writes_only_changed_orders(
    spark, tmp_path
):
    correction = {
        "order_id": "o1",
        "log_time": at("2024-03-02"),
        DELIVERED_AT: at("2023-05-06"),
    }
    load_times = ["2024-03-01 10:00", "2024-03-01 20:00", "2024-03-02"]
    rows = [
        *(landed(n, t) for n, t in enumerate(load_times, 1)),
        landed(4, "2024-03-03", **correction),
    ]
    landing = create_df(spark, LANDING_SCHEMA, rows)
    sellers = create_df(spark, SELLER_SCHEMA, [("s1", None, None, "AA")])
    reviews = create_df(
        spark, REVIEW_SCHEMA, [(1, "o1", 2, None, None), (2, "o3", 5, None, None)]
    )
    scorecard = DailyScorecard(spark, str(tmp_path))
    for last_id in (1, 3, 4):
        scorecard.refresh(landing.filter(col("id") <= last_id), sellers, reviews)
    expected = [(1, 2, 2.0, 2.0), (2, 3, 2.0, 3.5), (3, 3, 3.0, 3.5)]
    assert_rows_equal(
        scorecard.read(),
        [(date(2024, 3, day), "AA", *metrics) for day, *metrics in expected],
    )
    assert_rows_equal(
        state_scorecard(landing, sellers, reviews), [("AA", *expected[-1][1:])]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/orders/slot=2").select("order_id"), [("o1",)]
    )
