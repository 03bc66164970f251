"""Tests for report aggregation rules, using small datasets with hand-computed results."""

import pytest

from tests.compare import assert_rows_equal
from tests.rows import at, create_df, landed
from waybill.reports import regional
from waybill.reports.satisfaction import (
    delivery_review_regression,
    delivery_review_trend,
)
from waybill.reports.sellers import seller_recent_delivery
from waybill.schemas import (
    DELIVERED_AT,
    LANDING_SCHEMA,
    PURCHASED_AT,
    REVIEW_SCHEMA,
    SELLER_SCHEMA,
)

SCORECARD_SCHEMA = "seller_state string, orders long, avg_delivery_days double, avg_review_score double"


@pytest.fixture
def sellers(spark):
    states = {"s1": "AA", "s2": "AA", "s3": "BB", "s4": None}
    return create_df(
        spark,
        SELLER_SCHEMA,
        [(seller, None, None, state) for seller, state in states.items()],
    )


def make_reviews_df(spark, *reviews):
    """Build a reviews DataFrame from (review ID, order ID, score) tuples."""
    return create_df(
        spark, REVIEW_SCHEMA, [(*review, None, None) for review in reviews]
    )


def test_scorecard_counts_each_order_once_per_state(spark, sellers):
    order_fields = {
        "order_id": "o1",
        "seller_ids": '["s1", "s2", "s1", "s3", "s4", "unknown"]',
    }
    item_payment_keys = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2)]
    rows = [
        landed(n, order_item_id=item, payment_sequential=payment, **order_fields)
        for n, (item, payment) in enumerate(item_payment_keys)
    ]
    rows.append(landed(9, **{DELIVERED_AT: at("2023-05-05")}))
    reviews_df = make_reviews_df(
        spark, (1, "o1", 5), (1, "o1", 5), (2, "o1", 2), (3, "o9", None)
    )
    scorecard_df = regional.state_scorecard(
        create_df(spark, LANDING_SCHEMA, rows), sellers, reviews_df
    )
    assert_rows_equal(scorecard_df, [("AA", 2, 3.0, 3.5), ("BB", 1, 2.0, 3.5)])


def test_states_tied_within_float_tolerance_are_ranked_by_name(spark):
    ratings = [
        ("DD", 9, 5.0),
        ("CC", 1, 5.0),
        ("AA", 1, 5 - 1e-12),
        ("BB", 2, 5.0),
        ("A", 0, None),
    ]
    schema = "seller_state string, scored_orders long, avg_review_score double"
    top_states_df = regional.best_rated_states(create_df(spark, schema, ratings))
    assert_rows_equal(
        top_states_df.select("place", "seller_state"), [(1, "AA"), (2, "BB"), (3, "CC")]
    )


def test_classify_states_handles_threshold_values_and_null_scores(spark):
    states = [
        ("model", 1, 12.0, 4.2 - 1e-12),
        ("plain", 1, 15.0, 4.2),
        ("liked", 1, 15.1, 4.2),
        ("unrated", 1, 3.0, None),
    ]
    classified_df = regional.classify_states(create_df(spark, SCORECARD_SCHEMA, states))
    assert_rows_equal(
        classified_df.select(
            "seller_state", "needs_improvement", "is_model", "slow_but_liked"
        ),
        [
            ("model", False, True, False),
            ("plain", False, False, False),
            ("liked", True, False, True),
            ("unrated", False, False, False),
        ],
    )


def test_undefined_statistics_are_null_for_zero_variance_input(spark, sellers):
    slower_delivery = {DELIVERED_AT: at("2023-05-04")}
    rows = [landed(1), landed(2), landed(3, seller_ids='["s3"]')]
    landing_df = create_df(
        spark,
        LANDING_SCHEMA,
        [*rows, landed(4, seller_ids='["s3"]', **slower_delivery)],
    )
    reviews_df = make_reviews_df(
        spark, (1, "o1", 1), (2, "o2", 5), (3, "o3", 4), (4, "o4", 4)
    )
    assert_rows_equal(
        delivery_review_regression(landing_df, sellers, reviews_df),
        [("AA", 2, None, None, None), ("BB", 2, 0.0, 4.0, None)],
    )
    assert_rows_equal(
        delivery_review_trend(
            landing_df.filter("id > 2"), reviews_df.filter("review_id = 3")
        ),
        [(0, 1, 2.0, 4.0, None)],
    )


def test_recent_delivery_window_includes_start_and_excludes_purchase_time(spark):
    delivery_times = [
        "2023-05-01 23:59:59.999999",
        "2023-05-02",
        "2023-05-31 23:59:59.999999",
        "2023-06-01",
    ]
    rows = [landed(n, **{DELIVERED_AT: at(ts)}) for n, ts in enumerate(delivery_times)]
    rows.append(
        landed(9, **{PURCHASED_AT: at("2023-06-01"), DELIVERED_AT: at("2023-06-09")})
    )
    result_df = seller_recent_delivery(create_df(spark, LANDING_SCHEMA, rows)).filter(
        "order_id = 'o9'"
    )
    assert_rows_equal(result_df, [("o9", "s1", 2, (24 + 743) / 2 / 24)])
