"""Tests comparing the approximate reports with exact results."""

import math

import pytest

from tests.compare import connect
from waybill.plans import deliveries, monitoring
from waybill.plans.catalog import with_shared_views
from waybill.reports.flow_health import build_daily_sketches, estimate_distinct_counts
from waybill.reports.sellers import heavy_hitter_sellers


def test_approx_percentiles_are_within_rank_tolerance(spark, rough_dir):
    hours_sql = with_shared_views("""
        SELECT seller_state, list(hours ORDER BY hours) FROM order_states GROUP BY 1
        UNION ALL SELECT NULL, list(hours ORDER BY hours) FROM delivered_orders
    """)
    hours_by_state = dict(connect(rough_dir).sql(hours_sql).fetchall())
    estimates = deliveries.approx_delivery_percentiles(spark, rough_dir).collect()
    assert {row.seller_state: row.orders for row in estimates} == {
        state: len(hours) for state, hours in hours_by_state.items()
    }
    for state, order_count, *values in estimates:
        for p, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = max(math.floor((p - 0.002) * order_count), 1)
            max_rank = math.ceil((p + 0.002) * order_count)
            assert value in hours_by_state[state][min_rank - 1 : max_rank]


def test_daily_and_cumulative_distinct_counts_are_within_tolerance(spark, rough_dir):
    exact_counts = connect(rough_dir).sql("""
        SELECT load_date, count(*) FILTER (today), count(DISTINCT order_id) FILTER (today),
               count(DISTINCT customer_id) FILTER (today), count(DISTINCT order_id),
               count(DISTINCT customer_id)
        FROM (
            SELECT *, load_timestamp::DATE = load_date AS today
            FROM (SELECT DISTINCT load_timestamp::DATE AS load_date FROM order_landing)
            JOIN order_landing ON load_timestamp::DATE <= load_date
        )
        GROUP BY 1 ORDER BY 1
    """)
    estimates = sorted(monitoring.approx_distinct_orders(spark, rough_dir).collect())
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    landing_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id DIV 200000 * 86400) AS load_timestamp",
        "string(id % 300000) AS order_id",
        "string(NULL) AS customer_id",
    )
    sketches_df = build_daily_sketches(landing_df)
    assert max(len(row.orders) for row in sketches_df.collect()) < 20_000
    last_day = max(estimate_distinct_counts(sketches_df).collect())
    assert last_day[1:] == pytest.approx((200_000, 200_000, 0, 300_000, 0), rel=0.05)


def test_heavy_hitters_are_exact_at_low_cardinality(spark, rough_dir):
    exact_sql = with_shared_views("""
        SELECT seller_id, count(*) AS mentions, sum(count(*)) OVER () AS total
        FROM seller_mentions WHERE seller_id <> '' GROUP BY 1 QUALIFY mentions * 200 >= total
    """)
    actual = deliveries.heavy_hitter_sellers(spark, rough_dir).collect()
    assert sorted(actual) == sorted(connect(rough_dir).sql(exact_sql).fetchall())


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    seller_expr = """CASE WHEN id % 200 = 0 THEN 'just_in' WHEN id % 260 = 1 THEN 'just_out'
                     WHEN id % 4 = 2 THEN 'dominant' ELSE string(id) END"""
    landing_df = spark.range(0, 400_000, 1, 8).selectExpr(
        f"to_json(array({seller_expr})) AS seller_ids"
    )
    actual = {
        row.seller_id: row.mentions
        for row in heavy_hitter_sellers(landing_df).collect()
    }
    assert actual == pytest.approx({"just_in": 2_000, "dominant": 100_000}, abs=400)
