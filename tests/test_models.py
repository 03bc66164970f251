"""Test exact models against reference implementations and learned models on held-out orders."""

from datetime import date, timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.compare import assert_rows_equal, connect
from tests.rows import create_df, landed
from waybill import schemas
from waybill.models import delivery_time, review_risk
from waybill.models.complaint_themes import complaint_themes, assign_themes
from waybill.models.demand_forecast import forecast_state_orders
from waybill.models.hubs import place_hubs
from waybill.models.seller_segments import segment_sellers
from waybill.plans import learning
from waybill.plans.catalog import with_shared_views


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return connect(data_dir).sql(with_shared_views(sql)).df()


def load_train_test_orders(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load delivered orders and split them into train and test sets at the training cutoff."""
    orders = (
        table(data_dir, "SELECT * FROM delivered_orders")
        .set_index("order_id")
        .sort_index()
    )
    is_train = orders.order_purchase_timestamp < learning.TRAINING_CUTOFF
    return orders[is_train], orders[~is_train]


def index_by_order_id(predictions) -> pd.DataFrame:
    return predictions.toPandas().set_index("order_id").sort_index()


def test_delivery_model_beats_median_baseline_and_is_deterministic(spark, sample_dir):
    train, test = load_train_test_orders(sample_dir)
    predictions = index_by_order_id(learning.predict_delivery_days(spark, sample_dir))
    assert predictions.actual_days.to_dict() == test.days.to_dict()
    mae = (predictions.predicted_days - test.days).abs().mean(skipna=False)
    assert mae <= 0.75 * (train.days.median() - test.days).abs().mean()
    assert predictions.equals(
        index_by_order_id(learning.predict_delivery_days(spark, sample_dir))
    )


def test_delivery_model_scores_all_edge_case_orders(spark, rough_dir):
    predictions = index_by_order_id(learning.predict_delivery_days(spark, rough_dir))
    assert list(predictions.index) == list(load_train_test_orders(rough_dir)[1].index)
    assert np.isfinite(predictions.predicted_days).all()


def test_delivery_model_requires_only_purchase_time_features(shop):
    def build_features(orders):
        dimensions = (shop.sellers, shop.buyers, shop.products, shop.geo_points)
        return delivery_time.build_purchase_features(orders, *dimensions)

    missing_fields = {
        "customer_id": None,
        "seller_ids": "null",
        "product_id": [],
        schemas.ESTIMATED_DELIVERY: None,
    }
    orders = create_df(
        shop.spark, schemas.LANDING_SCHEMA, [landed(1), landed(2, **missing_fields)]
    )
    orders = orders.select("order_id", *delivery_time.PURCHASE_INPUT_COLUMNS)
    empty_train = build_features(orders.withColumn("delivery_time", lit(0))).limit(0)
    model = delivery_time.fit_delivery_model(empty_train)
    predictions = delivery_time.predict_delivery_days(model, build_features(orders))
    assert_rows_equal(
        predictions.select("order_id", "predicted_days"), [("o1", 10.0), ("o2", 10.0)]
    )

    slow_orders = build_features(orders.withColumn("delivery_time", lit(800 * 24)))
    predictions = delivery_time.predict_delivery_days(
        delivery_time.fit_delivery_model(slow_orders), slow_orders
    )
    assert all(700 < row.predicted_days <= 800 for row in predictions.collect())


def test_review_model_meets_auc_threshold_and_is_deterministic(
    spark, sample_dir, tmp_path
):
    _, test = load_train_test_orders(sample_dir)
    risks = index_by_order_id(
        learning.predict_low_review(spark, sample_dir, str(tmp_path))
    )
    assert risks.is_low.to_dict() == {
        order_id: None if np.isnan(score) else score < 4
        for order_id, score in test.score.items()
    }
    positives = risks.risk[test.score < 4].values
    negatives = risks.risk[test.score >= 4].values
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.68
    assert risks.equals(
        index_by_order_id(learning.predict_low_review(spark, sample_dir))
    )
    with mock.patch.object(review_risk, "fit_review_model", side_effect=AssertionError):
        assert risks.equals(
            index_by_order_id(
                learning.predict_low_review(spark, sample_dir, str(tmp_path))
            )
        )


@pytest.mark.parametrize("train_before", [learning.TRAINING_CUTOFF, "2000-01-01"])
def test_review_model_scores_all_edge_case_orders(spark, rough_dir, train_before):
    test_set_sql = f"SELECT * FROM delivered_orders WHERE order_purchase_timestamp >= '{train_before}'"
    risks = index_by_order_id(
        learning.predict_low_review(spark, rough_dir, train_before=train_before)
    )
    assert list(risks.index) == sorted(table(rough_dir, test_set_sql).order_id)
    assert risks.risk.between(0, 1).all()


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = connect(data_dir).sql("""
        SELECT (customer_state, purchased::DATE), count(*)
        FROM (
            SELECT arg_max_null(customer_id, id) AS customer_id,
                   arg_max(order_purchase_timestamp, id) AS purchased
            FROM order_landing WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
            GROUP BY order_id
        ) JOIN buyers USING (customer_id) WHERE customer_state IS NOT NULL GROUP BY 1
    """)
    counts, start = dict(counts.fetchall()), learning.FORECAST_START_DATE
    rows = learning.forecast_state_orders(spark, data_dir).collect()
    states = {state for state, day in counts if day < start}
    expected_keys = sorted(
        (state, start + timedelta(n)) for state in states for n in range(28)
    )
    assert sorted(row[:3] for row in rows) == [
        (*key, counts.get(key, 0)) for key in expected_keys
    ]

    def predict_naive(state, day):
        return counts.get((state, start + timedelta((day - start).days % 7 - 7)), 0)

    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < sum(
        (predict_naive(state, day) - actual) ** 2 for state, day, actual, _ in rows
    )


def test_forecast_extrapolates_trend_without_data_leakage(spark):
    start = date(2023, 10, 1)
    rows = [("AA", start + timedelta(n), 500 + 2 * n) for n in range(-100, 0)]
    rows += [("AA", start, 9999), ("BB", start, 9999)]
    daily_orders = create_df(
        spark, "customer_state string, purchase_date date, actual_orders long", rows
    )
    expected = [("AA", start, 9999, 500.0), ("AA", start + timedelta(1), 0, 502.0)]
    assert_rows_equal(forecast_state_orders(daily_orders, start, days=2), expected)


def test_forecast_uses_full_history_and_suppresses_trend_for_short_series(spark):
    start = date(2023, 10, 1)

    def compute_mean_forecast(counts):
        rows = [
            ("AA", start + timedelta(n), count)
            for n, count in enumerate(counts, -len(counts))
        ]
        daily_orders = create_df(
            spark, "customer_state string, purchase_date date, actual_orders long", rows
        )
        return (
            forecast_state_orders(daily_orders, start)
            .agg(avg("forecast_orders"))
            .first()[0]
        )

    assert compute_mean_forecast([900] * 70 + [100] * 280) != pytest.approx(100)
    assert compute_mean_forecast([90, 110]) == pytest.approx(100, abs=1)


def test_segments_have_low_inertia_and_are_numbered_by_delivery_time(spark, sample_dir):
    segments = learning.segment_sellers(spark, sample_dir)
    profiles_sql = """
        SELECT seller_id, count(*), avg(days), avg(score) FROM order_sellers
        SEMI JOIN sellers USING (seller_id) WHERE score IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
    """
    assert_rows_equal(
        segments.drop("segment"),
        table(sample_dir, profiles_sql).itertuples(index=False),
    )
    sellers = segments.toPandas().set_index(["segment", "seller_id"])
    features = sellers.assign(scored_orders=np.log(sellers.scored_orders))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby("segment").transform("mean")
    assert (residuals**2).values.sum() <= 0.55 * (features**2).values.sum()
    segment_days = sellers.groupby("segment").avg_delivery_days.mean()
    assert list(segment_days.sort_values().index) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("days", "segments"), [([], []), ([5, 5], [1, 1]), ([9, 5, 5], [2, 1, 1])]
)
def test_segment_count_is_capped_by_distinct_seller_profiles(spark, days, segments):
    schema = "seller_id int, scored_orders long, avg_delivery_days double, avg_review_score double"
    profiles = create_df(
        spark, schema, [(n, 5, mean, 4.0) for n, mean in enumerate(days)]
    )
    assert_rows_equal(
        segment_sellers(profiles).select("seller_id", "segment"), enumerate(segments)
    )


def test_seller_effects_match_order_level_backfitting(spark, rough_dir):
    orders = table(
        rough_dir,
        """SELECT seller_id, customer_state, days FROM order_sellers JOIN sellers USING (seller_id)
           JOIN buyers USING (customer_id) WHERE customer_state IS NOT NULL""",
    )
    global_mean = orders.days.mean()
    state_effect = 0
    days_by_seller = orders.groupby("seller_id").days
    for _ in range(10):
        residual_sums = (
            (orders.days - global_mean - state_effect).groupby(orders.seller_id).sum()
        )
        seller_effect = residual_sums / (days_by_seller.size() + 5)
        residuals = orders.days - global_mean - orders.seller_id.map(seller_effect)
        state_effect = residuals.groupby(orders.customer_state).transform("mean")
    expected = pd.concat(
        [days_by_seller.size(), days_by_seller.mean(), global_mean + seller_effect],
        axis=1,
    )
    assert_rows_equal(
        learning.seller_delay_effects(spark, rough_dir), expected.itertuples()
    )


def test_hub_placement_matches_order_level_kmeans(spark, rough_dir):
    orders = table(
        rough_dir,
        """SELECT zip_prefix, lat, lng FROM delivered_orders JOIN buyers USING (customer_id)
           JOIN zip_positions ON zip_prefix = customer_zip_prefix""",
    )
    prefix_counts = orders.value_counts().reset_index()
    top_prefixes = prefix_counts.sort_values(
        ["count", "zip_prefix"], ascending=[False, True]
    ).head(8)
    points = orders[["lat", "lng"]].values
    hubs = top_prefixes[["lat", "lng"]].values.copy()
    for _ in range(10):
        nearest = ((points[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        for hub in set(nearest):
            hubs[hub] = points[nearest == hub].mean(axis=0)
    expected = [
        (n + 1, *hub, int((nearest == n).sum())) for n, hub in enumerate(hubs.tolist())
    ]
    assert_rows_equal(learning.hub_placement(spark, rough_dir), expected)


def test_hub_with_empty_cluster_keeps_its_position(spark):
    schema = "zip_prefix string, orders long, lat double, lng double"
    demand = create_df(spark, schema, [("b", 2, -1.0, 1e-5), ("a", 2, -1.0, 1e-5)])
    assert_rows_equal(place_hubs(demand), [(1, -1.0, 1e-5, 4), (2, -1.0, 1e-5, 0)])
    assert_rows_equal(place_hubs(demand.limit(0)), [])


def test_themes_separate_delivery_and_product_complaints(spark):
    # Synthetic reviews: state AA has delivery complaints and state BB has product complaints.
    comments = {
        "AA": "Arrived so late! arrived late",
        "BB": "The wrong size.\nWRONG size",
    }
    sellers = create_df(
        spark, schemas.SELLER_SCHEMA, [(state, None, None, state) for state in comments]
    )
    states = dict(enumerate(list(comments) * 5))
    landing = create_df(
        spark,
        schemas.LANDING_SCHEMA,
        [landed(n, seller_ids=f'["{states[n]}"]') for n in states],
    )
    rows = [(n, f"o{n}", 1, comments[state], None) for n, state in states.items()] * 2
    rows += [
        (90, "o0", 5, "wrong size", None),
        (91, "o0", 1, "😠", None),
        (92, None, 1, "late", None),
    ]
    rows += [(93, "o0", 2, "so " * 50_000 + "wrong size", None)]
    reviews = create_df(spark, schemas.REVIEW_SCHEMA, rows)

    themes = complaint_themes(reviews, landing, sellers).drop(
        "theme_no", "avg_delivery_days"
    )
    assert_rows_equal(
        themes,
        [
            ("AA", "arrived late", "delivery", 5, 5 / 6),
            ("AA", "size wrong", "product", 1, 1 / 6),
            ("BB", "size wrong", "product", 5, 1.0),
        ],
    )
    assert complaint_themes(reviews.limit(0), landing, sellers).isEmpty()


def test_every_clause_is_assigned_a_theme_with_large_vocabulary(spark):
    clauses = spark.range(6_000).selectExpr("array('word' || id) AS words")
    assert (
        assign_themes(clauses, themes=3).where("theme_no > 0 AND terms != ''").count()
        == 6_000
    )


def test_theme_shares_sum_to_one_per_state(spark, sample_dir):
    themes = learning.review_complaint_themes(spark, sample_dir).toPandas()
    assert {"delivery", "product"} <= set(themes.subject)
    assert np.allclose(themes.groupby("seller_state").state_share.sum(), 1)


def test_delivery_themes_have_highest_mean_delivery_days(spark, sample_dir):
    themes = learning.review_text_themes(spark, sample_dir).groupBy("subject")
    weighted_mean_days = expr("sum(complaints * avg_delivery_days) / sum(complaints)")
    days_by_subject = dict(themes.agg(weighted_mean_days).collect())
    assert days_by_subject.pop("delivery") > max(days_by_subject.values())
