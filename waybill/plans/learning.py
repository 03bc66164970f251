"""Queries that fit models on marketplace data and apply them to held-out data."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.functions.measures import delivery_days
from waybill.functions.times import Instant, instant, to_utc
from waybill.models import (
    delivery_time,
    demand_forecast,
    review_risk,
    seller_effects,
    seller_segments,
)
from waybill.models.complaint_themes import complaint_themes
from waybill.models.hubs import demand_by_prefix, place_hubs
from waybill.models.offsets import OffsetModel
from waybill.operators.joins import lookup_join
from waybill.operators.orders import delivered_orders, get_orders_with_reviews
from waybill.plans.common import Workspace
from waybill.schemas import PURCHASED_AT
from waybill.scratch import materialize
from waybill.sources.marketplace import Marketplace

TRAINING_CUTOFF = "2023-07-01"
FORECAST_START_DATE = date(2023, 10, 1)


def _split_by_purchase_time(
    features_df: DataFrame, cutoff: Instant
) -> tuple[DataFrame, DataFrame]:
    """Split orders into those purchased before the cutoff and those purchased at or after it."""
    features_df = materialize(features_df)
    is_before_cutoff = col(PURCHASED_AT) < instant(cutoff)
    return features_df.filter(is_before_cutoff), features_df.filter(~is_before_cutoff)


def _load_or_fit_model(
    workspace: Workspace,
    fit: Callable[[DataFrame], OffsetModel],
    train_df: DataFrame,
    cutoff: Instant,
) -> OffsetModel:
    """Load the model for a training cutoff, fitting and saving it first if it does not exist."""
    path = workspace.path(f"model/before_{to_utc(cutoff):%Y%m%d_%H%M%S_%f}")
    if not OffsetModel.exists(workspace.spark, path):
        fit(train_df).save(path)
    return OffsetModel.load(workspace.spark, path)


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_before: Instant = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders before the cutoff and predict delivery days for the held-out orders."""
    source = Marketplace(spark, data_dir)
    orders_df = delivered_orders(source.landing, *delivery_time.PURCHASE_INPUT_COLUMNS)
    features_df = delivery_time.build_purchase_features(
        orders_df, source.sellers, source.buyers, source.products, source.geo_points
    )
    train_df, test_df = _split_by_purchase_time(features_df, train_before)
    workspace = Workspace(spark, work_dir)
    model = _load_or_fit_model(
        workspace, delivery_time.fit_delivery_model, train_df, train_before
    )
    predictions_df = delivery_time.predict_delivery_days(model, test_df)
    return predictions_df.select(
        "order_id", delivery_days().alias("actual_days"), "predicted_days"
    )


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_before: Instant = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders before the cutoff and predict low-review risk for the held-out orders."""
    source = Marketplace(spark, data_dir)
    orders_df = get_orders_with_reviews(
        source.landing,
        source.reviews,
        PURCHASED_AT,
        *review_risk.DELIVERY_INPUT_COLUMNS,
    )
    features_df = review_risk.build_delivery_features(
        orders_df, source.sellers, source.buyers
    )
    train_df, test_df = _split_by_purchase_time(features_df, train_before)
    model = _load_or_fit_model(
        Workspace(spark, work_dir), review_risk.fit_review_model, train_df, train_before
    )
    predictions_df = review_risk.predict_low_review(model, test_df)
    return predictions_df.select("order_id", review_risk.is_low(), "risk")


def forecast_state_orders(
    spark: SparkSession, data_dir: str, first_day: date | str = FORECAST_START_DATE
) -> DataFrame:
    """Forecast four weeks of daily orders per buyer state, alongside the actual counts."""
    source = Marketplace(spark, data_dir)
    daily_orders_df = demand_forecast.count_daily_orders(source.landing, source.buyers)
    return demand_forecast.forecast_state_orders(
        daily_orders_df, date.fromisoformat(str(first_day))
    )


def segment_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers by volume, speed and rating. Segment 1 is the fastest."""
    source = Marketplace(spark, data_dir)
    profiles_df = seller_segments.build_seller_profiles(
        source.landing, source.sellers, source.reviews
    )
    return seller_segments.segment_sellers(profiles_df)


def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's delivery days, controlling for destination."""
    source = Marketplace(spark, data_dir)
    pair_stats_df = seller_effects.aggregate_seller_destinations(
        source.landing, source.sellers, source.buyers
    )
    return seller_effects.fit_seller_delay_effects(pair_stats_df)


def hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose eight distribution hubs near the destinations of delivered orders."""
    source = Marketplace(spark, data_dir)
    return place_hubs(
        demand_by_prefix(source.landing, source.buyers, source.geo_points)
    )


def review_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from low-score reviews and report their shares per seller state."""
    source = Marketplace(spark, data_dir)
    return complaint_themes(source.reviews, source.landing, source.sellers)


def review_text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract low-score review themes per seller state, using full text instead of comments."""
    source = Marketplace(spark, data_dir)
    full_text_df = lookup_join(
        source.reviews.drop("review_comment"), source.review_texts, "review_id", "inner"
    )
    reviews_df = full_text_df.withColumnRenamed("review_text", "review_comment")
    return complaint_themes(reviews_df, source.landing, source.sellers)
