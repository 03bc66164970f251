"""Queries that analyze delivery time by stage, distance and seller."""

from pyspark.sql import DataFrame, SparkSession

from waybill.reports import logistics, sellers
from waybill.sources.marketplace import Marketplace


def delivery_stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each seller state's delivery time into approval, handling and transit."""
    source = Marketplace(spark, data_dir)
    return logistics.delivery_stage_breakdown(source.landing, source.sellers)


def delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with unusually long delivery times for their seller state."""
    source = Marketplace(spark, data_dir)
    return logistics.delivery_outliers(source.landing, source.sellers)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of delivery hours per seller state and overall."""
    source = Marketplace(spark, data_dir)
    return logistics.approx_delivery_percentiles(source.landing, source.sellers)


def promise_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promised delivery days with the 95th percentile of actual days per lane."""
    source = Marketplace(spark, data_dir)
    return logistics.promise_by_lane(source.landing, source.sellers, source.buyers)


def distance_vs_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time and review score by seller-to-buyer distance."""
    source = Marketplace(spark, data_dir)
    return logistics.distance_vs_delivery(
        source.landing, source.sellers, source.reviews, source.buyers, source.geo_points
    )


def delivery_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time and review score per one-degree grid cell."""
    source = Marketplace(spark, data_dir)
    return logistics.delivery_map_grid(
        source.landing, source.reviews, source.buyers, source.geo_points
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of open orders per buyer state."""
    source = Marketplace(spark, data_dir)
    return logistics.open_order_backlog(source.headers, source.buyers)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard per seller, ranked slowest first within each state."""
    source = Marketplace(spark, data_dir)
    return sellers.seller_scorecard(source.landing, source.sellers, source.reviews)


def seller_recent_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its sellers' delivery metrics for the 30 days before purchase."""
    return sellers.seller_recent_delivery(Marketplace(spark, data_dir).landing)


def shipping_deadline_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders handed to the carrier after the shipping deadline, per seller."""
    source = Marketplace(spark, data_dir)
    return sellers.shipping_deadline_breaches(source.items, source.headers)


def seller_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into connected components linked by jointly fulfilled orders."""
    source = Marketplace(spark, data_dir)
    return sellers.seller_networks(source.landing, source.sellers)


def heavy_hitter_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sellers in the landing table, with approximate counts."""
    return sellers.heavy_hitter_sellers(Marketplace(spark, data_dir).landing)
