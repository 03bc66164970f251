"""Regional delivery time and customer satisfaction reports, and related queries."""

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.common import Workspace
from waybill.reports import regional, satisfaction
from waybill.sources.marketplace import Marketplace


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, mean delivery days and mean review score per seller state."""
    source = Marketplace(spark, data_dir)
    return regional.state_scorecard(source.landing, source.sellers, source.reviews)


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall KPIs: delivered orders, mean review score and mean delivery days."""
    source = Marketplace(spark, data_dir)
    return regional.order_kpis(source.landing, source.reviews)


def review_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score and star rating distribution per seller state."""
    source = Marketplace(spark, data_dir)
    return regional.review_by_state(source.landing, source.sellers, source.reviews)


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, range, median and 90th percentile of delivery days per seller state."""
    source = Marketplace(spark, data_dir)
    return regional.delivery_by_state(source.landing, source.sellers)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the scorecard by seller state, by macro-region and overall."""
    source = Marketplace(spark, data_dir)
    return regional.region_rollup(
        source.landing, source.sellers, source.reviews, source.geo_points
    )


def satisfied_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of seller states with a mean review score of at least 4.2."""
    return regional.satisfied_state_share(state_scorecard(spark, data_dir))


def classify_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag seller states as needing better logistics, top performers, or slow but well rated."""
    return regional.classify_states(state_scorecard(spark, data_dir))


def fastest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three seller states with the shortest mean delivery time."""
    source = Marketplace(spark, data_dir)
    return regional.fastest_states(
        regional.delivery_time_by_state(source.landing, source.sellers)
    )


def best_rated_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three seller states with the highest mean review score."""
    return regional.best_rated_states(review_by_state(spark, data_dir))


def extreme_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-rated, slowest and fastest seller states."""
    return regional.extreme_states(state_scorecard(spark, data_dir))


def state_score_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which seller states have review scores significantly above or below the rest."""
    source = Marketplace(spark, data_dir)
    return satisfaction.state_score_margins(
        source.landing, source.sellers, source.reviews
    )


def order_state_facts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's fact table, with one row per delivered order and seller state."""
    source = Marketplace(spark, data_dir)
    facts_df = regional.order_state_facts(
        source.landing, source.sellers, source.reviews
    )
    return Workspace(spark, work_dir).stored("facts", facts_df)


def dashboard_cube(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the scorecard cube over seller state, buyer state and month."""
    source = Marketplace(spark, data_dir)
    cube_df = regional.dashboard_cube(
        source.landing, source.sellers, source.reviews, source.buyers
    )
    return Workspace(spark, work_dir).stored("cube", cube_df)


def lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard per shipping lane (seller state to buyer state)."""
    source = Marketplace(spark, data_dir)
    return regional.lane_scorecard(
        source.landing, source.sellers, source.reviews, source.buyers
    )


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly scorecard per seller state, with trailing-period metrics."""
    source = Marketplace(spark, data_dir)
    return regional.monthly_state_trend(source.landing, source.sellers, source.reviews)


def delivery_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether faster delivery is associated with higher review scores."""
    source = Marketplace(spark, data_dir)
    return satisfaction.delivery_review_trend(source.landing, source.reviews)


def delivery_review_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in review score per additional delivery day, by seller state."""
    source = Marketplace(spark, data_dir)
    return satisfaction.delivery_review_regression(
        source.landing, source.sellers, source.reviews
    )


def late_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late delivery rate and its impact on review scores per seller state."""
    source = Marketplace(spark, data_dir)
    return regional.late_delivery_impact(source.landing, source.sellers, source.reviews)
