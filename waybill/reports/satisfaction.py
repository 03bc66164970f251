"""Reports on the relationship between delivery time and review scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from waybill.functions.measures import (
    round_for_comparison,
    correlation,
    days_bucket,
    delivery_days,
    scorecard_measures,
    scored_order_count,
    has_variance,
)
from waybill.operators.enrichment import with_seller_region
from waybill.operators.orders import scored_orders
from waybill.operators.sums import avg_score_from_sums, sum_by_seller_state

REGRESSION_DECIMALS = 9


def delivery_review_trend(
    landing: DataFrame, reviews: DataFrame, bucket_days: int = 3
) -> DataFrame:
    """Compute the mean score per delivery-time bucket, with the correlation across all orders."""
    orders = scored_orders(landing, reviews).withColumn(
        "from_days", days_bucket(bucket_days)
    )
    buckets_and_total = orders.rollup("from_days").agg(
        *scorecard_measures(),
        correlation("delivery_time", "review_score").alias("correlation")
    )
    overall = F.max(when(isnull("from_days"), col("correlation"))).over(
        Window.partitionBy()
    )
    return buckets_and_total.withColumn("correlation", overall).filter(
        isnotnull("from_days")
    )


def delivery_review_regression(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of review score on delivery days for each seller state."""
    days = delivery_days()
    fit_stats = {
        "slope": when(has_variance(days), regr_slope("review_score", days)),
        "intercept": when(has_variance(days), regr_intercept("review_score", days)),
        "r_squared": correlation(days, "review_score") ** 2,
    }
    state_orders = with_seller_region(
        scored_orders(landing, reviews, "seller_ids"), sellers
    )
    return state_orders.groupBy("seller_state").agg(
        scored_order_count(),
        *[
            F.round(value, REGRESSION_DECIMALS).alias(name)
            for name, value in fit_stats.items()
        ]
    )


def state_score_margins(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, z_score: float = 1.96
) -> DataFrame:
    """Test whether each state's mean score differs significantly from the overall mean.

    Small samples can mislead: a state with three orders can rank first with a perfect score.
    ``margin`` is ``z_score`` standard errors, based on the state's order count and the score
    variance across all states. ``verdict`` is "above", "below" or "unclear".
    """
    terms = scored_orders(landing, reviews, "seller_ids").selectExpr(
        "seller_ids",
        "1 AS scored_orders",
        "review_score AS score",
        "pow(review_score, 2) AS squares",
    )
    overall_mean, mean_square = (
        F.sum(name).over(Window.partitionBy())
        / F.sum("scored_orders").over(Window.partitionBy())
        for name in ("score", "squares")
    )
    variance = greatest(mean_square - overall_mean**2, lit(0.0))
    state_stats = sum_by_seller_state(terms, sellers).select(
        "seller_state",
        "scored_orders",
        avg_score_from_sums(),
        overall_mean.alias("overall_score"),
        (z_score * sqrt(variance / col("scored_orders"))).alias("margin"),
    )
    diff = round_for_comparison(expr("avg_review_score - overall_score"))
    margin = round_for_comparison("margin")
    verdict = (
        when(diff > margin, "above").when(diff < -margin, "below").otherwise("unclear")
    )
    return state_stats.withColumn("verdict", verdict)
