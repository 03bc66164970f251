"""Shared report aggregations over rows with ``delivery_time`` and ``review_score`` columns."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, floor, sqrt, var_pop, when

from waybill.functions.times import HOURS_PER_DAY

COMPARISON_DECIMALS = 6


def delivery_days() -> Column:
    """Return an order's delivery time in days."""
    return col("delivery_time") / HOURS_PER_DAY


def order_count() -> Column:
    return count("*").alias("orders")


def scored_order_count() -> Column:
    return count("review_score").alias("scored_orders")


def mean_delivery_days() -> Column:
    """Return the mean delivery time in days, averaging integer hours first to keep the sum exact."""
    return (avg("delivery_time") / HOURS_PER_DAY).alias("avg_delivery_days")


def mean_review_score() -> Column:
    """Return the mean review score, ignoring orders without a score."""
    return avg("review_score").alias("avg_review_score")


def scorecard_measures() -> list[Column]:
    """Return the scorecard aggregations: orders, avg_delivery_days and avg_review_score."""
    return [order_count(), mean_delivery_days(), mean_review_score()]


def days_bucket(width_days: int) -> Column:
    """Return the lower bound, in days, of the delivery time's bucket."""
    bucket_index = floor(col("delivery_time") / (width_days * HOURS_PER_DAY))
    return (bucket_index * width_days).alias("from_days")


def round_for_comparison(mean: Column | str) -> Column:
    """Round a mean to remove floating-point noise caused by summation order."""
    return F.round(mean, COMPARISON_DECIMALS)


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated rows."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def has_variance(column: Column | str) -> Column:
    """Check whether values vary, comparing min and max to avoid floating-point error."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Expects non-null pairs."""
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return when(has_variance(x) & has_variance(y), covar_pop(x, y) / stddev_product)
