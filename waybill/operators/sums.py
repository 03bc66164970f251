"""Additive scorecard measures that can be pre-aggregated, merged and retracted.

Reports aggregate orders before joining. This reduces shuffle volume and avoids skew, because a
high-volume seller or buyer reaches the join as only a few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from waybill.functions.times import HOURS_PER_DAY
from waybill.operators.enrichment import with_seller_region


def delivery_measures() -> list[Column]:
    """Return the per-order measures ``orders`` and ``hours``."""
    return [expr("1 AS orders"), expr("delivery_time AS hours")]


def scorecard_measures() -> list[Column]:
    """Return the per-order measures ``orders``, ``hours``, ``scored_orders`` and ``score``."""
    return [
        *delivery_measures(),
        expr("int(review_score IS NOT NULL) AS scored_orders"),
        expr("zeroifnull(review_score) AS score"),
    ]


def sum_by_key(measures_df: DataFrame, *keys: str) -> DataFrame:
    """Group by the keys and sum all other columns."""
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in measures_df.columns
        if name not in keys
    ]
    return measures_df.groupBy(*keys).agg(*sums)


def sum_by_seller_group(
    measures_df: DataFrame, sellers_df: DataFrame, *keys: str
) -> DataFrame:
    """Sum per key and ``seller_ids`` list (``team``), repeating the sums for each seller state."""
    seller_groups_df = sum_by_key(measures_df, "seller_ids", *keys).withColumn(
        "team", col("seller_ids")
    )
    return with_seller_region(seller_groups_df, sellers_df).drop("seller_count")


def sum_by_seller_state(
    measures_df: DataFrame, sellers_df: DataFrame, *keys: str
) -> DataFrame:
    """Sum per ``seller_state`` and key, counting an order once in each of its sellers' states."""
    return sum_by_key(
        sum_by_seller_group(measures_df, sellers_df, *keys).drop("team"),
        "seller_state",
        *keys,
    )


def avg_days_from_sums() -> Column:
    """Compute the mean delivery time in days from summed measures."""
    return expr(f"hours / orders / {HOURS_PER_DAY} AS avg_delivery_days")


def avg_score_from_sums() -> Column:
    """Compute the mean review score from summed measures, or null if no order has a score."""
    return expr("try_divide(double(score), scored_orders) AS avg_review_score")


def to_scorecard(sums_df: DataFrame, *keys: str, **derived: Column) -> DataFrame:
    """Select the keys, order count, mean delivery days and review score, then derived columns."""
    extra_columns = [column.alias(name) for name, column in derived.items()]
    return sums_df.select(
        *keys, "orders", avg_days_from_sums(), avg_score_from_sums(), *extra_columns
    )
