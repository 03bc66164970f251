"""Estimate each seller's effect on delivery time, controlling for destination state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit

from waybill.functions.times import HOURS_PER_DAY
from waybill.operators.enrichment import explode_sellers, with_customer_state
from waybill.operators.joins import lookup_join
from waybill.operators.orders import delivered_orders
from waybill.scratch import cached, materialize
from waybill.sizes import count_input_files


def aggregate_seller_destinations(
    landing: DataFrame, sellers: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Aggregate order count and total delivery days by known seller and buyer state."""
    orders = with_customer_state(
        delivered_orders(landing, "seller_ids", "customer_id"), buyers
    )
    totals = (
        explode_sellers(orders.filter(isnotnull("customer_state")))
        .groupBy("seller_id", "customer_state")
        .agg(
            count("*").alias("orders"),
            (F.sum("delivery_time") / HOURS_PER_DAY).alias("days"),
        )
    )
    return totals.join(sellers, "seller_id", "left_semi")


def fit_seller_delay_effects(
    totals: DataFrame, iterations: int = 10, prior_orders: int = 5
) -> DataFrame:
    """Fit days = mean + seller effect + state effect by alternating updates (backfitting).

    Each seller's effect is shrunk as if it had prior_orders extra orders with zero effect. Updates
    need only the totals from aggregate_seller_destinations. These stay partitioned by seller, with
    at most one row per seller and state, so each iteration shuffles only the per-state totals.
    """
    residual_sum = F.sum(expr("days - orders * baseline"))
    seller_window = Window.partitionBy("seller_id")
    seller_effect = residual_sum.over(seller_window) / (
        F.sum("orders").over(seller_window) + prior_orders
    )

    totals = materialize(totals)
    with cached(totals.repartition(count_input_files(totals), "seller_id")) as totals:
        global_mean = lit(totals.agg(expr("sum(days) / sum(orders)")).first()[0]).cast(
            "double"
        )
        # A state's baseline is the global mean plus the state's effect.
        with_baseline = totals.withColumn("baseline", global_mean)
        for _ in range(iterations - 1):
            by_state = with_baseline.withColumn("effect", seller_effect).groupBy(
                "customer_state"
            )
            baselines = by_state.agg(
                expr("sum(days - orders * effect) / sum(orders) AS baseline")
            )
            with_baseline = lookup_join(
                totals, materialize(baselines), "customer_state"
            )
        seller_stats = with_baseline.groupBy("seller_id").agg(
            F.sum("orders").alias("orders"),
            expr("sum(days) / sum(orders) AS avg_delivery_days"),
            (global_mean + residual_sum / (F.sum("orders") + prior_orders)).alias(
                "adjusted_days"
            ),
        )
        return materialize(seller_stats)
