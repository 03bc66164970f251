"""Logistics reports on delivery stages, distances, outliers and the open order backlog."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    expr,
    floor,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from waybill.functions.measures import (
    mean_delivery_days,
    mean_review_score,
    order_count,
)
from waybill.functions.times import SECONDS_PER_HOUR, seconds_between
from waybill.operators.enrichment import (
    explode_routes,
    with_buyer_position,
    with_customer_state,
    with_seller_region,
    with_seller_states,
)
from waybill.operators.joins import lookup_join
from waybill.operators.orders import delivered_orders, get_orders_with_reviews
from waybill.operators.quantiles import (
    build_histogram,
    quantile,
    with_cumulative_counts,
)
from waybill.operators.sums import (
    to_scorecard,
    scorecard_measures,
    sum_by_seller_state,
    sum_by_key,
)
from waybill.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from waybill.scratch import materialize

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_stage_breakdown(landing: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute mean hours per stage and seller state, for orders with chronological timestamps."""
    has_valid_timeline = expr(
        " AND ".join(f"{start} <= {end}" for start, end in STAGES.values())
    )
    measures = {
        "orders": lit(1),
        "usable_orders": when(has_valid_timeline, 1).otherwise(0),
        **{
            name: when(has_valid_timeline, seconds_between(*bounds))
            for name, bounds in STAGES.items()
        },
    }
    orders = delivered_orders(landing, "seller_ids", **measures).select(
        "seller_ids", *measures
    )
    mean_exprs = [
        f"try_divide({name}, usable_orders) / {SECONDS_PER_HOUR} AS {name}_hours"
        for name in STAGES
    ]
    return sum_by_seller_state(orders, sellers).selectExpr(
        "seller_state", "orders", "usable_orders", *mean_exprs
    )


def delivery_outliers(
    landing: DataFrame, sellers: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return orders whose delivery time exceeds Q3 + ``iqr_multiplier`` * IQR for their seller state."""
    state_orders = materialize(
        with_seller_region(delivered_orders(landing, "seller_ids"), sellers)
    )
    q1, q3 = (quantile("delivery_time", Fraction(quartile, 4)) for quartile in (1, 3))
    thresholds = (
        build_histogram(state_orders, ["seller_state"], "delivery_time")
        .groupBy("seller_state")
        .agg((q3 + iqr_multiplier * (q3 - q1)).alias("limit_hours"))
    )
    orders_with_thresholds = lookup_join(
        state_orders, materialize(thresholds), "seller_state", "inner"
    )
    outliers = orders_with_thresholds.filter("delivery_time > limit_hours")
    return outliers.select("order_id", "seller_state", "delivery_time", "limit_hours")


def approx_delivery_percentiles(
    landing: DataFrame, sellers: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of delivery hours per seller state and overall (the null state row).

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    orders = with_seller_states(delivered_orders(landing, "seller_ids"), sellers)
    group_key = expr("explode(array_append(seller_states, NULL))")
    exploded = orders.withColumn("seller_state", group_key)
    estimates = percentile_approx(
        "delivery_time", [p / 100 for p in percentiles], accuracy
    )
    return exploded.groupBy("seller_state").agg(
        order_count(),
        *[estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)],
    )


def promise_by_lane(
    landing: DataFrame,
    sellers: DataFrame,
    buyers: DataFrame,
    service_level: Fraction = Fraction(19, 20),
) -> DataFrame:
    """Compare promised delivery days with the days needed to meet a service level, per lane.

    ``safe_days`` is the fewest calendar days within which the ``service_level`` fraction of orders
    arrived. Orders without an estimated delivery date are excluded.
    """
    lane_cols = ["seller_state", "customer_state"]
    orders = delivered_orders(
        landing,
        "seller_ids",
        "customer_id",
        taken=datediff(DELIVERED_AT, PURCHASED_AT),
        promised=datediff(ESTIMATED_DELIVERY, PURCHASED_AT),
    ).filter(isnotnull("promised"))
    measures = with_customer_state(orders, buyers).selectExpr(
        "seller_ids",
        "customer_state",
        "taken",
        "promised",
        "int(taken > promised) AS late",
        "1 AS weight",
    )
    histogram = sum_by_seller_state(measures, sellers, "customer_state", "taken")
    return (
        with_cumulative_counts(histogram, lane_cols, "taken")
        .groupBy(*lane_cols)
        .agg(
            F.sum("weight").alias("orders"),
            expr("sum(promised) / sum(weight) AS avg_promised_days"),
            expr("sum(late) / sum(weight) AS late_share"),
            quantile("taken", service_level).alias("safe_days"),
        )
    )


def distance_vs_delivery(
    landing: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    buyers: DataFrame,
    geo_points: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute the scorecard by distance band, from the buyer to the order's farthest seller."""
    orders = get_orders_with_reviews(landing, reviews, "seller_ids", "customer_id")
    routes = explode_routes(orders, sellers, buyers, geo_points).filter(isnotnull("km"))
    routes_by_order = routes.groupBy("order_id", "delivery_time", "review_score")
    max_distances = routes_by_order.agg(F.max("km").alias("km"))
    distance_band = (floor(col("km") / band_km) * band_km).cast("int")
    return max_distances.groupBy(distance_band.alias("from_km")).agg(
        order_count(),
        avg("km").alias("avg_km"),
        mean_delivery_days(),
        mean_review_score(),
    )


def delivery_map_grid(
    landing: DataFrame, reviews: DataFrame, buyers: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Compute the scorecard per one-degree buyer grid cell. Unknown locations share a null cell."""
    orders = get_orders_with_reviews(landing, reviews, "customer_id")
    customer_totals = sum_by_key(
        orders.select("customer_id", *scorecard_measures()), "customer_id"
    )
    grid_cells = with_buyer_position(customer_totals, buyers, geo_points).selectExpr(
        "int(floor(lat)) AS cell_lat",
        "int(floor(lng)) AS cell_lng",
        *customer_totals.columns[1:],
    )
    return to_scorecard(
        sum_by_key(grid_cells, "cell_lat", "cell_lng"), "cell_lat", "cell_lng"
    )


def open_order_backlog(headers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Count orders opened, orders closed and the end-of-day backlog per buyer state and day."""
    is_abandoned = col("order_status").isin(*ABANDONED_STATUSES)
    delivered_before_purchase = col(DELIVERED_AT) < col(PURCHASED_AT)
    orders = headers.filter(
        isnotnull(PURCHASED_AT)
        & ~(is_abandoned | delivered_before_purchase).eqNullSafe(True)
    )
    events = with_customer_state(orders, buyers).selectExpr(
        "customer_state",
        f"stack(2, date({PURCHASED_AT}), true, date({DELIVERED_AT}), false) AS (event_date, opens)",
    )
    daily_counts = (
        events.filter(isnotnull("event_date"))
        .groupBy("customer_state", "event_date")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    cumulative_window = Window.partitionBy("customer_state").orderBy("event_date")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )
