"""Delivery time and customer satisfaction by seller state.

An order is counted once for each distinct state among its sellers.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    month,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from waybill.functions.measures import (
    round_for_comparison,
    mean_delivery_days,
    mean_review_score,
    order_count,
    scored_order_count,
    share_of_group,
)
from waybill.functions.times import HOURS_PER_DAY, month_start
from waybill.operators.enrichment import (
    with_customer_state,
    with_seller_region,
    with_seller_states,
)
from waybill.operators.geography import with_region
from waybill.operators.orders import delivered_orders, get_orders_with_reviews
from waybill.operators.quantiles import quantile, with_cumulative_counts
from waybill.operators.sums import (
    to_scorecard,
    avg_days_from_sums,
    avg_score_from_sums,
    scorecard_measures,
    delivery_measures,
    sum_by_seller_state,
    sum_by_key,
    sum_by_seller_group,
)
from waybill.schemas import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT

# Minimum mean review score for a state to count as satisfied.
GOOD_SCORE = 4.2


def _aggregate_by_state(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, **dimensions: Column
) -> DataFrame:
    """Sum scorecard measures by seller state and extra dimensions from the order's landing row."""
    orders = get_orders_with_reviews(landing, reviews, "seller_ids", **dimensions)
    return sum_by_seller_state(
        orders.select("seller_ids", *dimensions, *scorecard_measures()),
        sellers,
        *dimensions,
    )


def state_scorecard(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the order count, mean delivery days and mean review score per seller state."""
    return to_scorecard(_aggregate_by_state(landing, sellers, reviews), "seller_state")


def scorecard_with_arrivals(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, is_new: Column
) -> DataFrame:
    """Compute the scorecard, with ``new_orders`` counting orders whose latest row matches ``is_new``."""
    orders = get_orders_with_reviews(landing, reviews, "seller_ids", is_new=is_new)
    measures = orders.select(
        "seller_ids", *scorecard_measures(), expr("if(is_new, 1, 0) AS new")
    )
    return to_scorecard(
        sum_by_seller_state(measures, sellers), "seller_state", new_orders=col("new")
    )


def delivery_time_by_state(landing: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute the order count and mean delivery days per seller state."""
    measures = delivered_orders(landing, "seller_ids").select(
        "seller_ids", *delivery_measures()
    )
    return sum_by_seller_state(measures, sellers).select(
        "seller_state", "orders", avg_days_from_sums()
    )


def order_kpis(landing: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute overall KPIs for all delivered orders, including those with unknown sellers."""
    orders = get_orders_with_reviews(landing, reviews)
    return orders.agg(
        order_count(), scored_order_count(), mean_review_score(), mean_delivery_days()
    )


def order_state_facts(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the dashboard fact table, with one row per delivered order and seller state."""
    orders = get_orders_with_reviews(
        landing,
        reviews,
        "seller_ids",
        "customer_id",
        purchase_date=to_date(PURCHASED_AT),
    )
    fact_cols = ("customer_id", "purchase_date", "delivery_time", "review_score")
    state_orders = with_seller_region(orders, sellers)
    return state_orders.select("order_id", "seller_state", "seller_count", *fact_cols)


def review_by_state(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the mean review score and order counts by star rating (1-5) per state."""
    star_exprs = {
        f"stars_{n}": f"if(floor(review_score + 0.5) = {n}, 1, 0)" for n in range(1, 6)
    }
    measures = get_orders_with_reviews(landing, reviews, "seller_ids").select(
        "seller_ids",
        *scorecard_measures(),
        *[expr(sql).alias(name) for name, sql in star_exprs.items()],
    )
    unscored_count = expr("orders - scored_orders AS unscored_orders")
    state_totals = sum_by_seller_state(measures, sellers)
    return state_totals.select(
        "seller_state",
        "scored_orders",
        unscored_count,
        avg_score_from_sums(),
        *star_exprs,
    )


def delivery_by_state(landing: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute the mean, range, exact median and exact 90th percentile of delivery days per state."""
    measures = (
        delivered_orders(landing, "seller_ids")
        .drop("order_id")
        .withColumn("weight", lit(1))
    )
    histogram = sum_by_seller_state(measures, sellers, "delivery_time")
    stats_in_hours = {
        "avg_delivery_days": expr("sum(delivery_time * weight) / sum(weight)"),
        "min_days": F.min("delivery_time"),
        "median_days": quantile("delivery_time", Fraction(1, 2)),
        "p90_days": quantile("delivery_time", Fraction(9, 10)),
        "max_days": F.max("delivery_time"),
    }
    stats_in_days = [
        (value / HOURS_PER_DAY).alias(name) for name, value in stats_in_hours.items()
    ]
    by_state = with_cumulative_counts(
        histogram, ["seller_state"], "delivery_time"
    ).groupBy("seller_state")
    return by_state.agg(F.sum("weight").alias("orders"), *stats_in_days)


def region_rollup(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Roll up the scorecard by state, by macro-region and overall.

    Means weight an order once per state, while ``orders`` counts it once at every grain. All orders
    from a seller group share the same rollup keys, so no distinct count is needed.
    """
    measures = get_orders_with_reviews(landing, reviews, "seller_ids").select(
        "seller_ids", *scorecard_measures()
    )
    totals_with_region = with_region(
        sum_by_seller_group(measures, sellers), geo_points, "seller_state"
    )
    group_cols = ("grain", "macro_region", "seller_state")
    stacked = totals_with_region.fillna({"macro_region": "unknown"}).selectExpr(
        "* EXCEPT (macro_region, seller_state)",
        "1 AS states",
        """stack(3,
            'state', macro_region, seller_state,
            'region', macro_region, NULL,
            'all', NULL, NULL) AS (grain, macro_region, seller_state)""",
    )
    seller_group_totals = sum_by_key(stacked, "team", *group_cols).withColumn(
        "once", expr("orders DIV states")
    )
    default_total_row = landing.sparkSession.sql("SELECT 'all' AS grain, 0 AS once")
    rollup_rows = seller_group_totals.drop("team").unionByName(
        default_total_row, allowMissingColumns=True
    )
    return sum_by_key(rollup_rows, *group_cols).select(
        *group_cols,
        col("once").alias("orders"),
        avg_days_from_sums(),
        avg_score_from_sums(),
    )


def satisfied_state_share(
    scorecard: DataFrame, threshold: float = GOOD_SCORE
) -> DataFrame:
    """Compute the count and share of scored states whose mean review score meets the threshold."""
    return scorecard.agg(
        count("*").alias("states"),
        count("avg_review_score").alias("scored_states"),
        count_if(round_for_comparison("avg_review_score") >= threshold).alias(
            "satisfied_states"
        ),
    ).withColumn("satisfied_share", try_divide("satisfied_states", "scored_states"))


def classify_states(
    scorecard: DataFrame,
    fast_days: float = 12,
    slow_days: float = 15,
    min_score: float = GOOD_SCORE,
) -> DataFrame:
    """Flag states that are slow or low-rated, fast and high-rated, or slow but high-rated."""
    days = round_for_comparison("avg_delivery_days")
    score = round_for_comparison("avg_review_score")
    is_fast = days <= fast_days
    is_slow = days > slow_days
    is_high_rated = (score >= min_score).eqNullSafe(True)
    is_low_rated = (score < min_score).eqNullSafe(True)
    return scorecard.withColumns(
        {
            "needs_improvement": is_slow | is_low_rated,
            "is_model": is_fast & is_high_rated,
            "slow_but_liked": is_slow & is_high_rated,
        }
    )


def _rank_top_k(states: DataFrame, sort_key: Column, k: int) -> DataFrame:
    sort_cols = [sort_key, "seller_state"]
    rank = row_number().over(Window.orderBy(*sort_cols))
    return states.orderBy(*sort_cols).limit(k).select(rank.alias("place"), "*")


def fastest_states(scorecard: DataFrame, k: int = 3, min_orders: int = 1) -> DataFrame:
    """Return the ``k`` states with the shortest mean delivery time."""
    states = scorecard.select("seller_state", "orders", "avg_delivery_days")
    return _rank_top_k(
        states.filter(col("orders") >= min_orders),
        round_for_comparison("avg_delivery_days"),
        k,
    )


def best_rated_states(ratings: DataFrame, k: int = 3, min_orders: int = 1) -> DataFrame:
    """Return the ``k`` states with the highest mean score in the output of ``review_by_state``."""
    states = ratings.select("seller_state", "scored_orders", "avg_review_score")
    eligible_states = states.filter(col("scored_orders") >= min_orders)
    return _rank_top_k(
        eligible_states, round_for_comparison("avg_review_score").desc(), k
    )


def extreme_states(scorecard: DataFrame) -> DataFrame:
    """Return the lowest-rated, the slowest and the fastest state."""
    candidates = scorecard.selectExpr(
        "seller_state",
        """stack(3,
            'lowest_rated', avg_review_score, 1,
            'slowest', avg_delivery_days, -1,
            'fastest', avg_delivery_days, 1) AS (extreme, mean_value, direction)""",
    ).filter(isnotnull("mean_value"))
    sort_key = round_for_comparison("mean_value") * col("direction")
    top_state = F.min(struct(sort_key, "seller_state", "mean_value")).alias("winner")
    extremes = candidates.groupBy("extreme").agg(top_state)
    return extremes.select("extreme", "winner.seller_state", "winner.mean_value")


def lane_scorecard(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Compute the scorecard per shipping lane (seller state to buyer state)."""
    orders = get_orders_with_reviews(landing, reviews, "seller_ids", "customer_id")
    measures = with_customer_state(orders, buyers).select(
        "seller_ids", "customer_state", *scorecard_measures()
    )
    lane_totals = sum_by_seller_state(measures, sellers, "customer_state")
    share = share_of_group("orders", "seller_state")
    return to_scorecard(
        lane_totals, "seller_state", "customer_state", origin_share=share
    )


def late_delivery_impact(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarise orders delivered before, on and after the estimated date, per seller state."""
    days_late = datediff(DELIVERED_AT, ESTIMATED_DELIVERY)
    timing = (
        when(days_late < 0, "early")
        .when(days_late == 0, "on_day")
        .when(days_late > 0, "late")
        .otherwise("unknown")
    )
    share = share_of_group("orders", "seller_state").alias("state_share")
    timing_totals = _aggregate_by_state(landing, sellers, reviews, timing=timing)
    return timing_totals.select(
        "seller_state", "timing", "orders", share, avg_score_from_sums()
    )


def monthly_state_trend(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the monthly scorecard with previous-month and trailing three-month mean delivery days."""
    month_index = year("purchase_month") * 12 + month("purchase_month")

    def rolling_mean_days(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("seller_state")
            .orderBy(month_index)
            .rangeBetween(start_offset, end_offset)
        )
        return (
            F.sum("hours").over(window) / F.sum("orders").over(window) / HOURS_PER_DAY
        )

    return to_scorecard(
        _aggregate_by_state(
            landing, sellers, reviews, purchase_month=month_start(PURCHASED_AT)
        ),
        "seller_state",
        "purchase_month",
        previous_days=rolling_mean_days(-1, -1),
        trailing_days=rolling_mean_days(-2, 0),
    )


def dashboard_cube(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Build a scorecard cube over seller state, buyer state and purchase month.

    ``omitted`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. An order with
    sellers in several states must count once when seller state is rolled up, so it contributes
    once per state and once to the all-states total. The other dimensions are then rolled up from
    the small pre-aggregated result.
    """
    orders = get_orders_with_reviews(
        landing,
        reviews,
        "seller_ids",
        "customer_id",
        purchase_month=month_start(PURCHASED_AT),
    )
    group_cols = ("seller_ids", "customer_state", "purchase_month")
    partial_sums = sum_by_key(
        with_customer_state(orders, buyers).select(*group_cols, *scorecard_measures()),
        *group_cols,
    )
    state_keys_sql = (
        "concat(array(NULL), if(size(seller_states) = 0, array(NULL), seller_states))"
    )
    exploded = (
        with_seller_states(partial_sums.withColumn("team", col("seller_ids")), sellers)
        .selectExpr("*", f"posexplode({state_keys_sql}) AS (entry, seller_state)")
        .selectExpr(
            "* EXCEPT (team, seller_states, entry)", "if(entry = 0, 4, 0) AS omitted"
        )
    )
    cube_cols = ("omitted", "seller_state", "customer_state", "purchase_month")
    cube_rows = (
        sum_by_key(exploded, *cube_cols)
        .withColumn("also_omitted", explode(lit([0, 1, 2, 3])))
        .withColumns(
            {
                "omitted": expr("omitted + also_omitted"),
                "customer_state": expr(
                    "if(also_omitted & 2 = 0, customer_state, NULL)"
                ),
                "purchase_month": expr(
                    "if(also_omitted & 1 = 0, purchase_month, NULL)"
                ),
            }
        )
    )
    return to_scorecard(sum_by_key(cube_rows, *cube_cols), *cube_cols)
