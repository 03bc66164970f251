"""Seller-level reports. Orders may be heavily skewed toward a single seller."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    md5,
    sort_array,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from waybill.functions.measures import round_for_comparison, scorecard_measures
from waybill.functions.times import HOURS_PER_DAY, to_microseconds, hours_between
from waybill.operators.components import connected_components
from waybill.operators.cooccurrence import count_distinct_partners
from waybill.operators.enrichment import parse_seller_ids, explode_sellers
from waybill.operators.frequent import find_frequent_items
from waybill.operators.joins import lookup_join
from waybill.operators.ordering import with_running_totals
from waybill.operators.orders import delivered_orders, get_orders_with_reviews
from waybill.schemas import DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from waybill.scratch import materialize


def seller_scorecard(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the scorecard per known seller. ``slow_rank`` is 1 for the slowest in each state."""
    seller_orders = explode_sellers(
        get_orders_with_reviews(landing, reviews, "seller_ids")
    )
    metrics = seller_orders.groupBy("seller_id").agg(*scorecard_measures())
    scorecards = sellers.select("seller_id", "seller_state").join(metrics, "seller_id")
    scorecards = materialize(
        scorecards.withColumn("days", round_for_comparison("avg_delivery_days"))
    )

    ties = scorecards.groupBy("seller_state", "days").count()
    ranks = with_running_totals(
        ties, ["seller_state"], [desc("days")], {"as_slow": "count"}
    )
    ranks = ranks.selectExpr("seller_state", "days", "as_slow - count + 1 AS slow_rank")
    return lookup_join(
        scorecards, ranks, ["seller_state", "days"], nulls_match=True
    ).drop("days")


def seller_recent_delivery(
    landing: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """For each order and seller, summarize the seller's deliveries in the lookback window.

    Running totals over a per-seller event timeline avoid a self-join. Each delivery is added when
    it occurs and subtracted ``lookback`` later, and each purchase takes the totals at its own
    timestamp. Purchases sort before other events with the same timestamp, so the window includes
    its start and excludes its end, the purchase time.
    """
    orders = delivered_orders(landing, "seller_ids", PURCHASED_AT, DELIVERED_AT)
    seller_orders = explode_sellers(orders).filter("seller_id != ''")
    events = seller_orders.selectExpr(
        "seller_id",
        f"""stack(3,
            unix_micros({PURCHASED_AT}), order_id, 0, 0L,
            unix_micros({DELIVERED_AT}), NULL, 1, delivery_time,
            unix_micros({DELIVERED_AT}) + {to_microseconds(lookback)}, NULL, -1, -delivery_time
        ) AS (instant, order_id, orders, hours)""",
        "hash(order_id) AS spread",
    )
    totals = with_running_totals(
        events,
        ["seller_id"],
        ["instant", isnull("order_id"), "spread"],
        {"recent_orders": "orders", "recent_hours": "hours"},
    )
    avg_days = try_divide("recent_hours", "recent_orders") / HOURS_PER_DAY
    purchases = totals.filter(isnotnull("order_id"))
    return purchases.select(
        "order_id", "seller_id", "recent_orders", avg_days.alias("recent_avg_days")
    )


def shipping_deadline_breaches(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarize, per seller, shipments handed to the carrier after their earliest deadline."""
    shipments = (
        items.filter("seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    shipped_orders = headers.select("order_id", SHIPPED_AT).filter(
        isnotnull(SHIPPED_AT)
    )
    is_breach = col(SHIPPED_AT) > col("deadline")
    return (
        lookup_join(shipments, shipped_orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(is_breach).alias("breaches"),
            (count_if(is_breach) / count("*")).alias("breach_rate"),
            F.max(when(is_breach, hours_between("deadline", SHIPPED_AT))).alias(
                "worst_hours"
            ),
        )
    )


def heavy_hitter_sellers(landing: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate which sellers have at least ``min_share`` of all seller mentions in landing rows."""
    mentions = explode_sellers(landing.select("seller_ids")).filter("seller_id != ''")
    return find_frequent_items(mentions, min_share).toDF(
        "seller_id", "mentions", "total_mentions"
    )


def seller_networks(landing: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's component in the shared-order graph, its size and the partner count."""
    known_sellers = sellers.select(col("seller_id").alias("member"))
    multi_seller_rows = landing.filter(col("seller_ids").contains(","))
    groups = multi_seller_rows.select(
        sort_array(parse_seller_ids()).alias("team")
    ).distinct()
    group_members = groups.select(md5(to_json("team")).alias("group"), "team").select(
        "group", explode("team").alias("member")
    )
    memberships = materialize(
        lookup_join(group_members, known_sellers, "member", "left_semi")
    )

    # Linking each seller to its group's minimum ID yields the same components as linking all pairs.
    min_members = memberships.groupBy("group").agg(F.min("member").alias("leader"))
    edges = lookup_join(memberships, min_members, "group").select("member", "leader")
    components = connected_components(edges).withColumnRenamed("node", "member")
    component_sizes = components.groupBy(col("component").alias("network_id")).count()

    assignments = (
        known_sellers.join(components, "member", "left")
        .join(count_distinct_partners(memberships), "member", "left")
        .withColumn("network_id", coalesce("component", "member"))
    )
    return lookup_join(assignments, component_sizes, "network_id").select(
        col("member").alias("seller_id"),
        "network_id",
        (zeroifnull("count") + 1).alias("network_size"),
        zeroifnull("partners").alias("partners"),
    )
