"""Sales reports on categories, revenue, payments and repeat purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from waybill.functions.measures import days_bucket, scorecard_measures, share_of_group
from waybill.functions.times import month_start
from waybill.operators.cooccurrence import find_repeated_pairs
from waybill.operators.curation import drop_incomplete, get_curated_columns, round_money
from waybill.operators.enrichment import translate_categories, with_customer_state
from waybill.operators.joins import lookup_join
from waybill.operators.keys import first_per_key, latest_per_key
from waybill.operators.orders import (
    VERSION_COLUMNS,
    delivered_orders,
    get_orders_with_reviews,
)
from waybill.schemas import DELIVERED_AT, MONEY_TOTAL, PURCHASED_AT
from waybill.scratch import materialize


def category_scorecard(
    landing: DataFrame, reviews: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Compute the scorecard per English category, counting each order once per category."""
    orders = get_orders_with_reviews(landing, reviews, "product_id")
    categorized = translate_categories(orders, products, translations)
    deduped = categorized.select(
        "order_id", "category", "delivery_time", "review_score"
    ).distinct()
    return deduped.groupBy("category").agg(*scorecard_measures())


def monthly_revenue(landing: DataFrame) -> DataFrame:
    """Aggregate revenue, freight and payments by month, counting each item and payment once.

    The landing table has a row for every item and payment combination, so each row is unpivoted
    into an item row and a payment row before deduplicating to the latest version of each.
    """
    complete = round_money(drop_incomplete(landing, get_curated_columns(landing)))
    unpivoted = complete.select(
        "order_id",
        *VERSION_COLUMNS,
        month_start(PURCHASED_AT).alias("purchase_month"),
        expr("""stack(2,
                true, order_item_id, price, freight_value, NULL,
                false, payment_sequential, NULL, NULL, payment_value
            ) AS (is_item, number, revenue, freight, paid)"""),
    )
    totals = [
        zeroifnull(F.sum(name)).cast(MONEY_TOTAL).alias(name)
        for name in ("revenue", "freight", "paid")
    ]
    return (
        latest_per_key(unpivoted, ["order_id", "is_item", "number"], VERSION_COLUMNS)
        .groupBy("purchase_month")
        .agg(
            count_if("is_item").alias("item_count"),
            count_if(~col("is_item")).alias("payment_count"),
            *totals,
        )
    )


def payment_mix(
    payments: DataFrame, headers: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Aggregate payment counts, amounts and installments by buyer state and payment type."""
    orders = with_customer_state(headers.select("order_id", "customer_id"), buyers)
    order_payments = lookup_join(payments.distinct(), orders, "order_id", "inner")
    payment_type = nullif("payment_type", lit("")).alias("payment_type")
    mix = order_payments.groupBy("customer_state", payment_type).agg(
        count("*").alias("payments"),
        count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(MONEY_TOTAL).alias("paid"),
        avg("payment_installments").alias("avg_installments"),
    )
    return mix.withColumn("state_share", share_of_group("payments", "customer_state"))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose total payments do not match their item prices plus freight."""
    amounts_due = items.distinct().selectExpr(
        "order_id", "zeroifnull(price) + zeroifnull(freight_value) AS due"
    )
    amounts_paid = payments.distinct().selectExpr(
        "order_id", "zeroifnull(payment_value) AS paid"
    )
    order_totals = (
        amounts_due.unionByName(amounts_paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(*[F.sum(name).cast(MONEY_TOTAL).alias(name) for name in ("due", "paid")])
    )
    difference = (zeroifnull("paid") - zeroifnull("due")).cast(MONEY_TOTAL)
    finding = (
        when(isnull("due"), "no_items")
        .when(isnull("paid"), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    findings = order_totals.withColumns({"difference": difference, "finding": finding})
    return findings.filter(isnotnull("finding"))


def repeat_purchase_by_first_delivery(
    landing: DataFrame,
    repeat_window: timedelta = timedelta(days=180),
    bucket_days: int = 7,
) -> DataFrame:
    """Compute the repeat purchase rate after a first delivery, bucketed by its delivery time."""
    orders = materialize(
        delivered_orders(landing, "customer_id", PURCHASED_AT, DELIVERED_AT)
    )
    first_orders = first_per_key(
        orders, ["customer_id"], [PURCHASED_AT, "order_id"]
    ).select(
        "customer_id",
        days_bucket(bucket_days),
        col("order_id").alias("first_order"),
        col(DELIVERED_AT).alias("first_delivered"),
    )
    purchased_at = col(PURCHASED_AT)
    first_delivered_at = col("first_delivered")
    is_repeat_purchase = (
        (col("order_id") != col("first_order"))
        & (purchased_at > first_delivered_at)
        & (purchased_at <= first_delivered_at + lit(repeat_window))
    )
    customers = (
        lookup_join(orders, first_orders, "customer_id", "inner")
        .groupBy("customer_id", "from_days")
        .agg(F.max(is_repeat_purchase).alias("has_returned"))
    )
    buckets = customers.groupBy("from_days").agg(
        count("*").alias("customers"), count_if("has_returned").alias("returned")
    )
    return buckets.withColumn("return_rate", col("returned") / col("customers"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    order_products = items.filter(isnotnull("product_id")).select(
        "order_id", "product_id"
    )
    baskets = materialize(order_products.distinct().toDF("group", "member"))
    pairs = find_repeated_pairs(baskets).toDF("product_a", "product_b", "together")
    order_counts = baskets.groupBy("member").count()
    for product_col, count_col in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        pairs = lookup_join(
            pairs, order_counts.toDF(product_col, count_col), product_col
        )
    basket_count = baskets.agg(count_distinct("group")).scalar()
    expected_count = col("orders_a").cast("double") * col("orders_b") / basket_count
    return pairs.withColumn("lift", col("together") / expected_count)
