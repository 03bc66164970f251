"""Forecast daily orders per buyer state.

Most states have too few daily orders to fit their own trend, so the forecast is top-down: the total
is a linear trend times a weekday factor, allocated by each state's share of recent orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    to_date,
    try_divide,
    zeroifnull,
)

from waybill.operators.curation import drop_incomplete
from waybill.operators.enrichment import with_customer_state
from waybill.operators.keys import latest_per_key
from waybill.schemas import PURCHASED_AT
from waybill.scratch import materialize

# The full history is used, with daily weights decaying exponentially at these half-lives.
TREND_HALF_LIFE_DAYS = 90
SHARE_HALF_LIFE_DAYS = 180
# A slope this many standard errors from zero is halved. More significant slopes shrink less.
SLOPE_SHRINKAGE_FACTOR = 2


def count_daily_orders(landing: DataFrame, buyers: DataFrame) -> DataFrame:
    """Count orders of any status as actual_orders, by known buyer state and purchase_date."""
    versions = drop_incomplete(landing, ["order_id", PURCHASED_AT]).select(
        "order_id", "id", "customer_id", to_date(PURCHASED_AT).alias("purchase_date")
    )
    orders = with_customer_state(latest_per_key(versions, ["order_id"], ["id"]), buyers)
    grouped = orders.filter(isnotnull("customer_state")).groupBy(
        "customer_state", "purchase_date"
    )
    return grouped.agg(count("*").alias("actual_orders"))


def _fit_trend(series: DataFrame) -> DataFrame:
    """Fit a weighted regression of total on day as a ``line`` struct: mean day, level and slope.

    The slope shrinks smoothly toward zero with its uncertainty, so a short history is nearly flat.
    """
    terms = dict(
        x="day", y="total", xx="day * day", xy="day * total", yy="total * total"
    )
    means = [
        f"sum(weight * {term}) / sum(weight) AS {name}" for name, term in terms.items()
    ]
    degrees_of_freedom = (
        "greatest(pow(sum(weight), 2) / sum(weight * weight) - 2, 0) AS freedom"
    )
    fit_stats = series.filter("day < 0").selectExpr(*means, degrees_of_freedom)
    fit_stats = fit_stats.selectExpr(
        "*",
        "zeroifnull(try_divide(xy - x * y, xx - x * x)) AS slope",
        "slope * (xy - x * y) AS explained",
        f"{SLOPE_SHRINKAGE_FACTOR**2} * greatest(yy - y * y - explained, 0) AS doubt",
    )
    slope_multiplier = (
        "zeroifnull(try_divide(explained * freedom, explained * freedom + doubt))"
    )
    return fit_stats.selectExpr(
        f"struct(x AS day, y AS level, slope * {slope_multiplier} AS slope) AS line"
    )


def _forecast_daily_totals(history: DataFrame, days: int) -> DataFrame:
    """Forecast total orders per day, where day 0 is the first forecast day."""
    calendar = history.agg(F.min("day").alias("first")).select(
        expr(f"explode(sequence(first, {days - 1})) AS day")
    )
    totals = history.groupBy("day").agg(F.sum("actual_orders").alias("total"))
    series = calendar.join(totals, "day", "left").selectExpr(
        "day",
        "zeroifnull(total) AS total",
        f"if(day < 0, pow(2, day / {TREND_HALF_LIFE_DAYS}), 0) AS weight",
    )
    series = series.withColumn("line", _fit_trend(series).scalar()).withColumn(
        "trend", expr("greatest(line.level + line.slope * (day - line.day), 0)")
    )
    weekday_window = Window.partitionBy(pmod("day", 7))
    observed, expected = (
        F.sum(expr(f"weight * {name}")).over(weekday_window)
        for name in ("total", "trend")
    )
    weekday_factor = coalesce(try_divide(observed, expected), lit(1.0))
    return series.select("day", (col("trend") * weekday_factor).alias("total")).filter(
        "day >= 0"
    )


def forecast_state_orders(
    daily_counts: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Forecast from start_date, training only on earlier rows from count_daily_orders.

    Where daily_counts overlaps the forecast horizon, actual_orders can be used for backtesting.
    """
    daily_counts = materialize(daily_counts)
    day_offset = datediff("purchase_date", lit(start_date))
    history = daily_counts.withColumn("day", day_offset).filter("day < 0")
    weighted_orders = expr(
        f"sum(actual_orders * pow(2, day / {SHARE_HALF_LIFE_DAYS})) AS recent"
    )
    totals = _forecast_daily_totals(history, days).agg(
        collect_list(struct("day", "total"))
    )
    states = history.groupBy("customer_state").agg(weighted_orders)
    states = states.withColumns(
        {
            "share": col("recent") / history.agg(weighted_orders).scalar(),
            "totals": totals.scalar(),
        }
    )
    forecasts = states.select("customer_state", "share", inline("totals")).select(
        "customer_state",
        date_add(lit(start_date), "day").alias("purchase_date"),
        expr("round(share * total, 6) AS forecast_orders"),
    )
    actuals = daily_counts.filter(
        col("purchase_date").between(start_date, start_date + timedelta(days))
    )
    return forecasts.join(actuals, ["customer_state", "purchase_date"], "left").select(
        "customer_state",
        "purchase_date",
        zeroifnull("actual_orders").alias("actual_orders"),
        "forecast_orders",
    )
