"""Completeness, latency and throughput of ingestion into the landing table."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_trunc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    to_date,
    zeroifnull,
)

from waybill.functions.times import period_start, seconds_between
from waybill.operators.quantiles import compute_bucketed_quantiles
from waybill.schemas import RECORD_KEY

# Load schedule and the volumes the pipeline is sized for.
RUN_INTERVAL = timedelta(minutes=5)
ROWS_PER_RUN = 40_000
ROWS_PER_MINUTE = 8_000

# HyperLogLog sketches use 2**14 registers (8 kB), giving a standard error below 1%.
SKETCH_BITS = 14


def reconcile_log_landing(log: DataFrame, landing: DataFrame) -> DataFrame:
    """Compare log and landing row counts per log hour, counting matched and unmatched records."""
    key_cols = ["log_time", *RECORD_KEY]
    combined = log.select(*key_cols, lit(True).alias("is_log")).unionByName(
        landing.select(*key_cols, lit(False).alias("is_log"))
    )
    record_counts = (
        combined.filter(isnotnull("log_time"))
        .groupBy(*key_cols)
        .agg(
            count_if("is_log").alias("logged"), count_if(~col("is_log")).alias("landed")
        )
    )
    return record_counts.groupBy(date_trunc("hour", "log_time").alias("log_hour")).agg(
        F.sum("logged").alias("log_rows"),
        F.sum("landed").alias("landing_rows"),
        expr("count_if(logged > 0 AND landed > 0) AS in_both"),
        expr("count_if(landed = 0) AS only_in_log"),
        expr("count_if(logged = 0) AS only_in_landing"),
    )


def ingest_latency(landing: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum lag per load date and stage."""
    timestamps = landing.selectExpr(
        "date(load_timestamp) AS load_date",
        "unix_micros(log_time) AS logged",
        "unix_micros(publish_time) AS published",
        "unix_micros(load_timestamp) AS loaded",
    )
    lags = timestamps.selectExpr(
        "load_date",
        """stack(3,
            'publish', published - logged,
            'load', loaded - published,
            'total', loaded - logged) AS (stage, lag)""",
    ).filter(isnotnull("lag"))
    group_cols = ["load_date", "stage"]
    summary = lags.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_if(col("lag") < 0).alias("negative_rows"),
        F.max("lag").alias("max_micros"),
    )
    quantiles = {"p50_micros": Fraction(1, 2), "p99_micros": Fraction(99, 100)}
    report = summary.join(
        compute_bucketed_quantiles(lags, group_cols, "lag", quantiles), group_cols
    )
    return report.select(
        *group_cols, "row_count", "negative_rows", *quantiles, "max_micros"
    )


def load_throughput(
    landing: DataFrame,
    rows_per_run: int = ROWS_PER_RUN,
    rows_per_minute: int = ROWS_PER_MINUTE,
) -> DataFrame:
    """Report each scheduled run's row count, over-capacity flag and number of preceding idle runs.

    The unpartitioned window has one row per interval, so its size depends only on the time span.
    """
    minute_counts = landing.groupBy(
        date_trunc("minute", "load_timestamp").alias("minute")
    ).count()
    runs = minute_counts.groupBy(
        period_start("minute", RUN_INTERVAL).alias("interval_start")
    ).agg(F.sum("count").alias("row_count"), F.max("count").alias("peak_minute_rows"))
    run_window = Window.orderBy("interval_start")
    gap_seconds = seconds_between(
        lag("interval_start").over(run_window), "interval_start"
    )
    is_over_capacity = (col("row_count") > rows_per_run) | (
        col("peak_minute_rows") > rows_per_minute
    )
    return runs.withColumns(
        {
            "over_capacity": is_over_capacity,
            "idle_before": zeroifnull(
                floor(gap_seconds / RUN_INTERVAL.total_seconds()) - 1
            ),
            "rows_so_far": F.sum("row_count").over(run_window),
        }
    )


def build_daily_sketches(landing: DataFrame) -> DataFrame:
    """Compute the row count and fixed-size HLL sketches of orders and customers per load date."""
    return landing.groupBy(to_date("load_timestamp").alias("load_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct orders and customers from ``build_daily_sketches``."""
    sketch_cols = ("orders", "customers")
    cumulative_window = Window.orderBy("load_date")
    return sketches.select(
        "load_date",
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ],
    )
