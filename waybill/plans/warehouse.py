"""Batch jobs that load the landing table into the curated store and related tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from waybill.functions.times import Instant, to_utc
from waybill.jobs import load
from waybill.jobs.daily_scorecard import DailyScorecard
from waybill.jobs.order_state import CurrentOrders, StatusHistory
from waybill.jobs.upkeep import compact_by_month
from waybill.operators import curation, ordering
from waybill.operators.increments import compute_cursor_backlog, filter_time_range
from waybill.operators.keys import drop_redeliveries
from waybill.plans.common import COLLECTOR_CURSOR, Workspace
from waybill.schemas import RECORD_KEY
from waybill.sources.marketplace import Marketplace
from waybill.sources.replay import split_by_time
from waybill.storage.cursor import INITIAL_CURSOR
from waybill.storage.sinks import LOAD_DATE_COL, with_load_date
from waybill.storage.tables import BATCH_ID_COL


def _landing_as_of(landing: DataFrame, as_of: Instant | None) -> DataFrame:
    """Return the landing table as of the given time, or its current contents if None."""
    return filter_time_range(landing, None, as_of, "load_timestamp")


def curate_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the whole landing table and write it to the warehouse table and to Parquet."""
    curated = curation.curate_orders(Marketplace(spark, data_dir).landing)
    store = Workspace(spark, work_dir).curated_store()
    store.replace_all(curated)
    return store.warehouse_rows()


def load_increment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_times: Sequence[Instant | None] = ("2024-03-05", "2024-03-09", None, None),
) -> DataFrame:
    """Run the incremental load at each run time, tagging rows with their run number and cursor."""
    landing = Marketplace(spark, data_dir).landing
    workspace = Workspace(spark, work_dir)
    store = workspace.curated_store()
    cursor = workspace.cursor()
    for run_time in run_times:
        load.load_increment(_landing_as_of(landing, run_time), store, cursor)

    # Empty runs are not recorded in the cursor history but still count towards run numbers.
    utc_run_times = [to_utc(run_time) for run_time in run_times if run_time is not None]
    cursor_positions = [run.until for run in cursor.runs()]
    run_numbers = [
        1 + sum(run_time < until for run_time in utc_run_times)
        for until in cursor_positions
    ]
    batch_index = col(BATCH_ID_COL).cast("int") - 1
    audit_cols = {
        "run_no": lit(run_numbers).cast("array<int>")[batch_index],
        "cursor_after": lit(cursor_positions).cast("array<timestamp>")[batch_index],
    }
    return (
        store.warehouse.read().withColumns(audit_cols).drop(BATCH_ID_COL, LOAD_DATE_COL)
    )


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: Instant = "2024-03-04",
    until: Instant = "2024-03-08",
    time_col: str = "publish_time",
    last_load: Instant = "2024-03-06",
) -> DataFrame:
    """Backfill a time range into a store loaded up to ``last_load`` and return all stored rows."""
    landing = Marketplace(spark, data_dir).landing
    store = Workspace(spark, work_dir).curated_store()
    store.write_fanout(
        curation.curate_orders(_landing_as_of(landing, last_load)), batch=1
    )
    load.backfill_range(landing, store, since, until, time_col)
    return store.warehouse_rows()


def compact_curated_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the daily Parquet increments by purchase month, and summarise each month."""
    curated = curation.curate_orders(Marketplace(spark, data_dir).landing)
    workspace = Workspace(spark, work_dir)
    increments = workspace.curated_store().folder
    daily_rows = with_load_date(curated)
    increments.replace_days(daily_rows)
    compacted = compact_by_month(
        increments.read(like=daily_rows).drop(LOAD_DATE_COL),
        workspace.snapshot("months"),
    )
    return compacted.groupBy("purchase_month").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("orders"),
        F.sum("delivery_time").alias("delivery_hours"),
        F.max("load_timestamp").alias("last_loaded_at"),
    )


def new_rows_gate(
    spark: SparkSession,
    data_dir: str,
    cursors: Sequence[Instant] = (INITIAL_CURSOR, COLLECTOR_CURSOR, "2024-04-01"),
) -> DataFrame:
    """Check for new rows after each cursor, by both load time and log time."""
    landing = Marketplace(spark, data_dir).landing
    return compute_cursor_backlog(landing, ("load_timestamp", "log_time"), cursors)


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all landing rows in descending order of publish time."""
    output_cols = ("publish_time", "ack_id", "load_timestamp", "order_id")
    landing = Marketplace(spark, data_dir).landing.select("id", *output_cols)
    return ordering.rank_by_recency(landing).select("id", "row_no", *output_cols)


def dedupe_landing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the landing table with redelivered duplicates removed, preserving record updates."""
    records = drop_redeliveries(Marketplace(spark, data_dir).landing)
    records = Workspace(spark, work_dir).stored("records", records)
    return records.select(
        "id",
        "ack_id",
        "publish_time",
        "log_time",
        *RECORD_KEY,
        "copies",
        "last_loaded_at"
    )


def upsert_current_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Seed the current orders table from landing, then upsert the log in batches."""
    marketplace = Marketplace(spark, data_dir)
    current_orders = CurrentOrders(
        spark, Workspace(spark, work_dir).path("current_orders")
    )
    current_orders.fill(marketplace.landing)
    for batch in split_by_time(marketplace.log, "log_time"):
        current_orders.merge(batch)
    return current_orders.read()


def order_status_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the order status history incrementally, in load-time order."""
    landing = Marketplace(spark, data_dir).landing
    history = StatusHistory(spark, Workspace(spark, work_dir).path("status_history"))
    for increment in split_by_time(landing, "load_timestamp"):
        history.update(increment)
    return history.read()


def refresh_scorecard_daily(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a snapshot of the regional scorecard as of the end of each daily load."""
    marketplace = Marketplace(spark, data_dir)
    scorecard = DailyScorecard(
        spark, Workspace(spark, work_dir).path("daily_scorecard")
    )
    scorecard.refresh(marketplace.landing, marketplace.sellers, marketplace.reviews)
    return scorecard.read()
