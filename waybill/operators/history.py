"""Build each order's status history with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, row_number, to_date

from waybill.operators.curation import drop_incomplete

STATUS_EVENT_COLUMNS = ("order_id", "log_time", "order_status")


def extract_status_events(records_df: DataFrame) -> DataFrame:
    """Return one status per order and log time, taking the maximum when rows conflict."""
    complete_df = drop_incomplete(records_df, STATUS_EVENT_COLUMNS)
    return complete_df.groupBy("order_id", "log_time").agg(
        F.max("order_status").alias("order_status")
    )


def _filter_status_changes(events_df: DataFrame, *partition_keys) -> DataFrame:
    previous_status = lag("order_status").over(
        Window.partitionBy(*partition_keys).orderBy("log_time")
    )
    lagged_df = events_df.withColumn("_previous", previous_status)
    return lagged_df.filter("order_status IS DISTINCT FROM _previous").drop("_previous")


def build_status_periods(events_df: DataFrame) -> DataFrame:
    """Collapse consecutive events with the same status into periods numbered by ``version_no``.

    The current period has a null ``valid_to``. Consecutive duplicates are dropped within each day
    first, so a heavily logged order sends only its status changes to the per-order window.
    """
    changes_df = _filter_status_changes(
        _filter_status_changes(events_df, "order_id", to_date("log_time")), "order_id"
    )
    order_window = Window.partitionBy("order_id").orderBy("log_time")
    return changes_df.select(
        "order_id",
        row_number().over(order_window).alias("version_no"),
        "order_status",
        col("log_time").alias("valid_from"),
        lead("log_time").over(order_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))
