"""Collector job that reads new records from the order log and publishes them to a topic."""

from pyspark.sql import DataFrame

from waybill.functions.times import Instant, to_utc_or_now
from waybill.operators.increments import filter_time_range
from waybill.operators.rejects import split_invalid
from waybill.sources.topic import BrokerTopic, OrderedTopic, Topic
from waybill.storage.cursor import Cursor, Increment
from waybill.storage.tables import BatchTable


def fetch_orders(
    log_df: DataFrame, since: Instant, now: Instant | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records logged in ``(since, now]`` into valid rows and invalid rows with their errors."""
    return split_invalid(filter_time_range(log_df, since, to_utc_or_now(now)))


def publish_new_orders(
    log_df: DataFrame,
    topic: Topic | OrderedTopic | BrokerTopic,
    rejects: BatchTable,
    cursor: Cursor,
    now: Instant | None = None,
) -> Increment | None:
    """Publish valid records after the cursor, quarantine invalid ones, and advance the cursor.

    Returns the processed increment, or None if there were no new records.
    """
    now = to_utc_or_now(now)
    increment = cursor.claim(log_df, "log_time", now)
    if increment:
        valid_df, invalid_df = fetch_orders(log_df, increment.since, increment.until)
        rejects.append(invalid_df, increment.run_no)
        topic.publish_messages(valid_df, increment.run_no, now)
        cursor.commit(increment)
    return increment
