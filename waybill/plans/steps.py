"""Queries that run individual order pipeline steps so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from waybill.functions.times import Instant
from waybill.operators import (
    curation,
    enrichment,
    extract,
    increments,
    keys,
    messages,
    orders,
    rejects,
)
from waybill.operators.row_work import spread
from waybill.plans.common import AS_OF, COLLECTOR_CURSOR, Workspace
from waybill.schemas import (
    AMOUNT_COLUMNS,
    BUYER_SCHEMA,
    DELIVERED_AT,
    EXTRACT_SCHEMA,
    PURCHASED_AT,
    RECORD,
    RECORD_KEY,
)
from waybill.scratch import materialize, create_scratch_dir
from waybill.sources import csv_files
from waybill.sources.marketplace import Marketplace
from waybill.sources.topic import Topic
from waybill.storage.sinks import with_load_date
from waybill.streaming.runner import AVAILABLE_NOW, for_each_batch

_LINE_KEY = ("file_name", "line_no")


def _read_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.parse_order_fields(Marketplace(spark, data_dir).order_lines)


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 18 fields of each order line as unvalidated strings."""
    return _read_order_fields(spark, data_dir).drop("line_text")


def blank_times_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's timestamps as strings, null for events that have not occurred."""
    fields_df = _read_order_fields(spark, data_dir).select(
        *_LINE_KEY, *extract.TIME_COLUMNS
    )
    return extract.blank_times_to_null(fields_df)


def split_seller_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line's seller ids into an array."""
    return extract.split_seller_lists(
        _read_order_fields(spark, data_dir).select(*_LINE_KEY, "seller_ids")
    )


def split_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line's product ids into an array, or null if the field is not a list."""
    return extract.split_product_lists(
        _read_order_fields(spark, data_dir).select(*_LINE_KEY, "product_id")
    )


def type_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines cast to the extract schema, with source file and line number."""
    valid_df, _ = rejects.split_rejects(
        extract.cast_order_fields(_read_order_fields(spark, data_dir))
    )
    return valid_df.select(*_LINE_KEY, *EXTRACT_SCHEMA.names)


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line's purchase and delivery timestamps using the curation rules."""
    fields_df = _read_order_fields(spark, data_dir).select(
        *_LINE_KEY, PURCHASED_AT, DELIVERED_AT
    )
    return curation.parse_order_times(fields_df)


def collect_order_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products and sellers of each source order."""
    return orders.collect_order_members(Marketplace(spark, data_dir).items)


def stamp_arrival(spark: SparkSession, data_dir: str, at: Instant = AS_OF) -> DataFrame:
    """Add the log_time that source orders would be assigned when appended to the log."""
    return extract.with_arrival_timestamp(
        Marketplace(spark, data_dir).headers, "log_time", at, "second"
    )


def orders_between(
    spark: SparkSession,
    data_dir: str,
    since: Instant = COLLECTOR_CURSOR,
    until: Instant = AS_OF,
) -> DataFrame:
    """Return log rows in the collector's next time range, including invalid ones."""
    return increments.filter_time_range(Marketplace(spark, data_dir).log, since, until)


def encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each log row as a message payload."""
    encoded_df = messages.encode_orders(spread(Marketplace(spark, data_dir).log))
    return encoded_df.select("log_time", *RECORD_KEY, "data")


def read_messages(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Forward pending messages to a topic and return the envelopes a subscriber receives."""
    workspace = Workspace(spark)
    topic = Topic(spark, workspace.path("topic"))
    topic.forward(Marketplace(spark, data_dir).messages)
    envelopes_df = topic.read_messages(max_files).select("ack_id", "message.*")
    sink = workspace.batches("received", envelopes_df.schema)
    for_each_batch(
        envelopes_df, sink.append, workspace.path("checkpoint"), AVAILABLE_NOW
    ).awaitTermination()
    return sink.read()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pending messages into string fields, keeping only JSON object payloads."""
    decoded_df = messages.decode_messages(Marketplace(spark, data_dir).messages)
    return rejects.split_rejects(decoded_df)[0].select("ack_id", *RECORD.names)


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty values in the decoded messages with null."""
    return messages.empty_to_null(decode_messages(spark, data_dir))


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid messages into rows with the landing table's types, including redeliveries."""
    flattened_df = messages.flatten_messages(Marketplace(spark, data_dir).messages)
    valid_df, _ = rejects.split_rejects(flattened_df)
    return valid_df.select("ack_id", *RECORD.names, "publish_time", "ordering_key")


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending messages by outcome: usable, or the rejection reason."""
    flattened_df = messages.flatten_messages(Marketplace(spark, data_dir).messages)
    counts_df = materialize(
        flattened_df.groupBy("reason").agg(count("*").alias("messages"))
    )
    valid_df, rejected_df = rejects.split_rejects(counts_df)
    return valid_df.selectExpr("'usable' AS outcome", "messages").union(rejected_df)


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each pending record key not yet in the landing table."""
    messages_df = flatten_messages(spark, data_dir).select(
        *RECORD_KEY, "ack_id", "publish_time"
    )
    deduped_df = materialize(
        keys.first_per_key(messages_df, RECORD_KEY, keys.publish_sort_order())
    )
    return keys.filter_new_rows(deduped_df, Marketplace(spark, data_dir).landing)


def sellers_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each log row's seller ids to JSON, as stored in the landing table."""
    log_df = Marketplace(spark, data_dir).log
    return messages.sellers_to_json(
        log_df.select("log_time", *RECORD_KEY, "seller_ids")
    )


def rows_after(
    spark: SparkSession, data_dir: str, since: Instant = "2024-03-07"
) -> DataFrame:
    """Return the landing rows that an incremental load from the given cursor would read."""
    return increments.rows_after(
        Marketplace(spark, data_dir).landing, "load_timestamp", since
    )


def has_new_rows(
    spark: SparkSession, data_dir: str, since: Instant = COLLECTOR_CURSOR
) -> DataFrame:
    """Check whether the landing table has any rows after the given cursor."""
    return increments.has_new_rows(
        Marketplace(spark, data_dir).landing, "load_timestamp", since
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table's high-water mark, the cursor position once all rows are loaded."""
    return increments.high_water_mark(
        Marketplace(spark, data_dir).landing, "load_timestamp"
    )


def drop_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the landing columns that are not stored in the warehouse."""
    return curation.drop_unused(Marketplace(spark, data_dir).landing)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop landing rows missing values required by the warehouse, leaving the rest unchanged."""
    return curation.drop_incomplete(drop_unused(spark, data_dir))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each landing row's monetary amounts to cents."""
    return curation.round_money(
        Marketplace(spark, data_dir).landing.select("id", *AMOUNT_COLUMNS)
    )


def decimals_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every decimal column in the landing table's schema to double."""
    return curation.decimals_to_double(Marketplace(spark, data_dir).landing)


def with_delivery_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole hours from purchase to delivery per landing row, or null if undelivered."""
    times_df = Marketplace(spark, data_dir).landing.select(
        "id", "order_id", PURCHASED_AT, DELIVERED_AT
    )
    return curation.with_delivery_hours(times_df)


def append_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append curated rows by load date to the warehouse table only, and read them back."""
    curated_df = with_load_date(
        curation.curate_orders(Marketplace(spark, data_dir).landing)
    )
    warehouse_sink = Workspace(spark).curated_store().warehouse
    warehouse_sink.append(curated_df)
    return warehouse_sink.read()


def append_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append curated rows by load date to the Parquet directory only, and read them back."""
    curated_df = with_load_date(
        curation.curate_orders(Marketplace(spark, data_dir).landing)
    )
    parquet_sink = Workspace(spark).curated_store().folder
    parquet_sink.append(curated_df)
    return parquet_sink.read(like=curated_df)


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the buyers dimension to CSV and read it back."""
    output_dir = create_scratch_dir(spark, "static")
    csv_files.write_dimension(Marketplace(spark, data_dir).buyers, output_dir)
    return csv_files.read_dimension(spark, output_dir, BUYER_SCHEMA)


def with_seller_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order with the seller states it is attributed to."""
    source = Marketplace(spark, data_dir)
    delivered_df = orders.delivered_orders(source.landing, "seller_ids")
    return enrichment.with_seller_region(delivered_df, source.sellers)


def with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order with its delivery hours and mean review score."""
    source = Marketplace(spark, data_dir)
    return orders.with_reviews(orders.delivered_orders(source.landing), source.reviews)
