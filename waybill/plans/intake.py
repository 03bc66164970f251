"""Ingest source tables and CSV extracts into the landing table via the log and message bus."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill import schemas
from waybill.functions.times import Instant
from waybill.jobs import land, recover
from waybill.jobs.collect import fetch_orders, publish_new_orders
from waybill.jobs.drain import TopicConsumer
from waybill.jobs.extract import OrderLog, append_order_log
from waybill.jobs.flow import OrderPipeline
from waybill.jobs.land import Landing, store_rejects, land_messages
from waybill.jobs.load import load_increment
from waybill.operators import keys, ordering, orders, rejects
from waybill.operators.extract import parse_order_fields, cast_order_fields
from waybill.operators.messages import flatten_messages, unwrap_envelopes
from waybill.plans.common import AS_OF, COLLECTOR_CURSOR, PULLED_AT, Workspace
from waybill.reports.regional import scorecard_with_arrivals
from waybill.schemas import RECORD_KEY
from waybill.sources.marketplace import Marketplace
from waybill.sources.replay import split_by_day
from waybill.sources.topic import OrderedTopic, Topic


def build_order_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the denormalized order view, with one row per item and payment."""
    source = Marketplace(spark, data_dir)
    view_df = orders.build_order_view(source.headers, source.payments, source.items)
    return Workspace(spark, work_dir).stored("order_view", view_df)


def load_order_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    log_time: Instant = AS_OF,
) -> DataFrame:
    """Load the order extracts into an order log, quarantining invalid lines."""
    lines_df = Marketplace(spark, data_dir).order_lines
    order_log = OrderLog.at(spark, Workspace(spark, work_dir).path("log"))
    append_order_log(lines_df, order_log, log_time)
    return order_log.records.read()


def extract_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the rejected extract lines, each with its first validation error."""
    lines_df = Marketplace(spark, data_dir).order_lines
    _, rejected_df = rejects.split_rejects(
        cast_order_fields(parse_order_fields(lines_df))
    )
    return Workspace(spark, work_dir).stored(
        "rejects", rejected_df.select(*schemas.REJECTED_LINE_SCHEMA.names)
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each log record against the order schema and list its invalid fields."""
    validated_df = rejects.validate_orders(Marketplace(spark, data_dir).log)
    return validated_df.select("log_time", *RECORD_KEY, "errors", "is_valid")


def fetch_new_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: Instant = COLLECTOR_CURSOR,
    now: Instant = AS_OF,
) -> DataFrame:
    """Return valid records logged in the range (since, now], quarantining invalid ones."""
    valid_df, rejected_df = fetch_orders(Marketplace(spark, data_dir).log, since, now)
    Workspace(spark, work_dir).stored("rejects", rejected_df)
    return valid_df


def one_row_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, keeping one full record per order."""
    return keys.deduplicate_orders(Marketplace(spark, data_dir).log)


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently logged record."""
    return ordering.get_latest_order(Marketplace(spark, data_dir).log)


def publish_order_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: Instant = AS_OF,
) -> DataFrame:
    """Run the collector once over the log and read the published messages back from the topic."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    topic = Topic(spark, workspace.path("topic"))
    rejects_table = workspace.batches("rejects", schemas.REJECTED_RECORD_SCHEMA)
    publish_new_orders(source.log, topic, rejects_table, workspace.cursor(), now)
    payload_schema = source.log.select(*RECORD_KEY, "log_time").schema
    return unwrap_envelopes(topic.published(), payload_schema).select(
        "payload.*", "ordering_key", "data"
    )


def land_order_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: Instant = PULLED_AT,
) -> DataFrame:
    """Ingest pending messages into a copy of the landing table and return the inserted rows."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    landing = Landing.at(spark, workspace.path("landing"), start_with=source.landing)
    return land_messages(source.messages, landing, loaded_at).drop(
        "id", "delivery_attempt"
    )


def drain_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    chunk_size: int = 1_000,
    pull_size: int = 10_000,
    bus_format: str = "parquet",
    bus_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the log after the pending messages, drain the topic and return message outcomes."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    topic = OrderedTopic(
        spark, workspace.path("topic"), chunk_size, bus_format, bus_options
    )
    pending_df = source.messages.distinct().join(source.arrivals, "ack_id", "left")
    topic.forward(pending_df, keys.nulls_last("arrived_at", "ack_id"), batch=0)
    rejects_table = workspace.batches("rejects", schemas.REJECTED_RECORD_SCHEMA)
    publish_new_orders(source.log, topic, rejects_table, workspace.cursor(), AS_OF)
    consumer = TopicConsumer(spark, workspace.path("drain"))
    consumer.run(
        topic,
        Landing.at(spark, workspace.path("landing"), start_with=source.landing),
        pull_size,
    )
    return consumer.receipts.read()


def archive_landing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_until: Instant = "2024-03-13",
    cutoff: Instant = "2024-03-14",
) -> DataFrame:
    """Archive old rows in a landing table copy, ingest pending messages and return both stores."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    landing = Landing.at(spark, workspace.path("landing"))
    for batch_id, day_df in enumerate(split_by_day(source.landing, "load_timestamp")):
        landing.records.append(day_df, batch_id)
    land.archive_landing(landing, workspace.cursor(starts_at=loaded_until), cutoff)
    land_messages(source.messages, landing, PULLED_AT)
    output_columns = (
        "ack_id",
        "load_timestamp",
        "publish_time",
        "log_time",
        *RECORD_KEY,
    )
    archived_df = landing.archived().selectExpr("'archive' AS store", *output_columns)
    return archived_df.union(landing.live().selectExpr("'live'", *output_columns))


def message_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write invalid pending messages to the rejects table, each with its failure stage."""
    _, rejected_df = rejects.split_rejects(
        flatten_messages(Marketplace(spark, data_dir).messages)
    )
    rejects_table = Workspace(spark, work_dir).batches(
        "rejects", schemas.REJECTED_MESSAGE_SCHEMA
    )
    store_rejects(rejected_df, rejects_table)
    return rejects_table.read()


def recover_missed_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cursor: Instant = COLLECTOR_CURSOR,
) -> DataFrame:
    """Backfill valid records missed by the collector into a copy of the landing table."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    landing = Landing.at(spark, workspace.path("landing"), start_with=source.landing)
    recover.recover_missed_rows(source.log, landing, cursor)
    return landing.added_since_start().select(*schemas.RECORD.names)


def extract_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    log_time: Instant = AS_OF,
) -> DataFrame:
    """Run the order extracts through the full pipeline and return the warehouse rows."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    pipeline = OrderPipeline(spark, workspace.root, workspace.warehouse_table)
    pipeline.run(source.order_lines, log_time)
    return pipeline.store.warehouse_rows().drop(
        "ack_id", "publish_time", "load_timestamp"
    )


def messages_to_scorecard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: Instant = PULLED_AT,
) -> DataFrame:
    """Ingest pending messages, load the curated store and return the seller state scorecard."""
    source = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    landing = Landing.at(spark, workspace.path("landing"), start_with=source.landing)
    land_messages(source.messages, landing, loaded_at)
    landing_df = landing.records.read()
    load_increment(landing_df, workspace.curated_store(), workspace.cursor())
    is_new = col("id") >= landing.added_since_start().agg(F.min("id")).scalar()
    return scorecard_with_arrivals(landing_df, source.sellers, source.reviews, is_new)
