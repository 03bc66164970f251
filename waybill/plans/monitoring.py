"""Queries that monitor order pipeline health and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from waybill.functions.json_text import extract_string_items
from waybill.functions.times import Instant
from waybill.operators import increments
from waybill.plans.common import COLLECTOR_CURSOR, Workspace
from waybill.reports import data_quality, flow_health
from waybill.sources.marketplace import Marketplace


def missed_rows(
    spark: SparkSession, data_dir: str, cursor: Instant = COLLECTOR_CURSOR
) -> DataFrame:
    """Return log rows behind the collector's cursor that were not ingested and need a backfill."""
    source = Marketplace(spark, data_dir)
    return increments.find_missed_rows(source.log, source.landing, cursor)


def reconcile_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the landing table by hour."""
    source = Marketplace(spark, data_dir)
    return flow_health.reconcile_log_landing(source.log, source.landing)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency from the log to the message bus to the landing table, per load date."""
    return flow_health.ingest_latency(Marketplace(spark, data_dir).landing)


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput against capacity per five-minute run, and the idle runs in between."""
    return flow_health.load_throughput(Marketplace(spark, data_dir).landing)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and customers from stored sketches, per load date and cumulative."""
    sketches_df = flow_health.build_daily_sketches(Marketplace(spark, data_dir).landing)
    return flow_health.estimate_distinct_counts(
        Workspace(spark, work_dir).stored("sketches", sketches_df)
    )


def curation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which null columns cause curation to drop landing rows, per load date and status."""
    return data_quality.curation_loss_report(Marketplace(spark, data_dir).landing)


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit messages for schema drift: unknown, missing, null and empty payload keys."""
    return data_quality.payload_key_audit(Marketplace(spark, data_dir).messages)


def timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing records whose timestamps conflict with each other or the order status."""
    return data_quality.timeline_anomalies(Marketplace(spark, data_dir).landing)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys (ids and zip prefixes), which joins would drop."""
    source = Marketplace(spark, data_dir)
    landing = source.landing
    items = source.items
    headers = source.headers
    sellers = source.sellers
    buyers = source.buyers
    geo_points = source.geo_points
    landing_seller_ids = landing.select(explode(extract_string_items("seller_ids")))
    return data_quality.orphan_references(
        {
            "order_items.order_id": (items.select("order_id"), headers),
            "order_payments.order_id": (source.payments.select("order_id"), headers),
            "order_items.seller_id": (items.select("seller_id"), sellers),
            "order_landing.seller_ids": (landing_seller_ids, sellers),
            "order_landing.product_id": (
                landing.select(explode("product_id")),
                source.products,
            ),
            "order_landing.customer_id": (landing.select("customer_id"), buyers),
            "buyers.customer_zip_prefix": (
                buyers.select("customer_zip_prefix"),
                geo_points,
            ),
            "sellers.seller_zip_prefix": (
                sellers.select("seller_zip_prefix"),
                geo_points,
            ),
        }
    )
