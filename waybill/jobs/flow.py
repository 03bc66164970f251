"""The end-to-end order pipeline: extract, log, message bus, landing, curated store."""

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import Instant
from waybill.jobs.collect import publish_new_orders
from waybill.jobs.extract import OrderLog, append_order_log
from waybill.jobs.land import Landing, land_topic
from waybill.jobs.load import load_increment
from waybill.schemas import REJECTED_RECORD_SCHEMA
from waybill.sources.topic import Topic
from waybill.storage.cursor import Cursor, Increment
from waybill.storage.sinks import CuratedStore
from waybill.storage.tables import BatchTable


class OrderPipeline:
    """The tables and cursors of all stages under one root directory, plus the warehouse table."""

    def __init__(self, spark: SparkSession, root: str, warehouse_table: str):
        self.log = OrderLog.at(spark, f"{root}/log")
        self.invalid_records = BatchTable(
            spark, f"{root}/collector/rejects", REJECTED_RECORD_SCHEMA
        )
        self.collector_cursor = Cursor(spark, f"{root}/collector/cursor")
        self.topic = Topic(spark, f"{root}/topic")
        self.landing = Landing.at(spark, f"{root}/landing")
        self.load_cursor = Cursor(spark, f"{root}/curated/cursor")
        self.store = CuratedStore.under(spark, f"{root}/curated", warehouse_table)

    def run(self, lines: DataFrame, log_time: Instant) -> Increment | None:
        """Run extract lines through all stages and return the range loaded into the store.

        Each stage tracks its own progress, so repeating the call resumes an interrupted run.
        """
        append_order_log(lines, self.log, log_time)
        log_rows = self.log.records.read_after(
            "log_time", self.collector_cursor.position()
        )
        publish_new_orders(
            log_rows, self.topic, self.invalid_records, self.collector_cursor
        )
        land_topic(self.topic, self.landing)
        landing_rows = self.landing.records.read_after(
            "load_timestamp", self.load_cursor.position()
        )
        return load_increment(landing_rows, self.store, self.load_cursor)
