"""Current-state and status history tables for orders, maintained incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import BooleanType

from waybill.operators.curation import drop_incomplete
from waybill.operators.history import build_status_periods, extract_status_events
from waybill.operators.joins import prefiltered_semi_join
from waybill.operators.keys import latest_per_key
from waybill.schemas import DELIVERED_AT, INT, TEXT, TIME, build_schema
from waybill.scratch import materialize, scratch_scope
from waybill.storage.tables import BatchTable, KeyedTable


class CurrentOrders:
    """The latest version of each order. An older version never overwrites a newer one."""

    # Versions are compared by these columns, in order.
    STATE = ("log_time", DELIVERED_AT, "order_status", "customer_id")
    SCHEMA = build_schema(
        order_id=TEXT,
        log_time=TIME,
        customer_id=TEXT,
        order_status=TEXT,
        order_delivered_customer_date=TIME,
        filled_log_time=TIME,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, ["order_id"])

    def _newest(self, records: DataFrame) -> DataFrame:
        versions = drop_incomplete(records, ["order_id", "log_time"])
        return latest_per_key(
            versions.select("order_id", *self.STATE), ["order_id"], self.STATE
        )

    def fill(self, records: DataFrame) -> None:
        """Run the initial load of a new table, which sets the baseline for change detection."""
        self._table.merge(
            self._newest(records).withColumn("filled_log_time", col("log_time")), 0
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert orders, writing only the new and changed rows."""
        with scratch_scope():
            incoming = materialize(self._newest(records))
            existing = self._table.read(keys=incoming).select(
                "order_id", "filled_log_time", struct(*self.STATE).alias("held")
            )
            is_newer = isnull("held") | (struct(*self.STATE) > col("held"))
            self._table.merge(
                incoming.join(existing, "order_id", "left").filter(is_newer)
            )

    def read(self) -> DataFrame:
        """Return orders with their change_type since the initial load: inserted, updated or kept."""
        change_type = (
            when(isnull("filled_log_time"), "inserted")
            .when(col("log_time") > col("filled_log_time"), "updated")
            .otherwise("kept")
        )
        return (
            self._table.read()
            .withColumn("change_type", change_type)
            .drop("filled_log_time")
        )


class StatusHistory:
    """Each order's statuses with their validity periods (SCD Type 2).

    Individual status events are also stored, because a late-arriving row may fall inside an
    existing period and split it.
    """

    SIGHTINGS = build_schema(order_id=TEXT, log_time=TIME, order_status=TEXT)
    PERIODS = build_schema(
        order_id=TEXT,
        version_no=INT,
        order_status=TEXT,
        valid_from=TIME,
        valid_to=TIME,
        is_current=BooleanType(),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._sightings = BatchTable(spark, f"{path}/sightings", self.SIGHTINGS)
        self._periods = KeyedTable(
            spark, f"{path}/periods", self.PERIODS, ["order_id"], unique=False
        )

    def update(self, records: DataFrame) -> None:
        """Append an increment's status events and recompute the periods of the affected orders."""
        self._sightings.append(extract_status_events(records))
        for batch in range(self._periods.next_batch(), self._sightings.next_batch()):
            with scratch_scope():
                affected_ids = materialize(
                    self._sightings.read([batch]).select("order_id").distinct()
                )
                events = prefiltered_semi_join(
                    self._sightings.read(), affected_ids, ["order_id"]
                )
                self._periods.merge(
                    build_status_periods(extract_status_events(events)), batch
                )

    def read(self) -> DataFrame:
        """Return the status periods of all orders."""
        return self._periods.read()
