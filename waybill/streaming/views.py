"""Materialized views maintained incrementally from the landing stream.

The views use no watermarks, so late rows are always included. The final result does not depend on
arrival order or micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import to_microseconds, period_start
from waybill.operators.curation import drop_incomplete
from waybill.operators.enrichment import with_seller_states
from waybill.operators.joins import prefiltered_semi_join, anti_join
from waybill.operators.keys import latest_per_key
from waybill.operators.orders import (
    VERSION_COLUMNS,
    delivered_orders,
    aggregate_review_scores,
)
from waybill.operators.sums import to_scorecard, scorecard_measures, sum_by_key
from waybill.schemas import (
    DELIVERED_AT,
    DOUBLE,
    LANDED_MONEY,
    LONG,
    TEXT,
    TEXT_LIST,
    TIME,
    build_schema,
)
from waybill.scratch import materialize
from waybill.storage.tables import KeyedTable, SnapshotTable
from waybill.streaming.runner import EVERY_FIVE_MINUTES, Interval, for_each_update


class LiveView(ABC):
    """Base class for a materialized view maintained from a streaming aggregation's updates."""

    def __init__(self, path: str):
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, landing_df: DataFrame, interval: Interval = EVERY_FIVE_MINUTES
    ) -> StreamingQuery:
        """Start consuming the landing stream, resuming from the checkpoint if one exists."""
        return for_each_update(
            self.aggregate(landing_df), self.apply, self._checkpoint, interval
        )

    @abstractmethod
    def aggregate(self, landing_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation that Spark keeps in its state store."""

    @abstractmethod
    def apply(self, updates_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch of updates to the stored view. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the view as of the last committed batch."""


class ArrivalWindows(LiveView):
    """Landing row metrics by publish-time window and order status."""

    KEY = ("window_start", "order_status")
    SCHEMA = build_schema(
        window_start=TIME,
        order_status=TEXT,
        row_count=LONG,
        undelivered_rows=LONG,
        max_payment=LANDED_MONEY,
        last_loaded_at=TIME,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_size: timedelta = timedelta(minutes=5),
    ):
        super().__init__(path)
        self._width = window_size
        self._windows = KeyedTable(spark, f"{path}/windows", self.SCHEMA, self.KEY)

    def aggregate(self, landing_df: DataFrame) -> DataFrame:
        return (
            landing_df.filter(isnotnull("publish_time"))
            .withColumn("window_start", period_start("publish_time", self._width))
            .groupBy(*self.KEY)
            .agg(
                count("*").alias("row_count"),
                count_if(isnull(DELIVERED_AT)).alias("undelivered_rows"),
                F.max("payment_value").alias("max_payment"),
                F.max("load_timestamp").alias("last_loaded_at"),
            )
        )

    def apply(self, updates_df: DataFrame, batch: int) -> None:
        self._windows.merge(updates_df, batch)

    def read(self) -> DataFrame:
        return self._windows.read()


class CollectorSessions(LiveView):
    """Sessions of continuous landing activity. Gaps between sessions are outages.

    A session window with no grouping key would send every row to one task. Instead, rows are
    pre-aggregated into tumbling windows the size of the session gap, which cannot span two
    sessions. Only those aggregates, a few dozen per day, are sessionized.
    """

    SCHEMA = build_schema(
        period=TIME,
        first_loaded_at=TIME,
        last_loaded_at=TIME,
        row_count=LONG,
        oldest_log_time=TIME,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        session_gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(path)
        self._gap = session_gap
        self._periods = KeyedTable(spark, f"{path}/periods", self.SCHEMA, ["period"])
        self._sessions = SnapshotTable(spark, f"{path}/sessions")

    def aggregate(self, landing_df: DataFrame) -> DataFrame:
        return landing_df.groupBy(
            period_start("load_timestamp", self._gap).alias("period")
        ).agg(
            F.min("load_timestamp").alias("first_loaded_at"),
            F.max("load_timestamp").alias("last_loaded_at"),
            count("*").alias("row_count"),
            F.min("log_time").alias("oldest_log_time"),
        )

    def apply(self, updates_df: DataFrame, batch: int) -> None:
        self._periods.merge(updates_df, batch)
        self._sessions.replace(self._chained(self._periods.read()), batch)

    def _chained(self, periods_df: DataFrame) -> DataFrame:
        window_spec = Window.orderBy("period")
        idle_time = col("first_loaded_at") - lag("last_loaded_at").over(window_spec)
        flagged_df = periods_df.withColumn("after_gap", idle_time > lit(self._gap))
        sessionized_df = flagged_df.withColumn(
            "session", count_if("after_gap").over(window_spec)
        )
        sessions_df = sessionized_df.groupBy("session").agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.sum("row_count").alias("row_count"),
            F.min("oldest_log_time").alias("oldest_log_time"),
        )
        return sessions_df.drop("session")

    def read(self) -> DataFrame:
        return self._sessions.read()


class StalledOrders(LiveView):
    """Open orders with no log activity for at least ``idle_timeout``.

    Idle time is measured against the maximum log time seen. All open orders are stored, because an
    order becomes stalled as time advances, without receiving any new rows.
    """

    FINAL_STATUSES = ("delivered", "canceled", "unavailable")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        idle_timeout: timedelta = timedelta(hours=48),
    ):
        super().__init__(path)
        self._silence = idle_timeout
        self._clock = SnapshotTable(spark, f"{path}/clock")
        self._unfinished = SnapshotTable(spark, f"{path}/unfinished")

    def aggregate(self, landing_df: DataFrame) -> DataFrame:
        statuses_df = landing_df.select("order_id", *VERSION_COLUMNS, "order_status")
        valid_df = drop_incomplete(statuses_df, ["order_id", "log_time"])
        latest_df = latest_per_key(valid_df, ["order_id"], VERSION_COLUMNS)
        return latest_df.select(
            "order_id", "order_status", col("log_time").alias("last_log_time")
        )

    def apply(self, updates_df: DataFrame, batch: int) -> None:
        log_times_df = updates_df.select("last_log_time")
        is_final = col("order_status").isin(*self.FINAL_STATUSES).eqNullSafe(True)
        open_orders_df = updates_df.filter(~is_final)
        if batch:
            log_times_df = log_times_df.union(self._clock.read(batch - 1))
            previous_df = self._unfinished.read(batch - 1).select(*updates_df.columns)
            open_orders_df = open_orders_df.union(
                anti_join(previous_df, updates_df, ["order_id"])
            )
        max_time_df = self._clock.replace(
            log_times_df.agg(F.max("last_log_time").alias("clock")), batch
        )
        idle_micros = unix_micros(max_time_df.scalar()) - unix_micros("last_log_time")
        idle_cols = {
            "silent_hours": floor(idle_micros / to_microseconds(timedelta(hours=1))),
            "is_stalled": idle_micros >= to_microseconds(self._silence),
        }
        self._unfinished.replace(open_orders_df.withColumns(idle_cols), batch)

    def read(self) -> DataFrame:
        return self._unfinished.read().filter("is_stalled").drop("is_stalled")


class LiveScorecard(LiveView):
    """The regional scorecard, in which an updated order replaces its previous contribution.

    Each order's contribution is stored so it can be retracted exactly, even if the sellers or
    reviews have since changed.
    """

    CONTRIBUTIONS = build_schema(
        order_id=TEXT, delivery_time=LONG, review_score=DOUBLE, seller_states=TEXT_LIST
    )

    def __init__(
        self, spark: SparkSession, path: str, sellers: DataFrame, reviews: DataFrame
    ):
        super().__init__(path)
        self._sellers = sellers
        self._reviews = reviews
        self._orders = KeyedTable(
            spark, f"{path}/orders", self.CONTRIBUTIONS, ["order_id"]
        )
        self._sums = SnapshotTable(spark, f"{path}/sums")

    def aggregate(self, landing_df: DataFrame) -> DataFrame:
        return delivered_orders(landing_df, "seller_ids")

    def apply(self, updates_df: DataFrame, batch: int) -> None:
        scores_df = aggregate_review_scores(
            prefiltered_semi_join(self._reviews, updates_df, ["order_id"])
        )
        scored_orders_df = updates_df.join(scores_df, "order_id", "left")
        current_df = materialize(with_seller_states(scored_orders_df, self._sellers))
        self._orders.merge(current_df, batch)
        measures_df = self._terms(current_df, 1)
        if batch:
            previous_df = self._orders.read(keys=updates_df, before=batch)
            measures_df = measures_df.union(self._terms(previous_df, -1)).union(
                self._sums.read(batch - 1)
            )
        self._sums.replace(
            sum_by_key(measures_df, "seller_state").filter("orders > 0"), batch
        )

    @staticmethod
    def _terms(orders_df: DataFrame, sign: int) -> DataFrame:
        """Return signed measures per order and seller state. Decimal scores retract exactly."""
        decimal_df = orders_df.withColumn(
            "review_score", col("review_score").cast("decimal(26, 16)")
        )
        measures_df = decimal_df.select(
            explode("seller_states").alias("seller_state"), *scorecard_measures()
        )
        return measures_df.withColumns(
            {name: sign * col(name) for name in measures_df.columns[1:]}
        )

    def read(self) -> DataFrame:
        return to_scorecard(self._sums.read(), "seller_state")
