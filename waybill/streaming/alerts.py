"""Alert streams, each derived from two input streams. Every alert is emitted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, every, explode, isnotnull, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import (
    collect_timestamp,
    instant,
    format_interval,
    to_utc_or_now,
)
from waybill.operators.curation import drop_incomplete
from waybill.operators.joins import anti_join
from waybill.schemas import (
    DELIVERED_AT,
    INT,
    ESTIMATED_DELIVERY,
    RECORD_KEY,
    TEXT,
    TIME,
    build_schema,
)
from waybill.scratch import materialize, scratch_scope
from waybill.storage.tables import BatchTable, SnapshotTable
from waybill.streaming.dedup import deduplicate_stream
from waybill.streaming.runner import EVERY_FIVE_MINUTES, Interval, for_each_batch

LANDING_DEADLINE = timedelta(minutes=5)
LOW_SCORE_THRESHOLD = 2


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream of current timestamps that keeps a query advancing while inputs are idle."""
    return spark.readStream.format("rate").load().select("timestamp")


def detect_landing_lag(
    log_df: DataFrame,
    landing: DataFrame,
    heartbeat_df: DataFrame,
    deadline: timedelta = LANDING_DEADLINE,
    allowed_lateness: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return the logged records that did not land within the deadline.

    Each stream must arrive in order of its own timestamps, to within ``allowed_lateness``. A record
    is evaluated and evicted once both streams pass its deadline, which keeps the state small.
    ``heartbeat_df`` supplies timestamps that both streams are known to have reached, so the
    watermark advances while a stream is idle, as it is during a collector outage. Use LagMonitor
    if records can arrive with an old log time.
    """
    key_cols = ["log_time", *RECORD_KEY]
    due_at = col("log_time") + lit(deadline)

    def prepare_stream(df: DataFrame, is_logged: bool) -> DataFrame:
        tagged_df = drop_incomplete(df, key_cols).select(
            *key_cols, lit(is_logged).alias("is_logged")
        )
        combined_df = tagged_df.unionByName(
            heartbeat_df.toDF("log_time"), allowMissingColumns=True
        )
        return combined_df.withWatermark(
            "log_time", format_interval(deadline + allowed_lateness)
        )

    on_time_df = landing.filter(col("load_timestamp").between(col("log_time"), due_at))
    grouped = (
        prepare_stream(log_df, True)
        .unionByName(prepare_stream(on_time_df, False))
        .groupBy(*key_cols)
    )
    overdue_df = grouped.agg(every("is_logged").alias("only_logged")).filter(
        "only_logged"
    )
    return overdue_df.select(*key_cols, due_at.alias("due_at"))


class LagMonitor:
    """Alerts on records in a log stream that miss their landing deadline in wall-clock time.

    There is no watermark, so records are evaluated no matter how late they arrive. Pending records
    are buffered in a small table until they are due, then looked up in the stored landing table.
    """

    RECORD = ("log_time", *RECORD_KEY)
    ALERT = build_schema(
        log_time=TIME,
        order_id=TEXT,
        order_item_id=INT,
        payment_sequential=INT,
        due_at=TIME,
    )

    def __init__(
        self,
        landing: BatchTable,
        target: str,
        state: str,
        deadline: timedelta = LANDING_DEADLINE,
        grace_period: timedelta = timedelta(minutes=1),
    ):
        """``grace_period`` is how long after its load time a pull may take to appear in the table."""
        self.alerts = BatchTable(
            landing.spark, target, self.ALERT, tracked=["log_time"]
        )
        self._waiting = SnapshotTable(landing.spark, f"{state}/waiting")
        self._checkpoint = f"{state}/checkpoint"
        self._landing = landing
        self._deadline = deadline
        self._grace = grace_period

    def start(
        self, log_df: DataFrame, interval: Interval = EVERY_FIVE_MINUTES
    ) -> StreamingQuery:
        """Start monitoring a log stream, resuming from the checkpoint if one exists."""
        heartbeat_df = create_heartbeat_stream(log_df.sparkSession).toDF("log_time")
        records_df = log_df.select(*self.RECORD).unionByName(
            heartbeat_df, allowMissingColumns=True
        )
        return for_each_batch(
            records_df.dropna(), self._judge, self._checkpoint, interval
        )

    def _judge(self, batch_df: DataFrame, batch: int) -> None:
        is_due = col("due_at") <= instant(to_utc_or_now(None) - self._grace)
        with scratch_scope():
            pending_df = materialize(batch_df, self._landing.spark)
            pending_df = pending_df.withColumn(
                "due_at", col("log_time") + lit(self._deadline)
            )
            pending_df = (
                pending_df.union(self._waiting.read(batch - 1)) if batch else pending_df
            )
            self._alert(pending_df.filter(is_due).distinct())
            self._waiting.replace(pending_df.filter(~is_due), batch)

    def _alert(self, due_df: DataFrame) -> None:
        if min_log_time := collect_timestamp(due_df.agg(F.min("log_time"))):
            since = min_log_time - timedelta(microseconds=1)
            logged_at = col("log_time")
            on_time_df = self._landing.read_after("load_timestamp", since).filter(
                col("load_timestamp").between(
                    logged_at, logged_at + lit(self._deadline)
                )
            )
            alerted_df = self.alerts.read_after("log_time", since)
            excluded_df = (
                on_time_df.select(*self.RECORD)
                .union(alerted_df.select(*self.RECORD))
                .distinct()
            )
            self.alerts.append(anti_join(due_df, excluded_df, self.RECORD))


def late_review_alerts(
    reviews: DataFrame,
    landing: DataFrame,
    poor_score: int = LOW_SCORE_THRESHOLD,
    lanes: int = 8,
) -> DataFrame:
    """Return low-score reviews of orders delivered after their estimated delivery date.

    Either side of the join can arrive arbitrarily late, so state is never evicted. It holds only
    deduplicated low-score reviews and late orders. The join is salted: an order's reviews are
    spread over ``lanes`` salt buckets, and each late order is replicated to every bucket.
    """
    low_score_df = reviews.filter(
        (col("review_score") <= poor_score) & isnotnull("order_id")
    )
    low_score_df = deduplicate_stream(
        low_score_df.select("review_id", "order_id", "review_score"), ["review_id"]
    )
    late_df = landing.select(
        "order_id", datediff(DELIVERED_AT, ESTIMATED_DELIVERY).alias("days_late")
    )
    late_df = deduplicate_stream(
        late_df.filter("days_late > 0 AND order_id IS NOT NULL"), late_df.columns
    )

    salted_reviews_df = low_score_df.withColumn(
        "lane", pmod(F.hash("review_id"), lanes)
    )
    replicated_orders_df = late_df.withColumn("lane", explode(lit(list(range(lanes)))))
    alerts_df = salted_reviews_df.join(replicated_orders_df, ["order_id", "lane"])
    return alerts_df.select("review_id", "days_late", "order_id", "review_score")
