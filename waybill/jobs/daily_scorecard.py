"""Daily snapshots of the regional scorecard, one per load date."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType

from waybill.operators.increments import filter_time_range
from waybill.operators.joins import prefiltered_semi_join
from waybill.operators.keys import latest_per_key
from waybill.operators.orders import (
    VERSION_COLUMNS,
    get_delivered_versions,
    with_reviews,
)
from waybill.operators.sums import (
    to_scorecard,
    scorecard_measures,
    sum_by_seller_state,
    sum_by_key,
)
from waybill.schemas import LONG, TEXT, TIME, build_schema
from waybill.scratch import materialize, scratch_scope
from waybill.storage.cursor import Cursor, Increment
from waybill.storage.tables import KeyedTable, SnapshotTable, create_empty_df

# Sentinel load date for rows stored by previous runs.
_EPOCH_DATE = date(1970, 1, 1)


def _build_validity_ranges(versions_df: DataFrame) -> DataFrame:
    """Return every order version that was ever the latest, with ``replaced_on`` as its end date.

    The input has at most one row per order and load date, so window partitions are small.
    """
    order_window = Window.partitionBy("order_id").orderBy("load_date")
    version = struct(*VERSION_COLUMNS)
    effective_df = versions_df.withColumn(
        "_leads", version == F.max(version).over(order_window)
    ).filter("_leads")
    return effective_df.withColumn(
        "replaced_on", lead("load_date").over(order_window)
    ).drop("_leads")


def _compute_daily_deltas(
    history_df: DataFrame, sellers_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Compute daily deltas per seller state, adding new versions and retracting superseded ones."""
    decimal_score = col("review_score").cast("decimal(26, 16)")
    deltas_df = with_reviews(history_df, reviews_df).withColumn(
        "review_score", decimal_score
    )
    events = expr("stack(2, load_date, 1, replaced_on, -1) AS (day, sign)")
    deltas_df = deltas_df.select("seller_ids", events, *scorecard_measures()).filter(
        "day IS NOT NULL"
    )
    signed_measures = {
        name: expr(f"if(sign > 0, {name}, -{name})") for name in deltas_df.columns[3:]
    }
    deltas_df = (
        deltas_df.withColumns(signed_measures)
        .drop("sign")
        .withColumnRenamed("day", "load_date")
    )
    return sum_by_seller_state(deltas_df, sellers_df, "load_date")


def _compute_dimension_checksum(sellers_df: DataFrame, reviews_df: DataFrame) -> str:
    """Checksum the seller and review columns used by the scorecard, without shuffling their rows."""
    hashes_df = sellers_df.select(
        xxhash64("seller_id", "seller_state").alias("hash")
    ).union(reviews_df.select(xxhash64("review_id", "order_id", "review_score")))
    return str(hashes_df.agg(F.sum(col("hash").cast("decimal(28, 0)"))).first()[0])


class DailyScorecard:
    """Stores one scorecard per load date. The latest can be updated; earlier ones are immutable.

    Each run reads the landing rows after its cursor, looks up only the affected orders and reviews,
    and applies the deltas to the previous totals. If the sellers or reviews have changed, it
    recomputes the totals from all orders, so the latest scorecard always reflects the full table.
    """

    ORDERS = build_schema(
        order_id=TEXT, log_time=TIME, id=LONG, delivery_time=LONG, seller_ids=TEXT
    )
    SUMS = build_schema(
        load_date=DateType(),
        seller_state=TEXT,
        orders=LONG,
        hours=LONG,
        scored_orders=LONG,
        score=DecimalType(38, 16),
        fingerprint=TEXT,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._orders = KeyedTable(spark, f"{path}/orders", self.ORDERS, ["order_id"])
        self._sums = SnapshotTable(spark, f"{path}/sums")
        self._cursor = Cursor(spark, f"{path}/cursor")

    def refresh(
        self,
        landing_df: DataFrame,
        sellers_df: DataFrame,
        reviews_df: DataFrame,
        through: date | None = None,
    ) -> None:
        """Process rows loaded since the last refresh, optionally up to and including ``through``."""
        if interrupted := self._cursor.interrupted():
            self._report(interrupted, landing_df, sellers_df, reviews_df)
        cutoff = through and datetime.combine(through, time.max)
        if increment := self._cursor.claim(landing_df, "load_timestamp", cutoff):
            self._report(increment, landing_df, sellers_df, reviews_df)

    def _sums_before(self, batch_id: int) -> DataFrame:
        return (
            self._sums.read(batch_id - 1)
            if batch_id
            else create_empty_df(self._sums.spark, self.SUMS)
        )

    @scratch_scope()
    def _report(
        self,
        increment: Increment,
        landing_df: DataFrame,
        sellers_df: DataFrame,
        reviews_df: DataFrame,
    ) -> None:
        batch_id = increment.run_no - 1
        load_date = col("load_date")
        checksum = _compute_dimension_checksum(sellers_df, reviews_df)
        batch_df = filter_time_range(
            landing_df, increment.since, increment.until, "load_timestamp"
        )
        batch_df = batch_df.withColumn("load_date", to_date("load_timestamp"))
        report_dates = batch_df.agg(sort_array(collect_set(load_date))).first()[0]
        versions_df = get_delivered_versions(batch_df, "load_date", "seller_ids")
        versions_df = materialize(
            latest_per_key(versions_df, ["order_id", "load_date"], VERSION_COLUMNS)
        )

        previous_sums_df = self._sums_before(batch_id)
        baseline_df = previous_sums_df.filter(
            (load_date == increment.since.date()) & (col("fingerprint") == checksum)
        )
        affected_keys_df = (
            None
            if baseline_df.isEmpty()
            else materialize(versions_df.select("order_id").distinct())
        )
        existing_df = self._orders.read(affected_keys_df, before=batch_id).withColumn(
            "load_date", lit(_EPOCH_DATE)
        )
        history_df = materialize(
            _build_validity_ranges(existing_df.unionByName(versions_df))
        )
        self._orders.merge(
            history_df.filter((load_date > _EPOCH_DATE) & isnull("replaced_on")),
            batch_id,
        )
        if affected_keys_df is None:
            deltas_df = _compute_daily_deltas(history_df, sellers_df, reviews_df)
        else:
            deltas_df = _compute_daily_deltas(
                history_df,
                sellers_df,
                prefiltered_semi_join(reviews_df, affected_keys_df, ["order_id"]),
            )
            deltas_df = deltas_df.filter(load_date > _EPOCH_DATE).unionByName(
                baseline_df.drop("fingerprint")
            )

        effective_dates = explode(
            F.filter(lit(report_dates), lambda report_date: report_date >= load_date)
        )
        sums_df = sum_by_key(
            deltas_df.withColumn("load_date", effective_dates),
            "load_date",
            "seller_state",
        )
        sums_df = sums_df.filter("orders > 0").withColumn("fingerprint", lit(checksum))
        self._sums.replace(
            previous_sums_df.filter(load_date < report_dates[0]).unionByName(sums_df),
            batch_id,
        )
        self._cursor.commit(increment)

    def read(self) -> DataFrame:
        """Return all stored scorecards, with one row per load date and seller state."""
        sums_df = self._sums_before(self._sums.next_version())
        return to_scorecard(sums_df, "load_date", "seller_state")
