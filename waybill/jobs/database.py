"""Collector job for an order log and landing table stored in a relational database."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from waybill.functions.times import Instant, to_utc_or_now
from waybill.jobs.collect import publish_new_orders
from waybill.jobs.land import land_topic
from waybill.schemas import LANDING_SCHEMA, RECORD
from waybill.scratch import materialize
from waybill.sources.database import DatabaseTable, read_jdbc_increment, read_jdbc_log
from waybill.sources.topic import Topic
from waybill.storage.cursor import INITIAL_CURSOR, Cursor, Increment
from waybill.storage.tables import BatchTable, create_empty_df


@dataclass(frozen=True)
class DatabaseLanding:
    """A database-backed landing table, paired with a table of rejected messages.

    Each task inserts its rows in a single transaction. After a partial write, the batch is
    redelivered and deduplicated against the keys that were already inserted.
    """

    table: DatabaseTable
    rejects: BatchTable

    def read(self) -> DataFrame:
        return read_jdbc_increment(self.rejects.spark, self.table, INITIAL_CURSOR)

    def held_keys(self, keys: Sequence[str], now: datetime) -> DataFrame:
        return self.read().select(*keys)

    def last_id(self) -> int:
        if self.table.sqlite:
            return self.table.sqlite.span(self.rejects.spark, "id")[1]
        max_id_query = f'SELECT MAX("id") AS last_id FROM {self.table.name}'
        return (
            self.table.reader(self.rejects.spark)
            .load(query=max_id_query)
            .collect()[0][0]
            or 0
        )

    def add(self, df: DataFrame) -> DataFrame:
        last_id = self.last_id()
        # The input's plan reads this table, so materialize it to finish the read before writing.
        self.table.append(
            materialize(df.select(*LANDING_SCHEMA.names)), lists_as_json=True
        )
        return self.read().filter(f"id > {last_id}")


def collect_in_database(
    log_table: DatabaseTable,
    topic: Topic,
    landing: DatabaseLanding,
    rejects: BatchTable,
    cursor: Cursor,
    now: Instant | None = None,
) -> Increment | None:
    """Publish valid log records after the cursor and add those with new keys to the landing table.

    Creates missing tables. Returns the processed increment, or None if there were no new records.
    """
    spark, now = rejects.spark, to_utc_or_now(now)
    for table, schema in ((log_table, RECORD), (landing.table, LANDING_SCHEMA)):
        table.append(create_empty_df(spark, schema), lists_as_json=True)
    interrupted = cursor.interrupted()
    log_df = read_jdbc_log(
        spark, log_table, cursor.position(), interrupted.until if interrupted else now
    )
    increment = publish_new_orders(log_df, topic, rejects, cursor, now)
    land_topic(topic, landing, now)
    return increment
