"""Write pulled messages to the landing table, deduplicated by record key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from waybill.functions.times import Instant, to_utc_or_now, to_utc
from waybill.operators.extract import with_arrival_timestamp
from waybill.operators.increments import filter_time_range
from waybill.operators.joins import null_safe_join
from waybill.operators.keys import (
    SortOrder,
    first_per_key,
    publish_sort_order,
    filter_new_rows,
)
from waybill.operators.messages import log_sort_order, flatten_messages
from waybill.operators.ordering import with_row_number
from waybill.operators.rejects import split_rejects
from waybill.schemas import INT, LANDING_SCHEMA, RECORD_KEY, REJECTED_MESSAGE_SCHEMA
from waybill.scratch import materialize, scratch_scope
from waybill.sources.topic import Topic
from waybill.storage.cursor import INITIAL_CURSOR, Cursor
from waybill.storage.journal import WriteAheadLog
from waybill.storage.tables import (
    BatchTable,
    StagedBatch,
    SnapshotTable,
    create_empty_df,
)

# After this many pulls, their keys are compacted into a single narrow table of all landed keys.
PULLS_PER_KEY_TABLE = 48


class LandingTarget(Protocol):
    """A destination for messages: a file-based Landing or a database table."""

    rejects: BatchTable

    def held_keys(self, keys: Sequence[str], now: datetime) -> DataFrame:
        """Return the existing keys to deduplicate against."""

    def last_id(self) -> int:
        """Return the maximum id, or 0 if there is none."""

    def add(self, rows: DataFrame) -> DataFrame:
        """Append new rows and return them as stored."""


@dataclass(frozen=True)
class Landing:
    """The landing table, its archive, and its rejected messages.

    Each pull is deduplicated against all landed keys. If the bus has a known redelivery window,
    ``look_back`` limits the check to that span of load time, which bounds the cost of a pull.
    """

    records: BatchTable
    rejects: BatchTable
    key_table: SnapshotTable
    gatherings: WriteAheadLog
    archivings: WriteAheadLog
    look_back: timedelta | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        start_with: DataFrame | None = None,
        look_back: timedelta | None = None,
    ) -> "Landing":
        """Open the table at ``path``. ``start_with`` seeds a new table with existing rows."""
        records = BatchTable(
            spark, f"{path}/records", LANDING_SCHEMA, tracked=("load_timestamp", "id")
        )
        if start_with is not None:
            records.append(start_with, batch=0)
        return cls(
            records,
            BatchTable(spark, f"{path}/rejects", REJECTED_MESSAGE_SCHEMA),
            SnapshotTable(spark, f"{path}/keys", slots=2),
            WriteAheadLog(spark, f"{path}/gatherings"),
            WriteAheadLog(spark, f"{path}/archivings"),
            look_back,
        )

    def held_keys(self, keys: Sequence[str], now: datetime) -> DataFrame:
        """Return the keys to deduplicate against. For RECORD_KEY, only recent batches are read."""
        if self.look_back is not None:
            return self.records.read_after(
                "load_timestamp", now - self.look_back
            ).select(*keys)
        if tuple(keys) != RECORD_KEY:
            return self.records.read().select(*keys)
        num_compactions = self.key_table.next_version()
        end = self.records.next_batch()
        start = self.gatherings.plan(num_compactions) if num_compactions else 0
        existing = self.records.read(range(start, end)).select(*keys)
        existing = (
            existing.union(self.key_table.read()) if num_compactions else existing
        )
        if end - start < PULLS_PER_KEY_TABLE:
            return existing
        if not self.gatherings.is_begun(num_compactions + 1):
            self.gatherings.begin(num_compactions + 1, end)
        return self.key_table.replace(existing)

    def last_id(self) -> int:
        return self.records.greatest("id") or 0

    def add(self, rows: DataFrame | StagedBatch) -> DataFrame:
        """Append a pull as a new batch. Batch 0 is reserved for seed rows."""
        return self.records.read(
            [self.records.append(rows, max(1, self.records.next_batch()))]
        )

    def added_since_start(self) -> DataFrame:
        """Return the landed rows, excluding any seed rows."""
        return self.records.read(range(1, self.records.next_batch()))

    def archived_until(self) -> datetime:
        """Return the load time up to which rows are archived."""
        last_run = self.archivings.last_begun()
        return to_utc(self.archivings.plan(last_run)) if last_run else INITIAL_CURSOR

    def live(self) -> DataFrame:
        """Return the unarchived rows. ``records`` includes archived rows, which backfills need."""
        return self.records.read_after("load_timestamp", self.archived_until())

    def archived(self) -> DataFrame:
        return filter_time_range(
            self.records.read(), None, self.archived_until(), "load_timestamp"
        )


def archive_landing(landing: Landing, load_cursor: Cursor, cutoff: Instant) -> datetime:
    """Archive rows up to the earlier of ``cutoff`` and the load cursor, and return the watermark.

    Batches are moved rather than rewritten, so an interruption cannot lose or duplicate rows, and
    their keys still count for deduplication. A batch that spans the watermark is moved once a later
    call covers all of it. Streaming readers must have consumed the rows by then.
    """
    watermark = min(to_utc(cutoff), load_cursor.position())
    if watermark > landing.archived_until():
        landing.archivings.begin(
            landing.archivings.last_begun() + 1, watermark.isoformat()
        )
    landing.records.archive("load_timestamp", landing.archived_until())
    return landing.archived_until()


def store_rejects(invalid: DataFrame, rejects: BatchTable) -> None:
    """Store each rejected delivery once, even if it is pulled repeatedly."""
    deliveries = invalid.select(*REJECTED_MESSAGE_SCHEMA.names).distinct()
    rejects.append(filter_new_rows(deliveries, rejects.read(), ["ack_id"]))


def append_landing(
    messages: DataFrame,
    landing: LandingTarget,
    loaded_at: Instant | None = None,
    keys: Sequence[str] = RECORD_KEY,
    prefer: SortOrder | None = None,
    id_order: Sequence[str] = ("ack_id",),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append the flattened messages whose keys have not landed, and return the added rows.

    Messages are deduplicated by key, keeping the first in ``prefer`` order (by default, the
    earliest published). New rows continue the table's id sequence in ``id_order``. The pull is
    materialized once, only its new keys are sorted, and no batch is appended if there are none.
    Pass a ``store`` callback to receive the rows instead, e.g. to append them in several batches.
    """
    loaded_at = to_utc_or_now(loaded_at)
    is_invalid = isnotnull("reason")
    # Invalid messages have no usable key, so each delivery forms its own group.
    delivery = when(is_invalid, struct(*REJECTED_MESSAGE_SCHEMA.names))
    tagged = messages.withColumn("_delivery", delivery).drop("data")
    deduplicated = first_per_key(
        tagged, [*keys, "_delivery"], prefer or publish_sort_order()
    )
    with scratch_scope():
        valid, invalid = split_rejects(materialize(deduplicated))
        if not invalid.isEmpty():
            store_rejects(invalid.select("_delivery.*"), landing.rejects)
        incoming_keys = valid.select(*dict.fromkeys([*id_order, *keys]))
        new_keys = filter_new_rows(
            incoming_keys, landing.held_keys(keys, loaded_at), keys
        )
        ids = with_row_number(new_keys, incoming_keys.columns, "id")
        if ids.isEmpty():
            return create_empty_df(landing.rejects.spark, LANDING_SCHEMA)
        new_rows = null_safe_join(
            valid, ids, incoming_keys.columns, "inner"
        ).withColumns(
            {
                "id": col("id") + landing.last_id(),
                "delivery_attempt": lit(None).cast(INT),
            }
        )
        return (store or landing.add)(
            with_arrival_timestamp(new_rows, "load_timestamp", loaded_at)
        )


def land_messages(
    envelopes: DataFrame, landing: Landing, loaded_at: Instant | None = None
) -> DataFrame:
    """Decode one pull and idempotently append it to the landing table."""
    return append_landing(flatten_messages(envelopes), landing, loaded_at)


def land_topic(
    topic: Topic, landing: LandingTarget, loaded_at: Instant | None = None
) -> int:
    """Land and acknowledge every pending batch of a topic, and return the number of batches.

    Messages in a batch share a publish time, so deduplication keeps the earliest logged record.
    """
    num_pulls = 0
    for envelopes in topic.pulls():
        append_landing(
            flatten_messages(envelopes), landing, loaded_at, prefer=log_sort_order()
        )
        num_pulls += 1
    return num_pulls
