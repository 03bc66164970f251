"""Message bus topics, backed by a directory of message envelopes or by a broker."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, to_json, unbase64

from waybill.folder import Folder
from waybill.functions.parsing import to_base64
from waybill.functions.times import Instant
from waybill.operators.keys import SortOrder
from waybill.operators.messages import encode_orders, to_envelopes
from waybill.operators.ordering import with_row_number
from waybill.operators.row_work import spread
from waybill.schemas import (
    ENVELOPE_SCHEMA,
    LONG,
    RECORD,
    RECORD_KEY,
    build_schema,
    get_column_types,
)
from waybill.scratch import scratch_scope
from waybill.storage.tables import BatchTable

# Decoding costs far more than reading, so keep files small enough to balance work across tasks.
MESSAGES_PER_FILE = 50_000
_FILE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}
_KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


class Topic:
    """A file-backed topic of numbered envelope batches, for batch or streaming consumers.

    ``chunk_size`` caps the messages per file, which also bounds a micro-batch of ``max_files``.
    """

    def __init__(self, spark: SparkSession, path: str, chunk_size: int | None = None):
        self._messages = BatchTable(
            spark, f"{path}/messages", ENVELOPE_SCHEMA, "json", _FILE_OPTIONS
        )
        self._acknowledged = Folder(spark, f"{path}/acknowledged")
        self._chunk_size = chunk_size

    def publish_messages(
        self,
        records_df: DataFrame,
        batch: int | None = None,
        published_at: Instant | None = None,
        together: Sequence[str] = (),
    ) -> None:
        """Publish one message per record, skipping the batch if it is already published.

        Records with equal values in the ``together`` columns are written to the same file, so they
        are always consumed together. ``chunk_size`` does not apply to these files.
        """
        if together:
            self._messages.append(
                to_envelopes(records_df.repartition(*together), published_at), batch
            )
        else:
            self.forward(to_envelopes(spread(records_df), published_at), batch)

    def forward(self, envelopes_df: DataFrame, batch: int | None = None) -> None:
        """Publish existing envelopes, such as those pulled from another message bus."""
        self._messages.append(
            envelopes_df, batch, maxRecordsPerFile=self._chunk_size or 0
        )

    def published(self) -> DataFrame:
        """Return all published envelopes, whether acknowledged or not."""
        return self._messages.read()

    def pulls(self) -> Iterator[DataFrame]:
        """Yield unacknowledged batches in order, acknowledging each after it is processed."""
        last_acked = self._acknowledged.last_number(".json")
        for commit in range(last_acked + 1, self._messages.last_commit() + 1):
            batch = self._messages.batch_of(commit)
            if commit == self._messages.last_commit() and not self._messages.has(batch):
                return
            yield self._messages.read([batch])
            self._acknowledged.write_json(f"{commit}.json", batch)

    def read_messages(self, max_files: int | None = None) -> DataFrame:
        """Stream envelopes, reading at most ``max_files`` files per micro-batch."""
        return self._messages.stream(max_files)


class OrderedTopic:
    """A topic that gives each message an offset (``position``), so pulls can be sized in messages.

    Messages are sorted on publish, so formats with column statistics can skip unrelated data.
    """

    SCHEMA = build_schema(
        **get_column_types(ENVELOPE_SCHEMA), position=LONG, chunk_no=LONG
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        chunk_size: int = 1_000,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        defaults = {**_FILE_OPTIONS, "maxRecordsPerFile": MESSAGES_PER_FILE}
        if file_format == "parquet":
            # The default Snappy codec compresses base64 poorly.
            defaults["compression"] = "zstd"
        options = {**defaults, **(options or {})}
        tracked_cols = ("position", "chunk_no")
        self._messages = BatchTable(
            spark, path, self.SCHEMA, file_format, options, tracked_cols
        )
        self._chunk_size = chunk_size

    def publish_messages(
        self,
        records_df: DataFrame,
        batch: int | None = None,
        published_at: Instant | None = None,
    ) -> None:
        """Publish records sorted by log time and key, in chunks. Only the last may be partial."""
        sort_cols = list(dict.fromkeys(["log_time", *RECORD_KEY, *RECORD.names]))
        last_chunk_no = self._messages.greatest("chunk_no") or 0
        chunk_no = expr(f"{last_chunk_no} + 1 + (place - 1) DIV {self._chunk_size}")
        with scratch_scope():
            numbered_df = with_row_number(records_df, sort_cols, "place")
            envelopes_df = to_envelopes(numbered_df, published_at, "place")
            self._append(envelopes_df.withColumn("chunk_no", chunk_no), batch)

    def forward(
        self, envelopes_df: DataFrame, order_by: SortOrder, batch: int | None = None
    ) -> None:
        """Publish envelopes from another bus in the given order, with a null ``chunk_no``."""
        with scratch_scope():
            numbered_df = with_row_number(envelopes_df, order_by, "place")
            self._append(
                numbered_df.withColumn("chunk_no", lit(None).cast(LONG)), batch
            )

    def _append(self, numbered_df: DataFrame, batch: int | None) -> None:
        self._messages.append(
            numbered_df.withColumn("position", col("place") + self.end()), batch
        )

    def end(self) -> int:
        """Return the position of the last message, or 0 if the topic is empty."""
        return self._messages.greatest("position") or 0

    def pull(self, after_offset: int, end_offset: int) -> DataFrame:
        """Return the envelopes with ``after_offset < position <= end_offset``."""
        pending_df = self._messages.read_beyond("position", after_offset)
        return pending_df.filter(col("position").between(after_offset + 1, end_offset))


def envelopes_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to envelopes, so Kafka can replace a file-backed topic."""
    message = struct(
        to_base64(col("value")).alias("data"),
        col("timestamp").alias("publish_time"),
        col("key").cast("string").alias("ordering_key"),
    )
    ack_id = concat_ws("-", "topic", "partition", "offset")
    return kafka_df.select(ack_id.alias("ack_id"), message.alias("message"))


@dataclass(frozen=True)
class BrokerTopic:
    """A topic on Kafka, or on any message bus whose Spark connector has the same schema.

    Delivery is at-least-once: a retry resends its messages, and the landing step deduplicates them.
    """

    spark: SparkSession
    name: str
    connector: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish_messages(
        self,
        records_df: DataFrame,
        batch: int | None = None,
        published_at: Instant | None = None,
        together: Sequence[str] = (),
    ) -> None:
        """Publish one message per record. The broker assigns offsets and timestamps.

        Records with equal values in the ``together`` columns go to one partition, in log order.
        """
        if together:
            records_df = records_df.repartition(*together).sortWithinPartitions(
                *RECORD.names
            )
        key = to_json(struct(*together)) if together else lit(None)
        messages_df = encode_orders(records_df).select(
            key.cast("binary"), unbase64("data")
        )
        writer = (
            messages_df.toDF("key", "value").write.format(self.connector).mode("append")
        )
        writer.options(**self.options, topic=self.name).save()

    def read_messages(self, max_messages: int | None = None) -> DataFrame:
        """Stream envelopes from the earliest offset, at most ``max_messages`` per micro-batch."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        if max_messages is not None:
            options["maxOffsetsPerTrigger"] = max_messages
        reader = self.spark.readStream.format(self.connector).options(**options)
        reader = reader.schema(_KAFKA_SCHEMA) if "path" in options else reader
        return envelopes_from_kafka(reader.load())
