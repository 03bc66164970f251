"""Consume a topic in fixed-size pulls and record the outcome of each message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from waybill.jobs.land import Landing, append_landing
from waybill.operators.messages import flatten_messages
from waybill.schemas import INT, LONG, RECORD_KEY, TEXT, build_schema
from waybill.scratch import materialize, scratch_scope
from waybill.sources.topic import OrderedTopic
from waybill.storage.journal import WriteAheadLog
from waybill.storage.tables import BatchTable, StagedBatches


class TopicConsumer:
    """Consumer of an ordered topic that records every message's outcome in ``receipts``.

    The outcome is landed, rejected, or repeat (the key already landed or is earlier in the topic).
    """

    RECEIPT = build_schema(
        position=LONG,
        chunk_no=LONG,
        pull_no=LONG,
        order_id=TEXT,
        order_item_id=INT,
        payment_sequential=INT,
        outcome=TEXT,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.receipts = BatchTable(spark, f"{path}/receipts", self.RECEIPT)
        self._pulls = WriteAheadLog(spark, f"{path}/pulls")

    def run(
        self,
        topic: OrderedTopic,
        landing: Landing,
        pull_size: int = 10_000,
        read_ahead: int = 500,
    ) -> None:
        """Land all pending messages. An interrupted pull is retried with the same messages.

        Up to ``read_ahead`` pulls are decoded together and share one scan of the existing keys.
        Each pull is then written and committed separately, in order.
        """
        if pull_size < 1 or read_ahead < 1:
            raise ValueError("pull_size and read_ahead must be at least 1")
        if interrupted := self._pulls.interrupted():
            self._land(
                interrupted, self._pulls.plan(interrupted)["through"], topic, landing
            )
        last_pull = self._pulls.last_begun()
        end = topic.end()
        stride = pull_size * read_ahead
        for offset in range(
            self._pulls.plan(last_pull)["through"] if last_pull else 0, end, stride
        ):
            first = self._pulls.last_begun() + 1
            self._begin(first, offset, min(offset + pull_size, end), landing)
            self._land(first, min(offset + stride, end), topic, landing)

    def _begin(self, pull_no: int, start: int, end: int, landing: Landing) -> None:
        plan = {"after": start, "through": end, "last_id": landing.last_id()}
        self._pulls.begin(pull_no, plan)

    @scratch_scope()
    def _land(
        self, first: int, end: int, topic: OrderedTopic, landing: Landing
    ) -> None:
        """Land the started pull ``first``, then pulls of the same size up to position ``end``."""
        plan = self._pulls.plan(first)
        start = plan["after"]
        pull_size = plan["through"] - plan["after"]
        envelopes = topic.pull(start, end).withColumn(
            "pull_no", expr(f"{first} + (position - {start} - 1) DIV {pull_size}")
        )
        new_rows, receipts = self._draft(envelopes, first, landing)
        for pull_no, offset in enumerate(range(start, end, pull_size), first):
            if pull_no > first:
                self._begin(pull_no, offset, min(offset + pull_size, end), landing)
            if pull_no in new_rows.written:
                landing.add(new_rows.written[pull_no])
            self.receipts.append(receipts.written[pull_no], pull_no)
            self._pulls.finish(pull_no)

    def _draft(
        self, envelopes: DataFrame, first: int, landing: Landing
    ) -> tuple[StagedBatches, StagedBatches]:
        """Store rejected messages and stage each pull's new rows and receipts for a later commit."""
        new_rows = StagedBatches(landing.records, "pull_no")
        receipts = StagedBatches(self.receipts, "pull_no")
        rejected_payload = when(isnotnull("reason"), col("data"))
        messages = materialize(
            flatten_messages(envelopes).withColumn("data", rejected_payload)
        )
        # A load may advance its cursor between pulls, so load timestamps must increase per pull.
        loaded_at = timestamp_micros(
            unix_micros("load_timestamp") + col("pull_no") - first
        )
        append_landing(
            messages,
            landing,
            prefer=["position"],
            id_order=["pull_no", "ack_id"],
            store=lambda df: new_rows.write(df.withColumn("load_timestamp", loaded_at)),
        )
        # Rows written by an interrupted attempt at the first pull also count as landed.
        committed = landing.records.read_beyond(
            "id", self._pulls.plan(first)["last_id"]
        )
        landed = new_rows.read().unionByName(
            committed.withColumn("pull_no", lit(first))
        )
        join_keys = ["pull_no", "ack_id"]
        joined = messages.join(landed.select(*join_keys, "id"), join_keys, "left")
        outcome = (
            "if(reason IS NOT NULL, 'rejected', if(id IS NULL, 'repeat', 'landed'))"
        )
        key_columns = {name: when(isnull("reason"), col(name)) for name in RECORD_KEY}
        receipts.write(joined.withColumns(key_columns | {"outcome": expr(outcome)}))
        return new_rows, receipts
