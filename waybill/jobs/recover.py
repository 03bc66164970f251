"""Recover log rows that the collector's cursor skipped."""

from pyspark.sql import DataFrame

from waybill.functions.times import Instant
from waybill.jobs.land import Landing, append_landing
from waybill.operators.increments import find_missed_rows
from waybill.operators.messages import log_sort_order, flatten_messages, to_envelopes
from waybill.operators.rejects import split_invalid
from waybill.scratch import materialize


def recover_missed_rows(log: DataFrame, landing: Landing, cursor: Instant) -> DataFrame:
    """Land the valid records at or before the cursor whose keys never landed, and return them.

    They are encoded and decoded as usual but bypass the topic, whose batches are owned by the
    collector. Their load timestamp is the current time, so the next load picks them up.
    """
    valid, _ = split_invalid(find_missed_rows(log, landing.records.read(), cursor))
    envelopes = materialize(to_envelopes(valid))
    return append_landing(flatten_messages(envelopes), landing, prefer=log_sort_order())
