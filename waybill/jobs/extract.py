"""Load order extracts into the order log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from waybill.functions.times import Instant, to_utc_or_now
from waybill.operators.csv_lines import IS_DATA_LINE, join_quoted_lines
from waybill.operators.extract import (
    parse_order_fields,
    with_arrival_timestamp,
    cast_order_fields,
)
from waybill.operators.rejects import split_rejects
from waybill.schemas import RECORD, REJECTED_LINE_SCHEMA
from waybill.scratch import cached, materialize, scratch_scope
from waybill.storage.journal import WriteAheadLog
from waybill.storage.tables import BatchTable


@dataclass(frozen=True)
class OrderLog:
    """The append-only log of order records, with a table of rejected extract lines."""

    records: BatchTable
    rejects: BatchTable
    loads: WriteAheadLog

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "OrderLog":
        """Open the log at ``path``. It is created on the first load."""
        return cls(
            BatchTable(spark, f"{path}/records", RECORD, tracked=["log_time"]),
            BatchTable(spark, f"{path}/rejects", REJECTED_LINE_SCHEMA),
            WriteAheadLog(spark, f"{path}/loads"),
        )


@dataclass(frozen=True)
class ExtractLineCounts:
    """An extract's line counts by outcome. Headers and empty lines count as skipped."""

    accepted: int
    rejected: int
    skipped: int


@scratch_scope()
def append_order_log(
    lines: DataFrame,
    log: OrderLog,
    log_time: Instant | None = None,
    multiline: bool = False,
) -> ExtractLineCounts:
    """Parse, cast and timestamp extract lines, append them to the log, and store the rejects.

    ``log_time``, in whole seconds, identifies the load. Rerunning a load is idempotent. Different
    content with the same log time raises ValueError, since the collector's cursor may already have
    passed it. With ``multiline``, quoted fields may contain line breaks, and each record is counted
    once, as its first line.
    """
    if multiline:
        lines = materialize(join_quoted_lines(lines))
    log_time = to_utc_or_now(log_time)
    load_id = int(log_time.timestamp())
    stats = lines.selectExpr(
        "count(*) AS lines",
        f"count_if({IS_DATA_LINE}) AS data_lines",
        "string(sum(CAST(xxhash64(line_no, line_text) AS decimal(28, 0)))) AS checksum",
    ).first()
    if not log.loads.is_begun(load_id):
        log.loads.begin(load_id, stats.checksum)
    elif log.loads.plan(load_id) != stats.checksum:
        raise ValueError(
            f"another extract has been loaded under the log time {log_time}"
        )

    if not log.loads.is_finished(load_id):
        parsed = cast_order_fields(parse_order_fields(lines))
        parsed = parsed.withColumn(
            "line_text", when(isnotnull("reason"), col("line_text"))
        )
        with cached(parsed):
            accepted, rejected = split_rejects(parsed)
            log.rejects.append(rejected, load_id)
            log.records.append(
                with_arrival_timestamp(accepted, "log_time", log_time, "second"),
                load_id,
            )
        log.loads.finish(load_id)
    num_rejected = log.rejects.read([load_id]).count()
    return ExtractLineCounts(
        stats.data_lines - num_rejected, num_rejected, stats.lines - stats.data_lines
    )
