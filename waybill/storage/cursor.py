"""Track an incremental job's position in its source."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import Instant, collect_timestamp, to_utc
from waybill.operators.increments import high_water_mark, filter_time_range
from waybill.storage.journal import WriteAheadLog

# Default cursor position before the first run.
INITIAL_CURSOR = datetime(2000, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Increment:
    """The time range processed by one run: ``since < timestamp <= until``."""

    run_no: int
    since: datetime
    until: datetime


class Cursor:
    """A durable cursor with microsecond precision that advances only when a run commits.

    A run claims its range before writing. If it is interrupted, the retry gets the same run number
    and range, even if new data has arrived, so it can replay the same writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, starts_at: Instant = INITIAL_CURSOR
    ):
        self._journal = WriteAheadLog(spark, path)
        self._start = to_utc(starts_at)

    def _increment(self, run_no: int) -> Increment:
        plan = self._journal.plan(run_no)
        return Increment(run_no, to_utc(plan["since"]), to_utc(plan["until"]))

    def runs(self) -> list[Increment]:
        """Return the committed runs, oldest first."""
        started_runs = range(1, self._journal.last_begun() + 1)
        return [
            self._increment(run_no)
            for run_no in started_runs
            if self._journal.is_finished(run_no)
        ]

    def position(self) -> datetime:
        """Return the committed high-water mark, or the start position if no run has committed."""
        run_no = self._journal.last_begun()
        if not run_no:
            return self._start
        last_run = self._increment(run_no)
        return last_run.until if self._journal.is_finished(run_no) else last_run.since

    def interrupted(self) -> Increment | None:
        """Return the range that was claimed but never committed, if any."""
        run_no = self._journal.interrupted()
        return None if run_no is None else self._increment(run_no)

    def claim(
        self, source_df: DataFrame, timestamp_col: str, now: Instant | None = None
    ) -> Increment | None:
        """Claim the next range to process, or return None if there is no new data.

        Rows with timestamps after ``now`` are deferred to a later run.
        """
        if uncommitted := self.interrupted():
            return uncommitted
        run_no = self._journal.last_begun() + 1
        since = self.position()
        until = collect_timestamp(
            high_water_mark(
                filter_time_range(source_df, since, now, timestamp_col), timestamp_col
            )
        )
        if until is None:
            return None
        self._journal.begin(
            run_no, {"since": since.isoformat(), "until": until.isoformat()}
        )
        return Increment(run_no, since, until)

    def commit(self, increment: Increment) -> None:
        """Advance the cursor to the end of a claimed range. Call after all its writes succeed."""
        self._journal.finish(increment.run_no)
