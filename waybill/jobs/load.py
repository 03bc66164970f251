"""Load rows from the landing table into the curated store."""

from pyspark.sql import DataFrame

from waybill.functions.times import Instant
from waybill.operators.curation import curate_orders
from waybill.operators.increments import in_range, filter_time_range
from waybill.storage.cursor import Cursor, Increment
from waybill.storage.sinks import AppendOnlyStore, CuratedStore

BACKFILL_TIME_COLUMNS = ("publish_time", "load_timestamp")


def load_increment(
    landing: DataFrame, store: CuratedStore | AppendOnlyStore, cursor: Cursor
) -> Increment | None:
    """Curate the rows after the cursor, write them to both sinks, and advance the cursor.

    Returns the loaded range, or None if there was nothing to load.
    """
    increment = cursor.claim(landing, "load_timestamp")
    if increment:
        rows = filter_time_range(
            landing, increment.since, increment.until, "load_timestamp"
        )
        store.write_fanout(curate_orders(rows), increment.run_no, increment)
        cursor.commit(increment)
    else:
        store.declare(curate_orders(landing))
    return increment


def run_incremental_load(
    landing: DataFrame, store: CuratedStore | AppendOnlyStore, cursor: Cursor
) -> Increment | None:
    """Resume any interrupted run, load new rows, and return the last loaded range."""
    resumed = cursor.interrupted() and load_increment(landing, store, cursor)
    return load_increment(landing, store, cursor) or resumed


def backfill_range(
    landing: DataFrame,
    store: CuratedStore,
    since: Instant,
    until: Instant,
    clock: str = "publish_time",
    loaded_until: Instant | None = None,
) -> None:
    """Reprocess a historical time range and overwrite its rows in the store.

    ``clock`` is the timestamp column that the range applies to. Only the affected load dates are
    rewritten, and no cursor is advanced. Rows that the scheduled load has not reached are also
    written, unless ``loaded_until`` excludes them. Either way, that load will not duplicate them.
    """
    if clock not in BACKFILL_TIME_COLUMNS:
        raise ValueError(f"clock must be one of {BACKFILL_TIME_COLUMNS}, not {clock!r}")
    landing = filter_time_range(landing, None, loaded_until, "load_timestamp")
    predicate = in_range(clock, since, until)
    store.replace_where(predicate, curate_orders(landing.filter(predicate)))
