"""Incremental reads of an append-only table. Time ranges are start-exclusive and end-inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from waybill.functions.times import Instant, instant
from waybill.operators.joins import find_hot_keys, anti_join
from waybill.schemas import RECORD_KEY


def in_range(time_column: str, since: Instant | None, until: Instant | None) -> Column:
    """Build ``since < time_column <= until`` for predicate pushdown. None means unbounded."""
    after_start = lit(True) if since is None else col(time_column) > instant(since)
    return (
        after_start
        if until is None
        else after_start & (col(time_column) <= instant(until))
    )


def filter_time_range(
    df: DataFrame,
    since: Instant | None,
    until: Instant | None,
    time_column: str = "log_time",
) -> DataFrame:
    """Return the rows in ``(since, until]``. Adjacent ranges have no overlaps or gaps."""
    return df.filter(in_range(time_column, since, until))


def rows_after(df: DataFrame, time_column: str, since: Instant) -> DataFrame:
    """Return the rows strictly after the ``since`` cursor."""
    return filter_time_range(df, since, None, time_column)


def has_new_rows(df: DataFrame, time_column: str, since: Instant) -> DataFrame:
    """Check whether any row is newer than the cursor. Each task stops at its first match."""
    first_new_df = rows_after(df, time_column, since).select(time_column).limit(1)
    return first_new_df.agg((count("*") > 0).alias("has_new_rows"))


def high_water_mark(df: DataFrame, time_column: str) -> DataFrame:
    """Return the maximum timestamp, which becomes the cursor once the rows are processed."""
    return df.agg(F.max(time_column).alias("high_water_mark"))


def compute_cursor_backlog(
    df: DataFrame, time_columns: Sequence[str], cursors: Sequence[Instant]
) -> DataFrame:
    """Compute the pending row count and next cursor per time column and cursor in a single scan."""

    def build_backlog(time_column: str, cursor: Column) -> Column:
        new_row_count = count_if(col(time_column) > cursor)
        return struct(
            lit(time_column).alias("clock"),
            cursor.alias("cursor_at"),
            (new_row_count > 0).alias("has_new_rows"),
            new_row_count.alias("new_rows"),
            greatest(F.max(time_column), cursor).alias("next_cursor"),
        )

    backlogs = [
        build_backlog(column, instant(cursor))
        for column in time_columns
        for cursor in cursors
    ]
    return df.agg(array(*backlogs).alias("backlogs")).select(inline("backlogs"))


def find_missed_rows(
    source_df: DataFrame,
    loaded_df: DataFrame,
    cursor: Instant,
    keys: Sequence[str] = RECORD_KEY,
    time_column: str = "log_time",
) -> DataFrame:
    """Return source rows at or before the cursor whose keys were never loaded."""
    expected_df = filter_time_range(source_df, None, cursor, time_column)
    return anti_join(
        expected_df,
        loaded_df.select(*keys).distinct(),
        keys,
        find_hot_keys(expected_df, keys),
    )
