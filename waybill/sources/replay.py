"""Replay a stored table through an incremental job to backfill or rebuild its state."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    percentile_approx,
    sort_array,
    timestamp_micros,
    unix_micros,
)

from waybill.folder import Folder
from waybill.storage.tables import BatchTable

PERIODS = 3
# Small row groups let multiple tasks read a time slice in parallel, even if it is a single file.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def _compute_slice_boundaries(
    df: DataFrame, time_col: str, num_slices: int
) -> list[int]:
    """Return the upper bound, in epoch microseconds, of every time slice except the last."""
    fractions = [i / num_slices for i in range(1, num_slices + 1)]
    quantiles = df.agg(
        percentile_approx(unix_micros(time_col), fractions, 100)
    ).first()[0]
    return (quantiles or [0] * num_slices)[:-1]


def _split_at_boundaries(
    df: DataFrame, time_col: str, boundaries: list[int]
) -> list[DataFrame]:
    timestamp = col(time_col)
    within_bound = [
        lit(False),
        *[timestamp <= timestamp_micros(lit(b)) for b in boundaries],
    ]
    slices = [
        df.filter(~previous & current) for previous, current in pairwise(within_bound)
    ]
    return [*slices, df.filter(~within_bound[-1] | timestamp.isNull())]


def split_by_time(
    df: DataFrame, time_col: str, num_slices: int = PERIODS
) -> list[DataFrame]:
    """Split a DataFrame into ``num_slices`` consecutive time slices with similar row counts.

    Rows with equal timestamps stay in the same slice, and null timestamps go in the last slice.
    """
    return _split_at_boundaries(
        df, time_col, _compute_slice_boundaries(df, time_col, num_slices)
    )


def split_by_day(df: DataFrame, time_col: str) -> list[DataFrame]:
    """Split a DataFrame into daily slices. Rows at exactly midnight belong to the preceding day."""
    day_end = expr(
        f"unix_micros({time_col}) + pmod(-unix_micros({time_col}), 86400000000)"
    )
    return _split_at_boundaries(
        df, time_col, df.agg(sort_array(collect_set(day_end))).first()[0][:-1]
    )


def replay_as_stream(
    df: DataFrame, time_col: str, path: str, num_slices: int = PERIODS
) -> Iterator[DataFrame]:
    """Append time slices to a staging table, yielding its streaming DataFrame after each one.

    Slices that were already written are not rewritten, so a replay can be resumed.
    """
    options = {"parquet.block.size": str(ROW_GROUP_BYTES)}
    staging_table = BatchTable(
        df.sparkSession, f"{path}/periods", df.schema, options=options
    )
    metadata_dir = Folder(df.sparkSession, path)
    if not metadata_dir.exists("cuts.json"):
        metadata_dir.write_json(
            "cuts.json", _compute_slice_boundaries(df, time_col, num_slices)
        )
    stream = staging_table.stream()
    for batch_id, batch_df in enumerate(
        _split_at_boundaries(df, time_col, metadata_dir.read_json("cuts.json"))
    ):
        staging_table.append(batch_df, batch_id)
        yield stream
