"""Running array code inside Spark's tasks, on a bounded number of bytes at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from waybill.folder import ScratchFolder
from waybill.scratch import get_shared_root

SLICE_BYTES = 4 << 20
# Spark buffers each batch on both sides, outside the heap. This size makes two slices.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

# The columns of a result in the order of its schema, each as an array or a list.
Columns = Sequence[Iterable]
Batches = Iterator[pa.RecordBatch]

_shipped_to: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Let the executors import this library. If it runs from an archive, they already can."""
    package = Path(__file__).resolve().parents[1]
    application = spark.sparkContext.applicationId
    if application in _shipped_to or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder = ScratchFolder(spark, get_shared_root(spark), "code")
    name = f"{Path(folder.path).name}.zip"
    folder.write_bytes(name, content.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")
    _shipped_to.add(application)


def _prepare_session(spark: SparkSession) -> None:
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def split_by_size(rows, limit: int = SLICE_BYTES) -> Iterator:
    """Halve an Arrow array or batch until each part is within the limit or is a single row."""
    if len(rows) > 1 and rows.nbytes > limit:
        yield from split_by_size(rows[: len(rows) // 2], limit)
        yield from split_by_size(rows[len(rows) // 2 :], limit)
    elif len(rows):
        yield rows
        # Workers outlive their tasks, and would otherwise hold on to their peak memory.
        pa.default_memory_pool().release_unused()


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """A table as one batch, whose columns are plain arrays."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    layout = to_arrow_schema(DataType.fromDDL(schema))

    def make(columns: Columns) -> pa.RecordBatch:
        typed = zip(columns, layout.types, strict=True)
        return pa.record_batch(
            [pa.array(column, kind) for column, kind in typed], layout
        )

    return make


def sliced(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    return (part for batch in batches for part in split_by_size(batch, limit))


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    cut: Callable[[Batches], Iterable] = sliced,
) -> DataFrame:
    """Turn each slice of rows into any number of rows. ``cut`` may choose the slices itself."""
    _prepare_session(rows.sparkSession)
    make = _make_batch_builder(schema)

    def run(batches):
        return (make(function(part)) for part in cut(batches))

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def reduce_slices(
    rows: DataFrame, function: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Reduce all the slices of each task to one summary, whose size the caller must bound."""
    return map_slices(rows, function, schema, lambda batches: [sliced(batches)])


def map_groups(
    groups: GroupedData, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Turn each group into any number of rows. The caller must have bounded the groups' size."""
    _prepare_session(groups.session)
    make = _make_batch_builder(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([make(function(to_record_batch(group)))])

    run.__name__ = function.__name__
    return groups.applyInArrow(run, schema)


def map_cogroups(
    left: GroupedData, right: GroupedData, function: Callable[..., Columns], schema: str
) -> DataFrame:
    """Like map_groups, for the two groups that share each key."""
    _prepare_session(left.session)
    make = _make_batch_builder(schema)

    def run(first, second):
        return pa.Table.from_batches(
            [make(function(to_record_batch(first), to_record_batch(second)))]
        )

    run.__name__ = function.__name__
    return left.cogroup(right).applyInArrow(run, schema)


def map_values(
    spark: SparkSession,
    values: Column,
    function: Callable[[pa.Array], Iterable],
    data_type: str,
) -> Column:
    """A column computed from another, slice by slice."""
    _prepare_session(spark)
    kind = to_arrow_type(DataType.fromDDL(data_type))

    def run(batch: pa.Array) -> pa.Array:
        parts = [pa.array(function(part), kind) for part in split_by_size(batch)]
        return pa.concat_arrays(parts or [pa.array([], kind)])

    run.__name__ = function.__name__
    return arrow_udf(run, data_type)(values)
