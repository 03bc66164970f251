"""Folder-backed tables with three write modes: append, full overwrite, and upsert by key."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.types import StructType

from waybill.folder import Folder
from waybill.functions.times import EPOCH, Instant, to_microseconds, to_utc
from waybill.operators.increments import rows_after
from waybill.operators.joins import prefiltered_semi_join, lookup_join
from waybill.operators.keys import latest_per_key
from waybill.schemas import INT, LONG, TIME, build_schema, get_column_types
from waybill.scratch import eager_shuffle_cleanup, create_scratch_dir

BATCH_ID_COL = "batch_id"
SLOT_COL = "slot"
_DRAFT_NO_COL = "draft_no"
_LIVE = "batches"
_ARCHIVE = "_archive"
_DRAFTS = "_drafts"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class StagedBatch:
    """A written but uncommitted batch, with the maximum value of each tracked column."""

    folder: str
    greatest: dict[str, int]


class BatchTable:
    """An append-only table with one subfolder per batch ID.

    Each batch is staged and then renamed into place, so jobs and streams see it atomically.
    Rewriting a committed batch is a no-op, so retries never duplicate rows.

    Each commit log entry records the running maximum of the ``tracked`` columns, which must be
    timestamps or integers. Readers use these statistics to find the batches past their cursor
    without listing or opening older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        tracked: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{self._folder.path}/_commits")
        self._format = file_format
        self._options = dict(options or {})
        self._tracked = tracked

    def _home(self, batch: int) -> str | None:
        candidates = (
            f"{subdir}/{BATCH_ID_COL}={batch}" for subdir in (_LIVE, _ARCHIVE)
        )
        return next(filter(self._folder.exists, candidates), None)

    def _notes(self) -> Iterator[dict]:
        """Yield commit log entries, newest first, skipping writes interrupted before the rename."""
        entries = (
            self._commits.read_json(f"{n}.json")
            for n in range(self.last_commit(), 0, -1)
        )
        return (entry for entry in entries if self.has(entry["batch"]))

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(self.schema)
            .options(**self._options)
        )
        return reader.load([f"{self._folder.path}/{folder}" for folder in folders])

    def _shelved(self, subdir: str) -> dict[int, str]:
        return {
            n: f"{subdir}/{BATCH_ID_COL}={n}"
            for n in self._folder.numbers(f"{subdir}/{BATCH_ID_COL}=", "")
        }

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._shelved(_LIVE) | self._shelved(_ARCHIVE))

    def has(self, batch: int) -> bool:
        return self._home(batch) is not None

    def last_commit(self) -> int:
        """Return the latest commit number, counted from 1 in write order regardless of batch ID."""
        return self._commits.last_number(".json")

    def batch_of(self, commit: int) -> int:
        return self._commits.read_json(f"{commit}.json")["batch"]

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a tracked column or batch_id. Timestamps are in microseconds."""
        return next(self._notes(), {"so_far": {}})["so_far"].get(column)

    def next_batch(self) -> int:
        last_batch = self.greatest(BATCH_ID_COL)
        return 0 if last_batch is None else last_batch + 1

    def append(
        self, data: DataFrame | StagedBatch, batch: int | None = None, **options
    ) -> int:
        """Commit a DataFrame or staged batch and return its batch ID, which defaults to the next.

        Empty batches are not committed if the table has tracked columns.
        """
        batch = self.next_batch() if batch is None else batch
        if self.has(batch):
            return batch
        staged = (
            data
            if isinstance(data, StagedBatch)
            else self._draft(data, batch, **options)
        )
        batch_max = staged.greatest
        if batch_max or not self._tracked:
            prev_max = next(self._notes(), {"so_far": {}})["so_far"]
            new_max = {
                key: max(n, prev_max.get(key, n))
                for key, n in (batch_max | {BATCH_ID_COL: batch}).items()
            }
            entry = {"batch": batch, "own": batch_max, "so_far": prev_max | new_max}
            self._commits.write_json(f"{self.last_commit() + 1}.json", entry)
            self._folder.move(staged.folder, f"{_LIVE}/{BATCH_ID_COL}={batch}")
        return batch

    def _draft(self, df: DataFrame, batch: int, **options) -> StagedBatch:
        folder = f"{_DRAFTS}/{batch}"
        writer = (
            df.select(*self.schema.names).write.format(self._format).mode("overwrite")
        )
        writer.options(**self._options, **options).save(f"{self._folder.path}/{folder}")
        return StagedBatch(folder, self._greatest_in(folder))

    def _maxima(self) -> list[Column]:
        dtypes = get_column_types(self.schema)
        columns = [
            unix_micros(name) if dtypes[name] == TIME else name
            for name in self._tracked
        ]
        return [F.max(column) for column in columns]

    def _by_column(self, maxima: Sequence[int | None]) -> dict[str, int]:
        return {
            name: value
            for name, value in zip(self._tracked, maxima)
            if value is not None
        }

    def _greatest_in(self, folder: str) -> dict[str, int]:
        if not self._tracked:
            return {}
        return self._by_column(self._load([folder]).agg(*self._maxima()).first())

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), skipping any that are not committed."""
        if batches is None:
            return self._load(
                [*(self._shelved(_LIVE) | self._shelved(_ARCHIVE)).values()]
            )
        return self._load([*filter(None, map(self._home, batches))])

    def read_beyond(self, column: str, value: int) -> DataFrame:
        """Read all rows of every batch in which a tracked column exceeds ``value``."""
        entries = takewhile(
            lambda entry: entry["so_far"].get(column, value) > value, self._notes()
        )
        batches = {
            entry["batch"]
            for entry in entries
            if entry["own"].get(column, value) > value
        }
        return self.read(sorted(batches))

    def read_after(self, time_col: str, since: Instant) -> DataFrame:
        """Read rows whose tracked ``time_col`` is after ``since``, without opening older batches."""
        return rows_after(
            self.read_beyond(time_col, to_microseconds(to_utc(since) - EPOCH)),
            time_col,
            since,
        )

    def existing(self) -> "BatchTable":
        """Return this table, raising if it is missing so a mistyped path is not read as empty."""
        if not self._folder.exists():
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        return self

    def archive(self, time_col: str, until: Instant) -> None:
        """Archive batches with no rows after ``until``. Streams do not read archived batches."""
        live_batches = self._shelved(_LIVE)
        cutoff = to_microseconds(to_utc(until) - EPOCH)
        for entry in takewhile(lambda _: live_batches, self._notes()):
            if (folder := live_batches.pop(entry["batch"], None)) and entry["own"][
                time_col
            ] <= cutoff:
                self._folder.move(folder, f"{_ARCHIVE}/{BATCH_ID_COL}={entry['batch']}")

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the committed batches, reading at most ``max_files`` new files per trigger."""
        live_folder = Folder(self.spark, f"{self._folder.path}/{_LIVE}")
        live_folder.create()
        reader = self.spark.readStream.format(self._format).schema(self.schema)
        reader = reader.options(**self._options, recursiveFileLookup=True)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.load(live_folder.path)


class StagedBatches:
    """Multiple batches staged in a single write, so committing each one runs no Spark job.

    One batch is staged per value of the integer column ``batch_col``. Batches that are still
    uncommitted when the enclosing scratch scope exits are deleted.
    """

    def __init__(self, table: BatchTable, batch_col: str):
        self._table = table
        self._by = batch_col
        self._path = create_scratch_dir(
            table.spark, "batches", f"{table._folder.path}/{_DRAFTS}"
        )
        self.written: dict[int, StagedBatch] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Stage all batches and return their rows, read back from storage."""
        table = self._table
        batched_df = df.select(*table.schema.names, col(self._by).alias(_DRAFT_NO_COL))
        writer = (
            batched_df.hint("rebalance", _DRAFT_NO_COL)
            .write.format(table._format)
            .mode("append")
        )
        with eager_shuffle_cleanup(df.sparkSession):
            writer.options(**table._options).partitionBy(_DRAFT_NO_COL).save(self._path)
        staged_df = self.read()
        staging_dir = self._path.removeprefix(f"{table._folder.path}/")
        stats_df = staged_df.groupBy(self._by).agg(count("*"), *table._maxima())
        for batch, _, *maxima in stats_df.collect():
            self.written[batch] = StagedBatch(
                f"{staging_dir}/{_DRAFT_NO_COL}={batch}", table._by_column(maxima)
            )
        return staged_df

    def read(self) -> DataFrame:
        """Read the uncommitted rows, including their ``batch_col`` value."""
        table = self._table
        reader = table.spark.read.format(table._format).options(**table._options)
        df = reader.schema(
            build_schema(**get_column_types(table.schema), **{_DRAFT_NO_COL: LONG})
        ).load(self._path)
        return df.withColumn(self._by, col(_DRAFT_NO_COL)).drop(_DRAFT_NO_COL)


class SnapshotTable:
    """A table that is fully overwritten while readers continue to see the previous version.

    Versions rotate through a fixed number of slots to bound storage. A version is published only
    after all its files are written, so an interrupted write leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str, slots: int = 3):
        self.spark = spark
        self.slots = slots
        self._path = str(path).rstrip("/")
        self._published = Folder(spark, f"{self._path}/versions")

    def version(self) -> int | None:
        """Return the current zero-based version, or None if none has been published."""
        next_version = self.next_version()
        return next_version - 1 if next_version else None

    def next_version(self) -> int:
        return self._published.last_number(".json", first=0) + 1

    def has(self, version: int) -> bool:
        return self._published.exists(f"{version}.json")

    def location(self, version: int) -> str:
        """Return the path of the plain Parquet folder for a recent version."""
        return f"{self._path}/{SLOT_COL}={version % self.slots}"

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish ``df`` as the given version (the next by default) and read it back."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                self.location(version), partitionBy=list(partition_by) or None
            )
            self._published.write_json(f"{version}.json", df.schema.jsonValue())
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a recent version, defaulting to the current one."""
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self._path}")
        return self.read_together([version]).drop(SLOT_COL)

    def read_together(self, versions: Sequence[int]) -> DataFrame:
        """Read several recent versions into one DataFrame that includes the slot column."""
        schema = StructType.fromJson(self._published.read_json(f"{versions[-1]}.json"))
        reader = self.spark.read.schema(
            build_schema(**get_column_types(schema), **{SLOT_COL: INT})
        )
        df = reader.option("basePath", self._path).parquet(
            *map(self.location, versions)
        )
        return df.select(*schema.names, SLOT_COL)


class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    A merge writes only the changed rows, and a read resolves each key to its latest batch. Every
    ``full_every``-th batch is a full snapshot, which bounds both read amplification and storage.
    Batch IDs are consecutive from 0. With ``unique=False``, a key may have several rows, which are
    replaced together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        unique: bool = True,
        full_every: int = 32,
    ):
        self._batches = SnapshotTable(spark, path, slots=2 * full_every)
        self._schema = schema
        self._key = list(key)
        self._unique = unique
        self._full_every = full_every

    def next_batch(self) -> int:
        return self._batches.next_version()

    def _in_force(self, last_batch: int) -> DataFrame:
        """Read the last full snapshot and its deltas. Among these, slots increase with batch ID."""
        return self._batches.read_together(
            range(last_batch - last_batch % self._full_every, last_batch + 1)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if self._unique:
            return latest_per_key(df, self._key, [SLOT_COL]).drop(SLOT_COL)
        latest_slots_df = df.groupBy(*self._key).agg(F.max(SLOT_COL).alias(SLOT_COL))
        return lookup_join(
            df, latest_slots_df, [*self._key, SLOT_COL], "inner", nulls_match=True
        ).drop(SLOT_COL)

    def read(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest rows, optionally limited to ``keys`` or to batches before ``before``."""
        last_batch = (self.next_batch() if before is None else before) - 1
        if last_batch < 0:
            return create_empty_df(self._batches.spark, self._schema)
        df = self._in_force(last_batch)
        if keys is not None:
            df = prefiltered_semi_join(df, keys, self._key)
        return self._newest(df) if last_batch % self._full_every else df.drop(SLOT_COL)

    def merge(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df``, replacing existing rows that have the same keys."""
        batch = self.next_batch() if batch is None else batch
        df = df.to(self._schema)
        if batch and batch % self._full_every == 0:
            updates_df = df.withColumn(SLOT_COL, lit(self._batches.slots))
            df = self._newest(self._in_force(batch - 1).unionByName(updates_df))
        self._batches.replace(df, batch)
