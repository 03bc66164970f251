"""Sinks for curated orders: a warehouse table and a Parquet folder, kept in sync.

Both are partitioned by load_date, and each row carries the batch_id of the load that wrote it.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sort_array, to_date

from waybill.folder import Folder
from waybill.functions.times import collect_timestamp, to_utc
from waybill.operators.increments import high_water_mark, in_range
from waybill.scratch import cached, materialize, scratch_scope
from waybill.session import setting
from waybill.sizes import reads_only_files
from waybill.storage.cursor import INITIAL_CURSOR, Increment
from waybill.storage.journal import WriteAheadLog
from waybill.storage.tables import BATCH_ID_COL

LOAD_DATE_COL = "load_date"
# The batch_id for rows written outside a scheduled load, such as by a backfill.
REBUILD_BATCH_ID = -1


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the load_date partition column."""
    return df.withColumn(LOAD_DATE_COL, to_date("load_timestamp"))


def _with_batch_metadata(curated_df: DataFrame, batch: int) -> DataFrame:
    return with_load_date(curated_df.withColumn(BATCH_ID_COL, lit(batch).cast("long")))


def _collect_load_dates(df: DataFrame) -> list[str]:
    return df.agg(sort_array(collect_set(col(LOAD_DATE_COL).cast("string")))).first()[0]


def _ensure_repeatable_read(df: DataFrame) -> AbstractContextManager:
    """Return a context in which repeated reads of ``df`` produce the same rows.

    A file-backed DataFrame retains its file listing, so rereading it is consistent and cheaper
    than caching. Any other source, such as a database, is cached so it is read only once.
    """
    return nullcontext() if reads_only_files(df) else cached(df)


def _is_retry(append_log: WriteAheadLog, batch: int, origin: Increment | str) -> bool:
    """Return whether the batch was already started, recording its origin if it is new.

    Raise ValueError if the batch ID was previously used with a different origin.
    """
    if isinstance(origin, Increment):
        origin = f"the load after {origin.since.isoformat()} up to {origin.until.isoformat()}"
    if not append_log.is_begun(batch):
        append_log.begin(batch, origin)
        return False
    if (recorded_origin := append_log.plan(batch)) != origin:
        raise ValueError(
            f"batch {batch} of this store came from {recorded_origin}, not from {origin}: "
            "a store must be fed by one cursor or checkpoint"
        )
    return True


class FolderSink:
    """A Parquet folder sink. Columns added later are read as null from older files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(LOAD_DATE_COL).parquet(self.path)

    def replace_days(self, df: DataFrame, emptied: Sequence[str] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and truncate those in ``emptied``."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(LOAD_DATE_COL).parquet(self.path)
        for load_date in emptied:
            df.drop(LOAD_DATE_COL).limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{LOAD_DATE_COL}={load_date}"
            )

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the stored rows. If ``like`` is given, use its schema and skip schema inference."""
        reader = (
            self.spark.read if like is None else self.spark.read.schema(like.schema)
        )
        return reader.parquet(self.path, mergeSchema=True)


class WarehouseSink:
    """A session catalog table that is created on first use and evolves to include new columns."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self._location = location and Folder(spark, location).uri()

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Create the table or add columns as needed, then align ``df`` to the table's schema."""
        if not self.spark.catalog.tableExists(self.name):
            self._create(df)
        table_df = self.spark.table(self.name)
        new_fields = [f for f in df.schema if f.name not in table_df.columns]
        if new_fields:
            columns_ddl = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
            df.sparkSession.catalog.refreshTable(self.name)
            table_df = self.spark.table(self.name)
        return df.to(table_df.schema)

    def _create(self, df: DataFrame) -> None:
        columns_ddl = df.schema.toNullable().toDDL()
        create_sql = f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet PARTITIONED BY ({LOAD_DATE_COL})"
        if not self._location:
            self.spark.sql(create_sql)
            return
        Folder(self.spark, self._location).create()
        self.spark.sql(f"{create_sql} LOCATION :location", {"location": self._location})
        # The catalog may not persist across sessions, so register any existing partitions.
        self.spark.catalog.recoverPartitions(self.name)

    def declare(self, df: DataFrame) -> None:
        """Ensure the table exists and has all the columns of ``df``."""
        self._aligned(df)

    def append(self, df: DataFrame) -> None:
        self._aligned(df).write.insertInto(self.name)

    def replace_days(self, df: DataFrame, emptied: Sequence[str] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and truncate those in ``emptied``."""
        df = self._aligned(df)
        with setting(
            df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            df.write.insertInto(self.name, overwrite=True)
        for load_date in emptied:
            target = f"{self.name} PARTITION ({LOAD_DATE_COL} = '{load_date}')"
            empty_df = df.drop(LOAD_DATE_COL).limit(0)
            df.sparkSession.sql(
                f"INSERT OVERWRITE {target} TABLE {{nothing}}", nothing=empty_df
            )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


@dataclass(frozen=True)
class ConnectorSink:
    """A sink for any external system Spark can read and append to, such as a cloud warehouse."""

    file_format: str
    options: Mapping[str, str] = field(repr=False)

    def append(self, df: DataFrame) -> None:
        df.write.format(self.file_format).options(**self.options).mode("append").save()

    def read(self, like: DataFrame) -> DataFrame:
        """Read rows in the schema of ``like``. Only file sources need an explicit read schema."""
        reader = like.sparkSession.read.format(self.file_format).options(**self.options)
        stored_df = (
            reader.schema(like.schema) if "path" in self.options else reader
        ).load()
        return stored_df.to(like.schema.toNullable())


class AppendOnlyStore:
    """A store backed by an append-only external warehouse and a Parquet folder.

    Warehouse writes cannot be rolled back, so a retry reads the batch's existing rows from each
    sink and appends only the missing ones.
    """

    def __init__(self, warehouse: ConnectorSink, folder: FolderSink, state: str):
        self.warehouse = warehouse
        self.folder = folder
        self._appends = WriteAheadLog(folder.spark, f"{state}/appends")

    def declare(self, curated_df: DataFrame) -> None:
        """Create the folder so it is readable. The warehouse is untouched until the first write."""
        Folder(curated_df.sparkSession, self.folder.path).create()

    def write_fanout(
        self, curated_df: DataFrame, batch: int, origin: Increment | str = ""
    ) -> None:
        """Append a batch to the warehouse, then the same rows to the folder."""
        is_retry = _is_retry(self._appends, batch, origin)
        if self._appends.is_finished(batch):
            return
        batch_df = _with_batch_metadata(curated_df, batch)
        with _ensure_repeatable_read(batch_df), scratch_scope():
            for sink in (self.warehouse, self.folder):
                sink.append(
                    self._missing(batch_df, batch, sink) if is_retry else batch_df
                )
        self._appends.finish(batch)

    @staticmethod
    def _missing(
        df: DataFrame, batch: int, sink: ConnectorSink | FolderSink
    ) -> DataFrame:
        # An empty append creates the sink if the interrupted run never wrote to it.
        sink.append(df.limit(0))
        written_df = sink.read(df).filter(
            (col(BATCH_ID_COL) == batch)
            & col(LOAD_DATE_COL).isin(*_collect_load_dates(df))
        )
        return materialize(df.exceptAll(written_df.select(*df.columns)))


class CuratedStore:
    """A store that writes each row to both sinks exactly once, even across failures and retries.

    No transaction spans both sinks, so recovery relies on write-ahead logs under ``state``.
    Only one job may write at a time.
    """

    def __init__(self, warehouse: WarehouseSink, folder: FolderSink, state: str):
        self.warehouse = warehouse
        self.folder = folder
        self._spark = warehouse.spark
        self._appends = WriteAheadLog(self._spark, f"{state}/appends")
        self._rewrites = WriteAheadLog(self._spark, f"{state}/rewrites")
        self._backfills = WriteAheadLog(self._spark, f"{state}/backfills")
        self._staging = f"{state}/staged_rows"

    @classmethod
    def under(cls, spark: SparkSession, root: str, table_name: str) -> "CuratedStore":
        """Create a store with both sinks and its state under one root directory."""
        warehouse = WarehouseSink(spark, table_name, f"{root}/warehouse")
        return cls(warehouse, FolderSink(spark, f"{root}/parquet"), f"{root}/state")

    def warehouse_rows(self) -> DataFrame:
        """Read the curated rows from the warehouse table, without storage metadata columns."""
        return self.warehouse.read().drop(BATCH_ID_COL, LOAD_DATE_COL)

    def folder_rows(self) -> DataFrame:
        """Read the curated rows from the Parquet folder, without storage metadata columns."""
        return self.folder.read(like=self.warehouse.read()).drop(
            BATCH_ID_COL, LOAD_DATE_COL
        )

    def declare(self, curated_df: DataFrame) -> None:
        """Initialize both sinks to be readable with the curated schema before the first write."""
        self.warehouse.declare(_with_batch_metadata(curated_df, REBUILD_BATCH_ID))
        Folder(self._spark, self.folder.path).create()

    def write_fanout(
        self, curated_df: DataFrame, batch: int, origin: Increment | str = ""
    ) -> None:
        """Append a batch to the warehouse, then the same rows to the folder.

        ``origin`` is the load's time range or the stream's name. An incremental load replaces any
        previously backfilled rows in its range.
        """
        is_retry = _is_retry(self._appends, batch, origin)
        if self._appends.is_finished(batch):
            return
        self._finish_rewrite()
        batch_df = _with_batch_metadata(curated_df, batch)
        with _ensure_repeatable_read(batch_df):
            if (
                isinstance(origin, Increment)
                and origin.since < self._backfilled_until()
            ):
                self._replace(
                    in_range("load_timestamp", origin.since, origin.until), batch_df
                )
            elif is_retry:
                self._replace(col(BATCH_ID_COL) == batch, batch_df)
            else:
                self.warehouse.append(batch_df)
                self.folder.append(batch_df)
        self._appends.finish(batch)

    def _backfilled_until(self) -> datetime:
        last_step = self._backfills.last_begun()
        return to_utc(self._backfills.plan(last_step)) if last_step else INITIAL_CURSOR

    def replace_where(self, condition: Column, curated_df: DataFrame) -> None:
        """Replace the stored rows that match ``condition`` with ``curated_df``."""
        self._finish_rewrite()
        with _ensure_repeatable_read(curated_df):
            max_timestamp = collect_timestamp(
                high_water_mark(curated_df, "load_timestamp")
            )
            if max_timestamp and max_timestamp > self._backfilled_until():
                self._backfills.begin(
                    self._backfills.last_begun() + 1, max_timestamp.isoformat()
                )
            self._replace(condition, _with_batch_metadata(curated_df, REBUILD_BATCH_ID))

    def replace_all(self, curated_df: DataFrame) -> None:
        """Overwrite both sinks with ``curated_df``. Staging is skipped for a new store."""
        if (
            self._appends.is_begun(REBUILD_BATCH_ID)
            or Folder(self._spark, self.folder.path).exists()
        ):
            self.replace_where(lit(True), curated_df)
        else:
            self.write_fanout(curated_df, REBUILD_BATCH_ID)

    def replace_days(self, load_dates: Sequence[str], curated_df: DataFrame) -> None:
        """Overwrite the given date partitions with the matching rows from ``curated_df``."""
        self._finish_rewrite()
        self._rewrite(
            load_dates,
            _with_batch_metadata(curated_df, REBUILD_BATCH_ID).filter(
                col(LOAD_DATE_COL).isin(*load_dates)
            ),
        )

    def _replace(self, condition: Column, df: DataFrame) -> None:
        self.warehouse.declare(df)
        stored_df = self.warehouse.read()
        load_dates = _collect_load_dates(
            stored_df.filter(condition)
            .select(LOAD_DATE_COL)
            .union(df.select(LOAD_DATE_COL))
        )
        retained_df = stored_df.filter(
            col(LOAD_DATE_COL).isin(*load_dates) & ~condition.eqNullSafe(True)
        )
        self._rewrite(load_dates, retained_df.unionByName(df, allowMissingColumns=True))

    def _rewrite(self, load_dates: Sequence[str], df: DataFrame) -> None:
        """Rewrite whole partitions, staging the data first because the overwrite is not atomic."""
        if load_dates:
            df.write.mode("overwrite").parquet(self._staging)
            self._rewrites.begin(self._rewrites.last_begun() + 1, list(load_dates))
            self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        if step := self._rewrites.interrupted():
            staged_df = self._spark.read.parquet(self._staging)
            dates_to_truncate = sorted(
                set(self._rewrites.plan(step)) - set(_collect_load_dates(staged_df))
            )
            self.warehouse.replace_days(staged_df, dates_to_truncate)
            self.folder.replace_days(staged_df, dates_to_truncate)
            self._rewrites.finish(step)
