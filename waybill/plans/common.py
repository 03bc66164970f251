"""Default timestamps and workspace storage shared by the named queries."""

import atexit
import hashlib

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.functions.times import Instant
from waybill.scratch import create_scratch_dir
from waybill.storage.cursor import INITIAL_CURSOR, Cursor
from waybill.storage.sinks import CuratedStore
from waybill.storage.tables import BatchTable, SnapshotTable

# Queries use a fixed as-of timestamp so that results are reproducible.
AS_OF = "2024-03-15 00:00:00"
# The collector's cursor position at AS_OF, and the time the pending messages were pulled.
COLLECTOR_CURSOR = "2024-03-13 00:00:00"
PULLED_AT = "2024-03-15 12:00:00"


class Workspace:
    """Storage for a query's tables, cursors and checkpoints, in work_dir or a scratch directory."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(work_dir).rstrip("/") if work_dir else create_scratch_dir(spark, "work")
        )
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.warehouse_table = f"curated_orders_{digest[:16]}"
        if (
            not work_dir
            and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            atexit.register(self._forget_table)

    def _forget_table(self) -> None:
        """Drop the table from the persistent catalog, as its scratch files are deleted on exit."""
        if SparkContext._active_spark_context is self.spark.sparkContext:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.warehouse_table}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def curated_store(self) -> CuratedStore:
        return CuratedStore.under(
            self.spark, self.path("curated"), self.warehouse_table
        )

    def cursor(self, starts_at: Instant = INITIAL_CURSOR) -> Cursor:
        return Cursor(self.spark, self.path("cursor"), starts_at)

    def batches(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, self.path(name), schema)

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name))

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named snapshot table with df and read it back."""
        return self.snapshot(name).replace(df)
