"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from waybill.folder import ScratchFolder
from waybill.session import setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty directory that lasts until the active scope (or the application) exits."""
    folder = ScratchFolder(spark, parent or get_shared_root(spark), label)
    if scope := _active_scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block so long-running jobs don't leak them."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as a write completes, since they are never read again."""
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def _write_and_reload(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, optionally in another session.

    This truncates the lineage and gives the planner accurate size statistics for deciding
    whether to broadcast the result.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, create_scratch_dir(spark, "rows"), spark)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = create_scratch_dir(rows.sparkSession, "rows")
        with scratch_scope():
            return _write_and_reload(
                operator(rows, *args, **kwargs), path, rows.sparkSession
            )

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
