"""Helpers for CPU-bound per-row operations, such as parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, spark_partition_id

from waybill.sizes import estimate_size_bytes, count_input_files

# On-disk input sizes: the minimum that justifies a task, and the size at which Spark splits input.
MIN_TASK_BYTES = 128 * 1024
MAX_TASK_BYTES = 128 * 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Repartition input with low read parallelism. Any other input is not shuffled.

    A gzipped file or a single row group is read by one task, which would then do all the work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < count_input_files(df) < num_cores:
        return df
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(size_bytes // MIN_TASK_BYTES, num_cores)
    if target_partitions < 2 or size_bytes > num_cores * MAX_TASK_BYTES:
        return df
    input_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if 2 * input_partitions <= target_partitions
        else df
    )


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, ensuring Spark evaluates it once per row.

    The optimizer inlines a regular column's expression into every downstream filter that uses it.
    Wrapping it in a generator, here a single-element ``explode``, prevents that.
    """
    return df.withColumn(name, explode(array(expr)))
