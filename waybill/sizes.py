"""Inspect a DataFrame's size and inputs from its query plan, without executing it."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the estimated storage size. The planner overestimates when it lacks statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(df: DataFrame) -> int:
    """Count input files, avoiding ``DataFrame.inputFiles``, which fetches names one by one."""
    return len(df._jdf.inputFiles())


def reads_only_files(df: DataFrame) -> bool:
    """Return whether every leaf of the physical plan is a file scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    node_types = (
        leaves.apply(i).getClass().getSimpleName() for i in range(leaves.size())
    )
    return all(node_type == "FileSourceScanExec" for node_type in node_types)
