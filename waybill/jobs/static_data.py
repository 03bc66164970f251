"""Refresh the published dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from waybill.scratch import materialize
from waybill.storage.tables import SnapshotTable


def compare_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row of either revision with old_rows, new_rows and change_type."""
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    counts = combined.groupBy(*new.columns).agg(
        count_if(~col("_is_new")).alias("old_rows"),
        count_if("_is_new").alias("new_rows"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(col("old_rows") == col("new_rows"), "kept")
        .otherwise("recounted")
    )
    return counts.withColumn("change_type", change_type)


def refresh_dimension(revision: DataFrame, target: SnapshotTable) -> DataFrame:
    """Republish a table only if the revision's content differs, and return the comparison."""
    is_initial_load = target.version() is None
    current = revision.limit(0) if is_initial_load else target.read()
    changes = materialize(compare_revisions(current, revision))
    if is_initial_load or not changes.filter("change_type != 'kept'").isEmpty():
        target.replace(revision)
    return changes
