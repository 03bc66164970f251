"""Maintenance jobs for the curated store: compaction and repair."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit
from pyspark.sql.types import AtomicType

from waybill.functions.times import month_start
from waybill.schemas import PURCHASED_AT
from waybill.scratch import materialize
from waybill.storage.sinks import LOAD_DATE_COL, CuratedStore, with_load_date
from waybill.storage.tables import SnapshotTable


def compact_by_month(curated: DataFrame, target: SnapshotTable) -> DataFrame:
    """Compact small increments into a snapshot partitioned by purchase_month, and return it.

    Rebalancing writes a small partition as one file and splits a large one into evenly sized files.
    The source increments are unchanged, and the snapshot becomes visible only once fully written.
    """
    with_month = curated.withColumn("purchase_month", month_start(PURCHASED_AT))
    rebalanced = with_month.hint("rebalance", "purchase_month")
    return target.replace(rebalanced, partition_by=["purchase_month"])


def _union_sinks(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, adding load_date and a sink column with each table's name."""
    tagged = [df.withColumn("sink", lit(name)) for name, df in tables.items()]
    return with_load_date(reduce(DataFrame.unionByName, tagged))


def _read_sinks(store: CuratedStore) -> dict[str, DataFrame]:
    return {"warehouse": store.warehouse_rows(), "folder": store.folder_rows()}


def _daily_checksums(tables: dict[str, DataFrame], reference: DataFrame) -> DataFrame:
    """Compute the row count and an order-independent checksum per sink and load date."""
    # xxhash64 skips nulls, so encode them explicitly.
    hash_inputs = [
        (
            f"`{f.name}`, `{f.name}` IS NULL"
            if isinstance(f.dataType, AtomicType)
            else f"coalesce(to_json(`{f.name}`), '')"
        )
        for f in reference.schema
    ]
    checksum = expr(f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(28, 0)))")
    grouped = _union_sinks(tables).groupBy("sink", LOAD_DATE_COL)
    return grouped.agg(count("*").alias("row_count"), checksum.alias("checksum"))


def _diff_sinks(
    expected: DataFrame, sinks: dict[str, DataFrame], load_dates: list[str]
) -> DataFrame:
    """Count missing and surplus rows per sink and load date, comparing on all columns."""
    expected_rows = _union_sinks(dict.fromkeys(sinks, expected)).withColumn(
        "_excess", lit(-1)
    )
    actual_rows = _union_sinks(sinks).withColumn("_excess", lit(1))
    combined = expected_rows.unionByName(actual_rows).filter(
        col(LOAD_DATE_COL).isin(*load_dates)
    )
    deltas = combined.groupBy("sink", LOAD_DATE_COL, *expected.columns).agg(
        F.sum("_excess").alias("excess")
    )
    return deltas.groupBy("sink", LOAD_DATE_COL).agg(
        expr("sum(greatest(-excess, 0)) AS missing_rows"),
        expr("sum(greatest(excess, 0)) AS surplus_rows"),
    )


def repair_sinks(expected: DataFrame, store: CuratedStore) -> DataFrame:
    """Reconcile both sinks with the expected curated rows and return a discrepancy report.

    Daily checksums identify mismatched load dates without shuffling rows. Only those dates are
    compared row by row and rewritten.
    """
    store.declare(expected)
    sinks = _read_sinks(store)
    checksums = materialize(_daily_checksums({"expected": expected, **sinks}, expected))
    match_counts = checksums.groupBy(LOAD_DATE_COL, "row_count", "checksum").count()
    mismatches = match_counts.filter(col("count") <= len(sinks))
    mismatched_dates = mismatches.agg(
        collect_set(col(LOAD_DATE_COL).cast("string"))
    ).first()[0]

    differences = materialize(_diff_sinks(expected, sinks, mismatched_dates))
    store.replace_days(mismatched_dates, expected)

    expected_counts = checksums.filter("sink = 'expected'").select(
        explode(lit(list(sinks))).alias("sink"),
        LOAD_DATE_COL,
        col("row_count").alias("expected_rows"),
    )
    repaired_counts = (
        _union_sinks(_read_sinks(store))
        .groupBy("sink", LOAD_DATE_COL)
        .agg(count("*").alias("rows_after"))
    )
    report = expected_counts.join(differences, ["sink", LOAD_DATE_COL], "full")
    return report.join(repaired_counts, ["sink", LOAD_DATE_COL], "left").fillna(0)
