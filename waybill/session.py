"""Spark session configuration that the library relies on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only when not already set on the session.
PREFERRED_SETTINGS = {
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Per-order streaming state outgrows the heap, so use RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings that only take effect at application startup.
STARTUP_SETTINGS = {
    # Report accurate sizes for skewed shuffle blocks, regardless of the partition count.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. All order timestamps and dates are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_session(
    name: str = "waybill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from the deployment."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that Spark broadcasts automatically."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether adaptive query execution can reliably detect and split skewed join partitions.

    Above 2,000 partitions, Spark by default reports the average size for all but huge shuffle
    blocks, which hides the skew.
    """
    aqe_flags = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")
    if any(
        spark.conf.get(f"spark.sql.adaptive.{name}").lower() != "true"
        for name in aqe_flags
    ):
        return False
    # Use the SparkContext config: the session config may hold values set too late to take effect.
    startup_conf = spark.sparkContext.getConf()
    threshold = int(
        startup_conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    skew_factor = float(
        startup_conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")
    )
    return get_shuffle_partitions(spark) <= threshold or skew_factor > 0


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
