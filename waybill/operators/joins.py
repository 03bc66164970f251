"""Skew-aware joins.

None of them forces a broadcast. Spark broadcasts the right side when its size is below
``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, and hot keys are
handled in one of two ways.

* Adaptive query execution (AQE) splits a skewed partition into tasks by byte size, at no extra
  cost. This requires a dedicated shuffle on each side of the join, so it does not apply when the
  right side reuses the partitioning of an aggregation on the same key. Comparing keys with ``<=>``
  guarantees both shuffles, because Spark partitions null-safe joins by derived expressions.
* Hot keys are detected up front and salted. This is automatic when AQE is disabled or partition
  sizes are unavailable to it. Callers that must preserve exact duplicates request salting in any
  session: duplicates compress so well that their partition is never detected as skewed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from waybill.operators.frequent import find_frequent_items
from waybill.scratch import materialize
from waybill.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    can_split_skewed_joins,
)
from waybill.sizes import estimate_size_bytes

HOT_KEY_MIN_SHARE = 0.01
HOT_KEY_MIN_ROWS = 10_000
# Bloom filter size limit in 64-bit words (32 MiB). More keys only raise the false positive rate.
MAX_BLOOM_FILTER_WORDS = 1 << 22


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys frequent enough to salt (at most ``1 / HOT_KEY_MIN_SHARE``)."""
    frequent_df = find_frequent_items(df.select(xxhash64(*keys)), HOT_KEY_MIN_SHARE)
    return [
        row.item
        for row in frequent_df.filter(col("count") >= HOT_KEY_MIN_ROWS).collect()
    ]


def row_position_hash() -> Column:
    """Return a pseudo-random hash of each row's position in the scan."""
    return xxhash64(monotonically_increasing_id())


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate matching ``other_df`` rows for every salt.

    Salts are based on row position, so exact duplicates are distributed too. ``skewed_df`` must be
    read directly from files so that row positions are stable across task retries.
    """
    # Cast first: equal values only have the same hash if their types match.
    key_hash = xxhash64(
        *[col(key).try_cast(skewed_df.schema[key].dataType) for key in keys]
    )
    num_salts = when(
        key_hash.isin(*hot_keys), get_shuffle_partitions(skewed_df.sparkSession)
    ).otherwise(1)
    return (
        skewed_df.withColumn(
            salt_column, pmod(row_position_hash(), num_salts).cast("int")
        ),
        other_df.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1))),
    )


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: Sequence[int] = (),
    right_hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Join with null-safe equality, salting the given key hashes from ``find_hot_keys``.

    Salting the right side is only valid for inner joins.
    """
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("_left_salt")
        left_df, right_df = _salt_hot_keys(
            left_df, right_df, keys, left_hot_keys, salt_columns[-1]
        )
    if right_hot_keys:
        salt_columns.append("_right_salt")
        right_df, left_df = _salt_hot_keys(
            right_df, left_df, keys, right_hot_keys, salt_columns[-1]
        )
    right_aliases = {key: f"_their_{key}" for key in (*keys, *salt_columns)}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*salt_columns, *right_aliases.values())


def _skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence[int] | None,
) -> DataFrame:
    spark = left_df.sparkSession
    lacks_skew_handling = hot_keys is None and not can_split_skewed_joins(spark)
    if lacks_skew_handling and estimate_size_bytes(right_df) > get_broadcast_threshold(
        spark
    ):
        left_df = materialize(left_df)
        hot_keys = find_hot_keys(left_df, keys)
    return null_safe_join(left_df, right_df, keys, how, hot_keys or ())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Join a lookup table to ``df``, whose join keys may be skewed."""
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    return _skew_aware_join(df, lookup_df, keys, how, hot_keys)


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with a null-safe key match in ``right_df``, whose keys should be unique."""
    return _skew_aware_join(left_df, right_df.select(*keys), keys, "left_semi", None)


def build_bloom_predicate(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a Bloom filter predicate for scanning ``probe_df``.

    It matches every key in ``build_df`` and has a low false positive rate.
    """
    num_words = min(build_df.count() + 1, MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(
        *[col(key).try_cast(probe_df.schema[key].dataType) for key in keys]
    )
    word_index = pmod(key_hash, lit(num_words)).cast("int")
    mask = lit(0)
    for seed in range(4):
        bit_index = pmod(F.hash(key_hash, lit(seed)), lit(64))
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    indices, values = build_df.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    words = np.zeros(num_words, np.int64)
    words[indices.to_numpy()] = values.to_numpy()
    bloom_filter = probe_df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return get(bloom_filter, word_index).bitwiseAND(mask) == mask


def prefiltered_semi_join(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``semi_join``, but filter a large history table before any shuffle.

    Relies on a broadcast of the batch, falling back to a Bloom filter if the batch is too large.
    """
    if estimate_size_bytes(batch_df.select(*keys)) > get_broadcast_threshold(
        history_df.sparkSession
    ):
        history_df = history_df.filter(
            build_bloom_predicate(history_df, batch_df, keys)
        )
    return semi_join(history_df, batch_df, keys)


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Return rows with no null-safe key match in ``right_df``, whose keys should be unique."""
    return _skew_aware_join(
        left_df, right_df.select(*keys), keys, "left_anti", hot_keys
    )
