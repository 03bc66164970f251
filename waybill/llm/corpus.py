"""Helpers for reading, deduplicating and joining corpus tables."""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from waybill.operators.joins import build_bloom_predicate
from waybill.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan."""
    structs = [
        struct(*[lit(value).alias(c) for value, c in zip(row, columns)]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the maximum ``content_col`` for each key.

    Every operator that compares documents calls this first. In the expected case of unique keys,
    only the key column is shuffled to check for duplicates.
    """
    df = df.filter(isnotnull(key))
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    sort_key = struct(col("row")[content_col], col("row").cast("string"))
    wrapped = df.select(key, struct("*").alias("row"))
    return (
        wrapped.groupBy(key).agg(max_by("row", sort_key).alias("row")).select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, deduplicate by doc_id, and replace null text with an empty string."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return deduplicate_by_id(texts).fillna({"text": ""})


def join_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join results to documents on doc_id, using a shuffle hash join to avoid sorting the texts.

    Results grow with the corpus, so they are never broadcast.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like ``join_results``, for sparse results. A Bloom filter prunes documents in the scan."""
    return join_results(
        docs.filter(build_bloom_predicate(docs, results, ["doc_id"])), results
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose doc_id is in ``excluded``. Only Bloom filter matches are shuffled."""
    might_match = build_bloom_predicate(docs, excluded, ["doc_id"])
    false_positives = join_results(
        docs.filter(might_match), excluded.select("doc_id").distinct(), "left_anti"
    )
    return docs.filter(~might_match).unionByName(false_positives)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))
