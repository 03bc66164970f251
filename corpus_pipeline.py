"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the directory containing the corpus's
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Every stage drops rows with a null doc_id and deduplicates by doc_id,
keeping the row whose text sorts last. Null and empty texts are retained, and long texts are never
truncated. Empty input produces empty output.

Usage: python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from waybill.llm.contamination import find_benchmark_items
from waybill.llm.corpus import (
    drop_documents,
    deduplicate_by_id,
    read_table,
    resolve_tokenizer_path,
    unique_column_name,
)
from waybill.llm.line_dedup import drop_repeated_lines
from waybill.llm.near_duplicates import near_duplicate_classes
from waybill.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from waybill.llm.queries import PACKING_TOKENIZER, is_held_out
from waybill.llm.toxicity import THRESHOLD, fit_toxicity
from waybill.operators.row_work import spread
from waybill.scratch import stores_result
from waybill.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return deduplicate_by_id(docs).filter(model.score(spark) < THRESHOLD)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update n_chars, and drop documents that become blank."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = drop_repeated_lines(docs, removed=removed_col)
    is_unchanged = size(removed_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length)
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).drop(removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate cluster."""
    return drop_documents(
        deduplicate_by_id(docs), near_duplicate_classes(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contaminated_df = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_documents(deduplicate_by_id(docs), contaminated_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs, sequence ID and offset."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedupe_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


@stores_result
def _apply_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, spread(docs), sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its training sequences."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    packed = run(get_session("corpus pipeline"), options.corpus_dir)
    assemble_sequences(packed).write.parquet(options.output_dir)
