"""Test the pipeline end to end on a synthetic corpus that exercises all five stages."""

import random

import numpy as np
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    random_text,
    apply_word_edits,
    table,
)
from waybill.llm.corpus import resolve_tokenizer_path
from waybill.llm.queries import PACKING_TOKENIZER


def write_corpus(spark, corpus_dir, rows, labels, items) -> None:
    extra_columns = {"n_chars": length("text"), "removed_lines": lit(7)}
    docs = documents(spark, rows).withColumns(extra_columns)
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    texts = {n: random_text(rng, 80) for n in range(200)}
    item = random_text(rng, 30)
    toxic_ids = set(range(0, 200, 5))
    texts |= {n: f"stupid {texts[n]} loser" for n in toxic_ids}
    texts[200] = f"5tup1d {random_text(rng, 80)} l o s e r"
    texts[201], texts[202] = texts[1], f"{texts[2]}!\na line of its own"
    texts[203] = apply_word_edits(rng, texts[3], 1) + " and more"
    texts[204], texts[205] = (
        f"{random_text(rng, 500)} {item} {random_text(rng, 500)}",
        random_text(rng, 20_000),
    )
    labels = [(n, int(n in toxic_ids)) for n in range(150)]
    write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *make_edge_case_rows(300)],
        labels,
        [(1, item)],
    )

    docs = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = {*texts, *range(300, 305)}
    dropped_ids_by_stage = [toxic_ids | {200}, {201}, {203}, {204}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.schema == input_df.schema
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids -= dropped_ids
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == remaining_ids, name

    decode = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).decode
    for doc_id, text in {202: "a line of its own", 205: texts[205], 300: ""}.items():
        pieces = sorted(docs.filter(col("doc_id") == doc_id).collect())
        assert (
            decode(np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")[:-1])
            == text
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
