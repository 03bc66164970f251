"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba ke li mo nu pra sto ven dar gil é ün".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count start end bytes spans anchor digest line line_no value score key ids".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame in up to three partitions, with conflicting columns added."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty and blank texts, a null ID, and exact and conflicting duplicates."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\n"),
        (
            None,
            "a text without an id, which is long enough to be repeated somewhere else",
        ),
        (
            first_id + 3,
            "a row that comes twice, and is long enough to be taken for its own copy",
        ),
        (
            first_id + 3,
            "a row that comes twice, and is long enough to be taken for its own copy",
        ),
        (first_id + 4, "lesser text"),
        (first_id + 4, "the greater text"),
        (first_id + 4, None),
    ]


def get_texts_by_id(rows) -> dict[int, str]:
    """Map each non-null doc_id to its lexicographically greatest text, ordered by doc_id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def shingles(text: str) -> set[tuple]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }
