"""Read and write UTF-8 CSV files with headers: order extracts and dimension tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from waybill.folder import Folder
from waybill.operators.csv_lines import CSV_OPTIONS, join_quoted_lines
from waybill.operators.extract import parse_order_fields
from waybill.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as file_name, line_no and line_text, so errors can be traced to a line.

    Large files are read in parallel. Each task numbers the lines in its own block, and the line
    counts of preceding blocks give the offset to the file's line numbers. The lines are
    materialized first because a second scan may split the files differently.
    """
    block_key = ["file_name", "block_start"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines)
    blocks = lines.groupBy(*block_key).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = blocks.select(*block_key, (last_line_no - col("last")).alias("shift"))
    line_no = (col("place") + col("shift")).alias("line_no")
    return lines.join(offsets, block_key).select("file_name", line_no, "line_text")


def read_order_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a directory of order extracts, parsing each order line into 18 string fields.

    With ``multiline``, quoted fields may contain newlines. Large files are still read in parallel.
    """
    lines = read_lines(spark, path)
    return parse_order_fields(join_quoted_lines(lines) if multiline else lines)


def write_dimension(df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files that round-trip exactly through ``read_dimension``.

    Whitespace is preserved. Nulls are written as empty fields and empty strings as ``""``.
    Raises ``FileExistsError`` if the path contains anything other than a previous export.
    """
    folder = Folder(df.sparkSession, path)
    if folder.is_file() or folder.count("[!_.]*") > folder.count("part-*.csv"):
        raise FileExistsError(f"{path} holds files that no export wrote")
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dimension table from CSV with an explicit schema. Values may contain newlines."""
    # With the default nullValue, Spark also reads quoted empty strings as null. A random sentinel
    # that appears in no file ensures that only unquoted empty fields are null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, header=True, multiLine=True)
