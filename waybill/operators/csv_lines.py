"""Parse CSV lines with a header: comma-separated, optionally double-quoted, inner quotes doubled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    isnull,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from waybill.operators.ordering import with_running_totals
from waybill.operators.row_work import with_parsed

IS_DATA_LINE = r"line_no > 1 AND line_text NOT IN ('', '\r')"
CSV_OPTIONS = {"escape": '"'}
# Matches one field: an optional leading quoted part, then everything up to the next comma.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"?)?+[^,]*+'
# Matches zero or more complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, keeping its first line number.

    Whether a line starts inside quotes depends on all preceding lines. Each line resets, preserves
    or toggles that state, so the state after a line is the parity of the toggles since the last
    reset. Running totals compute this without any task reading a whole file.
    """
    open_from_unquoted = col("line_text").rlike(_UNCLOSED_QUOTE_PATTERN)
    open_from_quoted = concat(lit('"'), "line_text").rlike(_UNCLOSED_QUOTE_PATTERN)
    partition_cols = ["file_name"]
    order_cols = ["line_no"]
    transitions = {
        "flips": open_from_unquoted,
        "sets": open_from_unquoted == open_from_quoted,
    }
    states = lines.select(
        *partition_cols,
        *order_cols,
        *[flag.cast("int").alias(name) for name, flag in transitions.items()],
    )
    states = with_running_totals(
        states, partition_cols, order_cols, {"stretch": "sets"}
    )
    states = with_running_totals(
        states, [*partition_cols, "stretch"], order_cols, {"flipped": "flips"}
    )
    states = states.selectExpr(*partition_cols, *order_cols, "1 - flipped % 2 AS ends")
    states = with_running_totals(states, partition_cols, order_cols, {"ended": "ends"})
    records = lines.join(states, [*partition_cols, *order_cols]).groupBy(
        *partition_cols, expr("ended - ends")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    text = array_join(sorted_lines["line_text"], "\n").alias("line_text")
    return records.agg(F.min("line_no").alias("line_no"), text).select(*lines.columns)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into string columns, matched to the schema by position.

    Headers and empty lines are skipped. Empty and missing fields become null, and extra fields are
    ignored. too_few_fields distinguishes a short line from one with trailing empty fields.
    """
    text = col("line_text")
    text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    parsed = with_parsed(
        lines.filter(IS_DATA_LINE), "fields", from_csv(text, string_schema, CSV_OPTIONS)
    )
    has_all_delimiters = col("line_text").rlike(
        f"^(?:{_FIELD_PATTERN},){{{len(schema) - 1}}}"
    )
    too_few_fields = isnull(f"fields.{schema.names[-1]}") & ~has_all_delimiters
    return parsed.select(
        *lines.columns, "fields.*", too_few_fields.alias("too_few_fields")
    )
