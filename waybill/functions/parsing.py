"""Strict parsers for string columns. Each returns null for invalid input.

Spark's casts are too lenient for ingestion: for example, they accept ``2023`` as a timestamp.
A regex therefore validates the format, and the cast then validates the value.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    concat_ws,
    expr,
    lit,
    overlay,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegerType, TimestampType

_TYPE_PATTERNS = {
    TimestampType: r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z",
    IntegerType: r"^ *[+-]?\d+ *\z",
    DecimalType: r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})? *\z",
}


def is_parseable_type(data_type: DataType) -> bool:
    """Check whether ``parse_as`` supports the data type."""
    return type(data_type) in _TYPE_PATTERNS


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse an ISO timestamp, a 32-bit integer, or a decimal rounded half away from zero."""
    value = text.try_cast(data_type)
    if isinstance(data_type, TimestampType):
        # The cast only accepts a time zone offset after seconds, so retry with ":00" inserted.
        value = coalesce(value, overlay(text, lit(":00"), 17, 0).try_cast(data_type))
    return when(text.rlike(_TYPE_PATTERNS[type(data_type)]), value)


def is_non_blank(text: Column) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def parse_braced_list(text: Column) -> Column:
    """Parse a list formatted as ``{a, b}`` into an array of trimmed strings."""
    inner = regexp_replace(text, r"(?U)^\{\s*|\s*\}\z", "")
    items = when(inner != "", split(inner, r"(?U)\s*,\s*")).otherwise(array())
    return when(text.startswith("{") & text.endswith("}"), items)


def is_standard_base64(encoded_col: str, decoded_col: str) -> Column:
    """Check that a base64 string decoded by Spark is padded and contains no whitespace.

    Spark's decoder tolerates missing padding and whitespace; comparing lengths detects both.
    """
    unpadded_length = f"octet_length(trim(TRAILING '=' FROM {encoded_col}))"
    lengths_match = f"octet_length({encoded_col}) % 4 = 0 AND octet_length({decoded_col}) = {unpadded_length} * 3L DIV 4"
    return expr(f"({lengths_match}) IS TRUE")


def to_base64(text: Column) -> Column:
    """Encode a string's UTF-8 bytes as standard base64, removing the line breaks Spark adds."""
    return replace(base64(text.cast("binary")), lit("\r\n"))


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if none is."""
    return coalesce(*[when(failed, name) for name, failed in checks.items()])


def all_failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all checks whose failure conditions are true."""
    return concat_ws(",", *[when(failed, name) for name, failed in checks.items()])
