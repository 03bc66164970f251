"""Strict, standards-compliant JSON parsing and formatting."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from waybill.schemas import TEXT, build_schema, get_column_types

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches up to and including the next comma or colon outside a string literal.
_UP_TO_SEPARATOR_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:]'
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
# The key is random so that a producer cannot spoof the wrapper around its payload.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"


def parse_json_array(text: Column | str) -> Column:
    """Parse JSON known to be well-formed into an array of strings. Return null for non-arrays."""
    return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def extract_string_items(text: Column | str) -> Column:
    """Return the string elements of a JSON array, or null unless the input is exactly one array."""
    # Prefix each string to distinguish it from non-string elements and the end sentinel.
    wrapped = concat(
        lit("["), regexp_replace(text, _STRING_PATTERN, '"s$1"'), lit(',["end"]]')
    )

    def unwrap_strings(parsed: Column) -> Column:
        prefixed = F.filter(get(parsed, 0), lambda item: item.startswith("s"))
        has_sentinel = get(parsed, 1) == array(lit("end"))
        return when(
            has_sentinel, transform(prefixed, lambda item: substr(item, lit(2)))
        )

    return transform(
        array(from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)),
        unwrap_strings,
    )[0]


def add_separator_spaces(compact_json: Column | str) -> Column:
    """Add a space after each separator in compact JSON, e.g. ``["a", "b"]``."""
    return regexp_replace(compact_json, _UP_TO_SEPARATOR_PATTERN, "$0 ")


def quote_high_precision_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote numeric values of the given keys that would lose precision if parsed as doubles."""
    number_pattern = r"-?(?=[\d.]{17})(?:0|[1-9]\d*+)\.\d++(?:[eE][+-]?\d++)?"
    return regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*+:\s*+)({number_pattern})', '$1"$2"'
    )


def parse_wrapped_json(text: Column, data_type: DataType) -> Column:
    """Parse JSON into a wrapped struct or map of strings, for use with ``unwrap_json_object``.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is
    wrapped as the first element of an array whose second element must be the end sentinel.
    """
    item_type = (
        build_schema(**get_column_types(data_type), **{_WRAPPER_KEY: TEXT})
        if isinstance(data_type, StructType)
        else data_type
    )
    wrapper_schema = build_schema(
        **{_WRAPPER_KEY: ArrayType(item_type)}, malformed=TEXT
    )
    wrapped = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f',{{"{_WRAPPER_KEY}":"end"}}]}}')
    )
    return from_json(
        wrapped,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )


def unwrap_json_object(parsed: Column, data_type: DataType) -> Column:
    """Return the parsed object, or null unless the input was exactly one well-formed JSON object."""
    payload, sentinel = (get(parsed[_WRAPPER_KEY], index) for index in (0, 1))
    is_valid = parsed["malformed"].isNull() & (sentinel[_WRAPPER_KEY] == "end")
    return when(
        is_valid,
        (
            payload.dropFields(_WRAPPER_KEY)
            if isinstance(data_type, StructType)
            else payload
        ),
    )
