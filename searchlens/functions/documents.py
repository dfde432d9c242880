"""Strict parsing of untrusted JSON documents and their numeric fields."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from searchlens.functions.exact import INTEGER_DECIMAL

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})?\z"

# Sentinel key, randomized so that it cannot collide with a key in a logged document.
_MARKER = uuid.uuid4().hex[:16]

# Matches the start of values the parser re-serializes: fractions, zeros, overflows, objects, arrays.
_RESERIALIZED_VALUE = r"""\A(?:-?\d++\.|-?0\z|"-?Infinity"\z|[{\[])"""
_MAX_NESTING_DEPTH = 16
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = reduce(
    lambda inner, _: rf'[{{\[](?:[^"{{}}\[\]]++|{_STRING}|{inner})*+[}}\]]',
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)
_VALUE = rf"(?:{_STRING}|[\w.+-]++|{_NESTED})"

STRING_MAP_SCHEMA = MapType(StringType(), StringType())


def build_string_schema(*names: str) -> StructType:
    """Build a schema that reads each field as a string, regardless of its JSON type."""
    schema = StructType()
    for name in names:
        schema.add(name, StringType())
    return schema


def parse_document(text: Column | str, schema: StructType | MapType) -> Column:
    """Parse a JSON object for use with ``get_document_fields``.

    ``from_json`` returns partial results on error and ignores anything after the closing brace. To
    detect both cases, the text is wrapped in an array and followed by a sentinel. The sentinel is
    the second element only if the text is exactly one complete JSON value.
    """
    wrapped_json = concat(lit('{"fields":['), text, lit(f',{{"{_MARKER}":""}}]}}'))
    element_schema = (
        schema
        if isinstance(schema, MapType)
        else StructType([*schema, *build_string_schema(_MARKER)])
    )
    wrapper_schema = StructType().add("fields", ArrayType(element_schema))
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON)["fields"]


def get_document_fields(document: Column) -> Column:
    """Return the fields of a ``parse_document`` result, or null if the JSON was malformed."""
    return when(get(document, 1)[_MARKER].isNotNull(), get(document, 0))


def has_string_field(text: Column | str, key: str, value: str) -> Column:
    """Check that a JSON document is valid and its top-level ``key`` equals the string ``value``."""

    def build_element(*values: str | None) -> Column:
        return struct(*map(lit, values)).cast(build_string_schema(key, _MARKER))

    expected = array(build_element(value, None), build_element(None, ""))
    return parse_document(text, build_string_schema(key)) == expected


def extract_raw_field(
    parsed: Column, text: Column | str, keys: Sequence[str]
) -> Column:
    """Extract a field from a valid document, preserving the source text of non-string values.

    The parser re-serializes these values: ``1.50`` becomes ``1.5`` and objects lose their
    whitespace. The few fields that look re-serialized are extracted from the raw text using the
    ``keys`` path. Documents nested more than 16 levels deep fall back to the parsed value.
    """
    for key in keys:
        target_pattern = rf"{_build_key_pattern(key)}\s*+:\s*+({_VALUE})"
        member_pattern = (
            rf"\s*+(?:{target_pattern}|{_STRING}\s*+:\s*+{_VALUE})\s*+[,}}]"
        )
        text = regexp_extract(text, rf"\A\s*+\{{(?:{member_pattern})*+\s*+\z", 1)
    raw_value = get(regexp_extract_all(text, lit(r'(?s)\A[^"].*'), 0), 0)
    return coalesce(when(parsed.rlike(_RESERIALIZED_VALUE), raw_value), parsed)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a single-row generator to block predicate pushdown. Select it with an alias.

    Spark inlines a regular column's expression into each filter on it, which would re-parse the
    document for every predicate. Generator output is not inlined, and filters on other columns
    are still pushed down to the scan.
    """
    return explode(array(value))


def top_level_keys(text: Column | str) -> Column:
    """Return a JSON object's keys, including null-valued ones, or an empty array for other input."""
    document = array(parse_document(text, STRING_MAP_SCHEMA))
    keys = transform(document, lambda parsed: map_keys(get_document_fields(parsed)))
    return coalesce(keys[0], array().cast("array<string>"))


def parse_rounded_long(text: Column) -> Column:
    """Parse a decimal string to a long, rounding half away from zero; null if invalid or too large."""
    return when(
        text.rlike(_DECIMAL_NUMBER), text.try_cast(INTEGER_DECIMAL).try_cast("long")
    )


def _build_key_pattern(key: str) -> str:
    """Build a regex for a quoted JSON key in which any character may be Unicode-escaped."""
    char_patterns = (
        rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))" for char in key
    )
    return '"' + "".join(char_patterns) + '"'
