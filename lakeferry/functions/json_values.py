"""Typed accessors for JSON values stored as variants. A type mismatch returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    is_variant_null,
    lit,
    map_entries,
    replace,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from lakeferry.functions.dates import iso_timestamp
from lakeferry.functions.json_text import MARKER, is_verbatim_number, to_json_text
from lakeferry.functions.names import let
from lakeferry.functions.text_types import convert


def get_value_at_path(value: Column, path: str) -> Column:
    """Return the value at a case-sensitive JSON path like ``$.info.name``, or null if missing."""
    return try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object, without inspecting its members."""
    return value.try_cast("struct<any_member: variant>").isNotNull()


def is_missing_or_null(value: Column) -> Column:
    """Check whether the value is missing or an explicit JSON null."""
    return value.isNull() | is_variant_null(value)


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Return a JSON object's (``key``, ``value``) entries, keeping the last of duplicate keys."""
    entries = map_entries(value.try_cast("map<string, variant>"))
    return F.filter(entries, lambda entry: ~entry["key"].startswith(MARKER))


def as_string(value: Column) -> Column:
    """Return the unescaped content of a JSON string."""
    text = value.cast("string")
    return when((schema_of_variant(value) == "STRING") & ~text.startswith(MARKER), text)


def scalar_type(value: Column) -> Column:
    """Return "string", "number", "boolean" or "null", or SQL null for an object or array."""
    text = value.cast("string")
    string_or_number = when(~text.startswith(MARKER), "string").when(
        is_verbatim_number(text), "number"
    )
    return let(
        schema_of_variant(value),
        lambda kind: when(kind == "STRING", string_or_number)
        .when(kind == "BIGINT", "number")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null"),
    )


def as_string_array(value: Column) -> Column:
    """Apply ``as_string`` to each element of a JSON array."""
    return transform(as_array(value), as_string)


def _scalar_text(kind: Column, text: Column) -> Column:
    return when(kind.isin("STRING", "BIGINT", "BOOLEAN"), replace(text, lit(MARKER)))


def as_text(value: Column) -> Column:
    """Return a string, number or boolean as text. Numbers keep their original formatting."""
    return _scalar_text(schema_of_variant(value), value.cast("string"))


def as_text_array(value: Column) -> Column:
    """Convert each element of a JSON array to text, as ``as_text`` does."""
    element_types = transform(
        as_array(value), lambda element: schema_of_variant(element)
    )
    return zip_with(element_types, value.try_cast("array<string>"), _scalar_text)


def as_int(value: Column) -> Column:
    """Parse a quoted or unquoted 32-bit integer with no fraction or exponent."""
    return convert(replace(value.cast("string"), lit(MARKER)), "int")


def as_timestamp(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, optionally followed by ``THH:mm:ss``, as a timestamp."""
    return iso_timestamp(value.cast("string"), "T")


def as_json(value: Column) -> Column:
    """Serialize an object or array to JSON text for further shredding or downstream use."""
    return when(is_object(value) | as_array(value).isNotNull(), to_json_text(value))
