"""Type conversion and schema inference for CSV values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from lakeferry.functions.dates import iso_date, iso_timestamp

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"


def _cast_if(pattern: str, data_type: str) -> Callable[[Column], Column]:
    return lambda text: when(text.rlike(pattern), text.try_cast(data_type))


# The converter for each type, in order of inference precedence.
_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "int": _cast_if(_INTEGER, "int"),
    "bigint": _cast_if(_INTEGER, "bigint"),
    "double": _cast_if(_DECIMAL, "double"),
    "date": iso_date,
    "timestamp": iso_timestamp,
    "boolean": _cast_if(_BOOLEAN, "boolean"),
    "string": lambda text: text,
}
TYPES = tuple(_CONVERSIONS)


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, with optional sign, exponent and space padding."""
    return text.rlike(_DECIMAL)


def convert(text: Column, data_type: str) -> Column:
    """Cast ``text`` to one of ``TYPES``, returning null if it is incompatible."""
    return _CONVERSIONS[data_type](text)


def spark_type(data_type: str) -> str:
    """Return the Spark SQL name for one of ``TYPES``. CSV timestamps have no time zone."""
    return "timestamp_ntz" if data_type == "timestamp" else data_type


def _type_mask(*names: str) -> int:
    return sum(1 << TYPES.index(name) for name in (*names, "string"))


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with ``text``, or null for null input.

    ``bit_and`` over these masks gives the types compatible with all values. It is associative and
    commutative, so inference is an ordinary aggregation whose results can be merged across files.
    """
    numeric_mask = (
        when(text.contains(".") | ~text.rlike(_INTEGER), _type_mask("double"))
        .when(
            text.try_cast("bigint").between(-(2**31), 2**31 - 1), _type_mask(*TYPES[:3])
        )
        .when(text.try_cast("bigint").isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    temporal_mask = when(text.contains(" "), _type_mask("timestamp")).otherwise(
        _type_mask("date", "timestamp")
    )
    return (
        when(is_decimal(text), numeric_mask)
        .when(iso_timestamp(text).isNotNull(), temporal_mask)
        .when(text.rlike(_BOOLEAN), _type_mask("boolean"))
        .when(text.isNotNull(), _type_mask())
    )


def preferred_type(fitting: Column) -> Column:
    """Return the first of ``TYPES`` set in the bitmask, or ``string`` if there were no values."""
    candidates = [
        when(fitting.bitwiseAND(1 << bit) != 0, name) for bit, name in enumerate(TYPES)
    ]
    return coalesce(*candidates, lit("string"))


def widening_type_mask(data_type: Column) -> Column:
    """Return a bitmask of the types that ``data_type`` can widen to, including itself."""
    widening_chains = (
        ("int", "bigint", "double"),
        ("date", "timestamp"),
        ("boolean",),
        ("string",),
    )
    masks = (
        when(data_type == name, sum(1 << TYPES.index(wider) for wider in chain[i:]))
        for chain in widening_chains
        for i, name in enumerate(chain)
    )
    return coalesce(*masks)


def fits_no_widening(text: Column, data_type: Column) -> Column:
    """Check whether ``text`` is incompatible with ``data_type`` and every type it can widen to."""
    return compatible_type_mask(text).bitwiseAND(widening_type_mask(data_type)) == 0


def outgrown_fit(text: Column, data_type: Column) -> Column:
    """Return ``compatible_type_mask`` if ``text`` is incompatible with ``data_type``, else null."""
    is_compatible = when(data_type == "double", is_decimal(text))
    for name in reversed(TYPES):
        if name != "double":
            is_compatible = is_compatible.when(
                data_type == name, convert(text, name).isNotNull()
            )
    return when(text.isNotNull() & ~is_compatible, compatible_type_mask(text))


def canonicalize_value(text: Column, data_type: Column) -> Column:
    """Normalize ``text`` so equal values of ``data_type`` or its wider types share one string."""
    as_double = text.try_cast("double")
    whole_number = when(
        as_double == as_double.try_cast("bigint"), as_double.try_cast("bigint")
    )
    exact_integer = when(data_type != "double", convert(text, "bigint"))
    numeric_text = coalesce(
        coalesce(exact_integer, whole_number).cast("string"), as_double.cast("string")
    )
    return (
        when(data_type.isin("int", "bigint", "double"), numeric_text)
        .when(
            data_type.isin("date", "timestamp"),
            text.try_cast("timestamp_ntz").cast("string"),
        )
        .when(data_type == "boolean", lower(text))
        .otherwise(text)
    )
