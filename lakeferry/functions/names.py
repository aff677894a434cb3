"""Quoting and escaping for Spark SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def quote_identifier(*parts: str) -> str:
    """Backtick-quote each part and join them into a Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def string_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL literal, escaping ``$`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains a dot."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote top-level column names for use in ``select`` and similar methods."""
    return [quote_identifier(name) for name in names]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]
