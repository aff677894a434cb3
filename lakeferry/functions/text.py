"""String helpers for empty values, defaults and line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, when


def is_non_empty(text: Column) -> Column:
    """Check whether ``text`` is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def default_if_empty(text: Column, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return when(is_non_empty(text), text).otherwise(default)


def split_lines(text: Column) -> Column:
    """Split ``text`` on CRLF, LF or CR. A trailing terminator does not add an empty line."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)
