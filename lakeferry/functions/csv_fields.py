"""Column expressions for parsing CSV lines and headers.

Spark's CSV reader takes one schema per scan, but every landed file has its own header.
Splitting lines with column expressions lets one job read many files with different schemas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    concat,
    element_at,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from lakeferry.functions.names import let

# Delimiters used by source systems, most common first.
DELIMITERS = [",", ";", "\t", "|"]


def split_raw_fields(line: Column, delimiter: str = ",") -> Column:
    """Split ``line`` on the ``delimiter`` character outside double quotes, keeping the quotes."""
    escaped_delimiter = (
        f"\\{delimiter}" if delimiter in r".$|()[]{}^?*+-\\" else delimiter
    )
    # Match a delimiter and the following field. An unclosed quote extends to the end of the line.
    field_pattern = f'{escaped_delimiter}((?:[^{escaped_delimiter}"]++|"[^"]*+"?)*+)'
    quote_aware_split = regexp_extract_all(
        concat(lit(delimiter), line), lit(field_pattern), 1
    )
    return when(line.contains('"'), quote_aware_split).otherwise(
        split(line, escaped_delimiter)
    )


def field_value(raw: Column) -> Column:
    """Strip a raw field's enclosing quotes without trimming. Return null if the result is empty."""
    is_quoted = raw.startswith('"') & raw.endswith('"') & (raw != '"')
    return (
        when(raw.isin("", '""'), None)
        .when(is_quoted, substring(raw, 2, length(raw) - 2))
        .otherwise(raw)
    )


def field_count(line: Column, delimiter: Column) -> Column:
    """Count the fields in ``line``, split on a single-byte ``delimiter`` outside double quotes."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, '"[^"]*+"?', "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, delimiter)) + 1


def detect_delimiter(header: Column) -> Column:
    """Return the first delimiter in ``DELIMITERS`` that splits ``header`` into the most fields."""
    counts = array(*(field_count(header, lit(delimiter)) for delimiter in DELIMITERS))
    best_position = array_position(counts, array_max(counts)).cast("int")
    return element_at(lit(DELIMITERS), best_position)


def parse_header_names(header: Column, delimiter: str = ",") -> Column:
    """Parse column names from a header line without normalizing them. Empty names become null."""
    return transform(split_raw_fields(header, delimiter), field_value)


def normalize_names(names: Column) -> Column:
    """Lowercase header names for comparison, replacing nulls with empty strings."""
    return transform(names, lambda name: coalesce(lower(name), lit("")))


def make_names_unique(names: Column) -> Column:
    """Convert header names to non-empty, case-insensitively unique column names.

    As in Spark's CSV reader, an empty name becomes ``_c`` plus its index and a duplicate gets its
    index appended. If that causes a new collision, the index is prefixed with a run of underscores
    longer than any in the original names.
    """

    def is_duplicate(name: Column, all_names: Column) -> Column:
        return size(F.filter(all_names, lambda other: lower(other) == lower(name))) > 1

    def disambiguate_name(index: Column, separator: Column) -> Column:
        name = get(names, index)
        generated = concat(coalesce(name, lit("_c")), separator, index.cast("string"))
        return when(name.isNull() | is_duplicate(name, names), generated).otherwise(
            name
        )

    def resolve_collisions(candidates: Column) -> Column:
        underscore_runs = regexp_extract_all(array_join(names, ","), lit("_*"), 0)
        separator = concat(array_max(underscore_runs), lit("_"))
        return transform(
            candidates,
            lambda n, i: when(
                is_duplicate(n, candidates), disambiguate_name(i, separator)
            ).otherwise(n),
        )

    renamed = let(
        transform(names, lambda _, i: disambiguate_name(i, lit(""))), resolve_collisions
    )
    # Renaming is quadratic in the number of columns and rarely needed, so skip it when possible.
    distinct = array_distinct(array_compact(transform(names, lambda name: lower(name))))
    return when(size(distinct) == size(names), names).otherwise(renamed)


def index_of(normalized_names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first header field matching ``name``, or -1 if absent."""
    return (array_position(normalized_names, name) - 1).cast("int")


def missing_names(normalized_names: Column, expected: Column) -> Column:
    """Return the ``expected`` names that are missing from the header."""
    return F.filter(expected, lambda name: ~array_contains(normalized_names, name))


def duplicate_names(normalized_names: Column, expected: Column) -> Column:
    """Return the ``expected`` names that appear more than once in the header."""
    return F.filter(
        expected,
        lambda name: size(normalized_names) - size(array_remove(normalized_names, name))
        > 1,
    )


def extra_names(normalized_names: Column, expected: Column) -> Column:
    """Return the header names not in ``expected``, preserving order and duplicates."""
    return F.filter(normalized_names, lambda name: ~array_contains(expected, name))
