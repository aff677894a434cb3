"""Column declarations: SQL and lake type mappings, and DDL generation and parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from lakeferry.functions.names import let

# The varchar length used for string columns published to the SQL database.
PUBLISHED_TEXT_LENGTH = 4096

# Maps each Spark type to its (SQL database, lake) type names.
TYPE_NAMES = {
    "BooleanType": ("bit", "BOOLEAN"),
    "ByteType": ("smallint", "SMALLINT"),
    "ShortType": ("smallint", "SMALLINT"),
    "IntegerType": ("int", "INT"),
    "LongType": ("bigint", "BIGINT"),
    "FloatType": ("real", "FLOAT"),
    "DoubleType": ("float", "DOUBLE"),
    "DecimalType": ("decimal", "DECIMAL"),
    "DateType": ("date", "DATE"),
    "TimestampType": ("datetime2", "TIMESTAMP"),
    "StringType": (f"varchar({PUBLISHED_TEXT_LENGTH})", "STRING"),
    "BinaryType": ("binary", "BINARY"),
}

# Maps each inferred CSV type to its Spark type.
_INFERRED_TYPES = {
    "int": "IntegerType",
    "bigint": "LongType",
    "double": "DoubleType",
    "date": "DateType",
    "timestamp": "TimestampType",
    "boolean": "BooleanType",
    "string": "StringType",
}

# Match a column list and its entries with at most one level of nesting, as in decimal(12,3).
# This covers nearly every list, and a regex is much faster than tracking parenthesis depth.
_SHALLOW_LIST_PATTERN = r"\A[^(]*+\(((?:[^()]++|\([^()]*+\))*+)\)"
_SHALLOW_ENTRY_PATTERN = r"(?:[^(,]++|\([^)]*+\))++"

_BRACKETED_NAME_OR_REST = r"\[(?:[^\]]++|\]\])*+\]|[^\[]++|\["


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_col, key)


def _map_type_name(printed: Column, names: Mapping[str, str]) -> Column:
    precision_scale = regexp_extract(
        printed, r"\ADecimalType(\([0-9]+,[0-9]+\))(?:\(\))?\z", 1
    )
    simple_type = _map_lookup(
        printed, {key + suffix: names[key] for key in names for suffix in ("", "()")}
    )
    return coalesce(
        simple_type,
        when(precision_scale != "", concat(lit(names["DecimalType"]), precision_scale)),
    )


def sql_type_name(printed: Column) -> Column:
    """Map a type's repr from any Spark version to its SQL database type, or null if unsupported."""
    return _map_type_name(
        printed, {spark: sql for spark, (sql, _) in TYPE_NAMES.items()}
    )


def lake_type_name(printed: Column) -> Column:
    """Map a type's repr from any Spark version to its lake type, or null if unsupported."""
    return _map_type_name(
        printed, {spark: lake for spark, (_, lake) in TYPE_NAMES.items()}
    )


def inferred_sql_type(inferred_type: Column) -> Column:
    """Map an inferred CSV type to its SQL database type."""
    return _map_lookup(
        inferred_type, {name: TYPE_NAMES[t][0] for name, t in _INFERRED_TYPES.items()}
    )


def schema_to_sql_columns(schema: StructType) -> Column:
    """Convert a Spark schema to an array of (name, type) structs with SQL database types.

    Raises ``TypeError`` if a column's type has no SQL equivalent.
    """

    def to_sql_column(field: StructField) -> Column:
        data_type = (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        if type(data_type).__name__ not in TYPE_NAMES:
            raise TypeError(f"the SQL side has no type for {field.simpleString()}")
        type_name = sql_type_name(lit(repr(data_type)))
        return struct(lit(field.name).alias("name"), type_name.alias("type"))

    return array(*map(to_sql_column, schema))


def _quote_sql_identifier(name: Column) -> Column:
    """Bracket-quote a SQL identifier unconditionally, since even a plain word may be reserved."""
    return concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))


def build_create_table_ddl(
    schema_name: Column,
    table_name: Column,
    location: Column,
    columns: Column,
    data_source: str = "LAKE_STORE",
    file_format: str = "LAKE_FILES",
) -> Column:
    """Build a ``CREATE EXTERNAL TABLE`` statement. ``columns`` is an array of (name, type).

    Names and the location come from landed files, so they are quoted to prevent SQL injection.
    """
    declarations = transform(
        columns,
        lambda column: concat_ws(
            " ", _quote_sql_identifier(column["name"]), column["type"]
        ),
    )
    return format_string(
        "CREATE EXTERNAL TABLE %s.%s (%s)"
        " WITH (LOCATION = '%s', DATA_SOURCE = %s, FILE_FORMAT = %s)",
        _quote_sql_identifier(schema_name),
        _quote_sql_identifier(table_name),
        array_join(declarations, ", "),
        replace(location, lit("'"), lit("''")),
        lit(data_source),
        lit(file_format),
    )


def parse_location(statement: Column) -> Column:
    """Extract the ``LOCATION`` path from a CREATE statement, or null if it has none."""
    literal = regexp_extract(statement, r"(?i)\bLOCATION\s*=?\s*'((?:[^']++|'')*+)'", 1)
    return nullif(replace(literal, lit("''"), lit("'")), lit(""))


def _split_nested_column_list(statement: Column) -> Column:
    """Fallback for ``_split_column_list`` that handles arbitrary nesting by tracking depth."""

    def make_state(depth: Column, entry: Column, entries: Column) -> Column:
        return struct(
            depth.alias("depth"), entry.alias("entry"), entries.alias("entries")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + (token == "(").cast("int") - (token == ")").cast("int")
        ends_entry = (depth == 0) | ((depth == 1) & (token == ","))
        flushed = make_state(depth, lit(""), array_append(acc["entries"], acc["entry"]))
        extended = make_state(depth, concat(acc["entry"], token), acc["entries"])
        return (
            when(acc["depth"] == 0, acc).when(ends_entry, flushed).otherwise(extended)
        )

    after_open_paren = regexp_extract(statement, r"(?s)\((.*)", 1)
    return aggregate(
        regexp_extract_all(after_open_paren, lit(r"[(),]|[^(),]+"), 0),
        make_state(lit(1), lit(""), array().cast("array<string>")),
        consume_token,
        lambda acc: when(acc["depth"] == 0, acc["entries"]),
    )


def _split_column_list(statement: Column) -> Column:
    """Split the first parenthesized list on top-level commas. Return null if it is unclosed."""
    column_list = regexp_extract(statement, _SHALLOW_LIST_PATTERN, 1)
    entries = regexp_extract_all(column_list, lit(_SHALLOW_ENTRY_PATTERN), 0)
    is_shallow = statement.rlike(_SHALLOW_LIST_PATTERN)
    return when(is_shallow, entries).otherwise(_split_nested_column_list(statement))


def has_column_list(statement: Column) -> Column:
    """Check whether the statement's first ``(`` has a matching ``)``."""
    return (
        statement.rlike(_SHALLOW_LIST_PATTERN)
        | _split_nested_column_list(statement).isNotNull()
    )


def declared_columns(statement: Column) -> Column:
    """Parse (name, type) pairs from a CREATE statement, or null without a complete column list.

    An entry's last word is its type and the rest is its name. Entries missing either are skipped.
    """
    entry_pattern = r"(?s)\A\s*+(.*\S)\s++(\S++)\s*+\z"
    pairs = transform(
        _split_column_list(statement),
        lambda entry: struct(
            regexp_extract(entry, entry_pattern, 1).alias("name"),
            regexp_extract(entry, entry_pattern, 2).alias("type"),
        ),
    )
    return F.filter(pairs, lambda pair: pair["name"] != "")


def parse_unquoted_columns(statement: Column) -> Column:
    """Like ``declared_columns``, but unquote bracketed names, which may contain any character."""

    def encode_identifier(token: Column) -> Column:
        name = replace(substring(token, 2, length(token) - 2), lit("]]"), lit("]"))
        hex_encoded = concat(lit("["), F.hex(name), lit("]"))
        return when(token.startswith("[") & token.endswith("]"), hex_encoded).otherwise(
            token
        )

    def decode_identifier(column: Column) -> Column:
        name = unhex(btrim(column["name"], lit("[]"))).cast("string")
        is_encoded = column["name"].rlike(r"\A\[[0-9A-F]*\]\z")
        return when(is_encoded, column.withField("name", name)).otherwise(column)

    tokens = regexp_extract_all(statement, lit(_BRACKETED_NAME_OR_REST), 0)
    encoded_statement = array_join(transform(tokens, encode_identifier), "")
    return transform(let(encoded_statement, declared_columns), decode_identifier)


def types_by_name(columns: Column) -> Column:
    """Convert an array of (name, type) to a lowercase map, keeping the first of duplicate names."""
    lowercased = transform(
        F.filter(columns, lambda column: column["name"].isNotNull()),
        lambda column: struct(lower(column["name"]), lower(column["type"])),
    )

    def deduplicate_by_name(pairs: Column) -> Column:
        names = pairs["col1"]
        return F.filter(
            pairs, lambda pair, i: array_position(names, pair["col1"]) == i + 1
        )

    return map_from_entries(transform(array(lowercased), deduplicate_by_name)[0])


def type_differences(before: Column, after: Column) -> Column:
    """Return (name, before, after) for each type difference between two ``types_by_name`` maps."""
    paired = map_zip_with(
        before,
        after,
        lambda name, old, new: struct(
            name.alias("name"), old.alias("before"), new.alias("after")
        ),
    )
    return F.filter(
        map_values(paired), lambda pair: ~pair["before"].eqNullSafe(pair["after"])
    )
