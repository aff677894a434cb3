"""Shred JSON documents into typed rows.

Documents are parsed into variants rather than with a fixed schema. A variant preserves each
value's type, so missing keys, nulls and type mismatches can be distinguished, and one invalid
element doesn't affect the rest of its document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode_outer,
    when,
)

from lakeferry.functions import json_text
from lakeferry.functions import json_values as J
from lakeferry.operators.frames import with_columns_once

# Flag column added by ``parse_documents``.
OVERSIZED = "_oversized"


@dataclass(frozen=True)
class JsonField:
    """A column to extract from each element, defined by a JSON path and a conversion function.

    A missing or invalid value becomes null. If the field is ``strict``, the whole element is
    rejected instead.
    """

    name: str
    path: str
    read: Callable[[Column], Column] = J.as_text
    strict: bool = False


def parse_documents(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse column ``text`` into the variant ``output_col``, which is null for invalid JSON.

    It is also null for valid JSON too large for a variant. The ``OVERSIZED`` column flags this.
    """
    parsed_df = with_columns_once(df, **{output_col: _parse_json_expr(text)})
    unparsed_text = when(col(output_col).isNull(), col(text))
    return parsed_df.withColumn(OVERSIZED, json_text.is_json(unparsed_text))


@cache
def _parse_json_expr(text: str) -> Column:
    """Build the JSON parsing expression. Cached because the expression is large."""
    return json_text.parse(col(text))


def elements_of(document: Column) -> Column:
    """Return an array's elements, a single object wrapped in an array, or null otherwise."""
    return coalesce(
        J.as_array(document), when(J.is_object(document), F.array(document))
    )


def with_fields(
    df: DataFrame, input_col: str, fields: Sequence[JsonField]
) -> DataFrame:
    """Add one column per field, extracted from the variant column ``input_col``."""
    raw_df = df.withColumns(
        {f.name: J.get_value_at_path(col(input_col), f.path) for f in fields}
    )
    return raw_df.withColumns({f.name: f.read(col(f.name)) for f in fields})


def shred(
    df: DataFrame, text: str, fields: Sequence[JsonField], position: str
) -> DataFrame:
    """Explode each JSON document into one row per element, keeping the other input columns.

    A document is an array of elements or a single object. Adds a 1-based ``position``, one column
    per field, and ``reason``, which is null unless the element is rejected: ``not_object``,
    ``missing_NAME`` or ``bad_NAME``. Any other document produces one row at position 0, with reason
    ``bad_document``, or ``oversized_document`` if it is JSON over the 128 MiB variant limit.
    Rejected rows keep their text in ``json_text``.

    Non-strict fields are only evaluated if they are used.
    """
    strict_fields = [field for field in fields if field.strict]
    element = col("_element")
    reason = (
        when(col(OVERSIZED), "oversized_document")
        .when(col(position) == 0, "bad_document")
        .when(~J.is_object(element), "not_object")
    )
    for field in strict_fields:
        is_missing = J.is_missing_or_null(J.get_value_at_path(element, field.path))
        field_error = when(is_missing, f"missing_{field.name}").otherwise(
            f"bad_{field.name}"
        )
        reason = reason.when(col(field.name).isNull(), field_error)

    elements_df = with_fields(_elements(df, text, position), "_element", strict_fields)
    validated_df = with_columns_once(elements_df, reason=reason).withColumn(
        "json_text",
        when(
            col("reason").isNotNull(),
            coalesce("json_text", json_text.to_json_text(element)),
        ),
    )
    optional_fields = [field for field in fields if not field.strict]
    return with_fields(validated_df, "_element", optional_fields).drop(
        "_element", OVERSIZED
    )


def fail_on_rejects(elements_df: DataFrame) -> DataFrame:
    """Make ``shred`` output fail the job at the first rejected row, with its reason and text."""
    error_message = concat_ws(": ", "reason", "json_text")
    return elements_df.filter(
        assert_true(col("reason").isNull(), error_message).isNull()
    )


def outer_apply(df: DataFrame, array: str, position: str, item: str) -> DataFrame:
    """Explode ``array`` into ``item`` with a 1-based position; null or empty arrays get 0."""
    exploded_df = df.select("*", posexplode_outer(array).alias(position, item)).drop(
        array
    )
    return exploded_df.withColumn(position, coalesce(col(position) + 1, lit(0)))


def _elements(df: DataFrame, text: str, position: str) -> DataFrame:
    """Explode documents into ``_element`` rows. Invalid ones get position 0 and ``json_text``."""
    elements = elements_of(col("_document"))
    is_bad = col("_elements").isNull()
    parsed_df = parse_documents(df, text, "_document").withColumn("_elements", elements)
    parsed_df = parsed_df.withColumns(
        {"_is_bad": is_bad, "json_text": when(is_bad, col(text))}
    )
    exploded_df = outer_apply(
        parsed_df.drop(text, "_document"), "_elements", position, "_element"
    )
    return exploded_df.filter(col("_is_bad") | (col(position) > 0)).drop("_is_bad")
