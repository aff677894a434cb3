"""Profile the paths and types in JSON documents with an unknown schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from lakeferry.functions import json_text
from lakeferry.functions import json_values as J
from lakeferry.functions.names import let
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.json_shred import OVERSIZED, elements_of, parse_documents

_PATH_VALUES_TYPE = "array<struct<path: string, value: variant>>"


def path_profile(df: DataFrame, text: str) -> DataFrame:
    """Return ``value_count`` and ``doc_count`` per ``path`` and ``json_type``, at every depth.

    Each row is one document: an array of elements or a single object. Any other text is ignored,
    but valid JSON too large for a variant fails the job. Each element has the root path ``$``.
    Object members append a dot and their key, and array items append ``[*]``.

    Each document is traversed breadth-first within its row, so only counts are shuffled.
    """
    parsed_df = parse_documents(df.select(col(text).alias("text")), "text", "document")
    size_error = when(
        col(OVERSIZED), raise_error("a document is too large for a variant")
    )
    elements = coalesce(elements_of(col("document")), size_error)
    root_nodes = transform(
        elements, lambda element: _path_value_struct(lit("$"), element)
    )
    max_depth = regexp_count("text", lit(r"[\[{]")) + 1
    initial_state = _traversal_state(F.array().cast("array<string>"), root_nodes)
    final_state = aggregate(
        array_repeat(lit(0), max_depth), initial_state, _traverse_level
    )
    traversed_df = with_columns_once(parsed_df, visits=final_state["visits"])

    lists = posexplode(F.array("visits", array_distinct("visits"))).alias(
        "per_doc", "list"
    )
    visits_df = traversed_df.select(lists).select(
        "per_doc", explode("list").alias("visit")
    )
    counts_df = visits_df.groupBy("visit").agg(
        count_if(col("per_doc") == 0).alias("value_count"),
        F.sum("per_doc").alias("doc_count"),
    )
    parts = split("visit", " ", 2)
    path = parts[1].alias("path")
    json_type = parts[0].alias("json_type")
    return counts_df.select(path, json_type, "value_count", "doc_count")


def _path_value_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _traversal_state(visits: Column, level: Column) -> Column:
    """Build a struct of the ``visits`` so far (type and path) and the next ``level`` of nodes."""
    return struct(visits.alias("visits"), level.cast(_PATH_VALUES_TYPE).alias("level"))


def _traverse_level(state: Column, _: Column) -> Column:
    def advance_state(nodes: Column) -> Column:
        return _traversal_state(
            concat(state["visits"], nodes["visit"]), flatten(nodes["children"])
        )

    next_state = let(transform(state["level"], _expand_node), advance_state)
    return when(size(state["level"]) > 0, next_state).otherwise(state)


def _expand_node(placed: Column) -> Column:
    """Expand a (path, value) struct into its ``visit`` entry and its ``children`` with paths."""
    path = placed["path"]

    def build_node(json_type: Column, children: Column) -> Column:
        visit = concat_ws(" ", json_type, path)
        return struct(
            visit.alias("visit"), children.cast(_PATH_VALUES_TYPE).alias("children")
        )

    def with_member_path(entry: Column) -> Column:
        return _path_value_struct(concat_ws(".", path, entry["key"]), entry["value"])

    def with_item_path(value: Column) -> Column:
        return _path_value_struct(concat(path, lit("[*]")), value)

    def expand_container(value: Column) -> Column:
        members = transform(J.members(value), with_member_path)
        items = transform(J.as_array(value), with_item_path)
        array = let(
            items, lambda arr: when(arr.isNotNull(), build_node(lit("array"), arr))
        )
        return when(J.is_object(value), build_node(lit("object"), members)).otherwise(
            array
        )

    def expand_scalar(json_type: Column) -> Column:
        return when(json_type.isNotNull(), build_node(json_type, F.array()))

    value = placed["value"]
    reparsed = let(json_text.parse_verbatim(value), expand_container)
    return coalesce(
        expand_container(value), let(J.scalar_type(value), expand_scalar), reparsed
    )
