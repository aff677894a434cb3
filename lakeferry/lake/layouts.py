"""Schema strategies for lake tables: declared once, or inferred from each table's first file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lakeferry import readings
from lakeferry.functions import csv_fields
from lakeferry.functions.names import column, let
from lakeferry.functions.text_types import (
    TYPES,
    canonicalize_value,
    outgrown_fit,
    preferred_type,
    spark_type,
    widening_type_mask,
)
from lakeferry.lake.runs import LANDING_ORDER_COLUMNS, TABLE
from lakeferry.lake.table_files import packed_column_name
from lakeferry.operators import csv_rows
from lakeferry.operators.csv_inference import with_inferred_columns
from lakeferry.operators.frames import with_columns_once
from lakeferry.operators.joins import lookup_join
from lakeferry.operators.keys import earliest_per_key
from lakeferry.sources.scratch import materialize

# A table schema as (column name, CSV type) pairs.
Columns = Sequence[tuple[str, str]]
COLUMNS_TYPE = "array<struct<name: string, type: string>>"


class Layout(Protocol):
    """Interface for resolving table schemas and converting rows to and from their stored form."""

    @property
    def merge_key(self) -> str:
        """Name of the converted value column used as the merge key."""

    @property
    def common_columns(self) -> Columns:
        """The columns that every table is known to have."""

    @property
    def types(self) -> Sequence[str]:
        """The supported column types, sorted by name."""

    def describe(
        self, runs: DataFrame, lines: DataFrame, tables: DataFrame
    ) -> DataFrame:
        """Add the ``columns`` of each target table, existing or new, to runs with headers."""

    def convert(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return rows with validated values and ``bad_values``, plus the value column names."""

    def widened(self, runs: DataFrame, rows: DataFrame) -> DataFrame:
        """Return ``runs`` with ``columns`` widened to fit the ``rows`` of all accepted files."""

    def to_stored(self, columns: Columns) -> list[Column]:
        """Map the values produced by ``convert`` to a table's typed ``columns``."""

    def from_stored(self, columns: Columns) -> list[Column]:
        """Map a table's typed ``columns`` back to the values produced by ``convert``."""

    def to_packed(self, data_type: str, types: Column) -> Column:
        """Pack a row's ``data_type`` values into an array, given its table's column ``types``."""

    def table_facts(self) -> list[Column]:
        """Return the metadata that ``from_packed`` needs, derived from a table's ``columns``."""

    def from_packed(self) -> list[Column]:
        """Unpack a row into the values produced by ``convert``, using its ``table_facts``."""


@dataclass(frozen=True)
class DeclaredLayout:
    """Fixed schema: all tables share ``columns`` (name to CSV type) and merge on ``key``."""

    columns: Mapping[str, str]
    key: str

    @property
    def merge_key(self) -> str:
        return self.key

    @property
    def common_columns(self) -> Columns:
        return list(self.columns.items())

    @property
    def types(self) -> Sequence[str]:
        return sorted(set(self.columns.values()))

    def describe(
        self, runs: DataFrame, lines: DataFrame, tables: DataFrame
    ) -> DataFrame:
        fields = [
            struct(lit(name), lit(column_type))
            for name, column_type in self.columns.items()
        ]
        return runs.withColumn("columns", array(*fields).cast(COLUMNS_TYPE))

    def convert(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        return csv_rows.with_declared_values(rows, self.columns), list(self.columns)

    def widened(self, runs: DataFrame, rows: DataFrame) -> DataFrame:
        return runs

    def to_stored(self, columns: Columns) -> list[Column]:
        return list(map(column, self.columns))

    from_stored = to_stored

    def to_packed(self, data_type: str, types: Column) -> Column:
        return array(*map(column, self._names_of(data_type)))

    def table_facts(self) -> list[Column]:
        return []

    def from_packed(self) -> list[Column]:
        return [
            col(packed_column_name(data_type))[
                self._names_of(data_type).index(name)
            ].alias(name)
            for name, data_type in self.columns.items()
        ]

    def _names_of(self, data_type: str) -> list[str]:
        return [
            name
            for name, column_type in self.columns.items()
            if column_type == data_type
        ]


WEATHER_LAYOUT = DeclaredLayout(readings.CSV_COLUMNS, key="time")


@dataclass(frozen=True)
class InferredLayout:
    """Inferred schema: each table takes its columns from its first file and merges on ``key``.

    Types widen as later values require: int to bigint to double, and date to timestamp. Values stay
    validated strings in ``texts`` until written, so tables with different schemas merge in one job.
    """

    key: str = "time"
    merge_key = "merge_key"
    common_columns = ()
    types = tuple(sorted(TYPES))

    def describe(
        self, runs: DataFrame, lines: DataFrame, tables: DataFrame
    ) -> DataFrame:
        """Add table schemas to runs, inferring new ones from the first file with the key column.

        Only that file's well-formed rows are used for inference; a single repeated header line
        would otherwise turn every column into a string.
        """
        runs = self._with_unique_names(runs)
        first_runs = _get_first_runs_for_new_tables(
            runs.filter(col("key_index") >= 0), tables
        )
        rows = csv_rows.parse_data_rows(
            lines, first_runs.select("file_id", "header", "width")
        )
        new_tables = _with_table_columns(
            first_runs, rows.filter(csv_rows.row_shape_error().isNull())
        )
        schemas = tables.select(*TABLE, "columns").unionByName(
            new_tables.select(*TABLE, "columns")
        )
        return self._with_key_place(lookup_join(runs, schemas, TABLE, "left"))

    def describe_first_files(
        self, runs: DataFrame, lines: DataFrame, tables: DataFrame
    ) -> DataFrame:
        """Like ``describe``, but only for each new table's first file, inferring from all rows."""
        first_runs = _get_first_runs_for_new_tables(
            self._with_unique_names(runs), tables
        )
        rows = lookup_join(
            csv_rows.data_lines(lines), first_runs, ["file_id"], "left_semi"
        )
        return self._with_key_place(_with_table_columns(first_runs, rows))

    def convert(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        rows = with_columns_once(rows, texts=transform("indexes", csv_rows.field_at))
        rows = rows.withColumn("fits", zip_with("texts", "types", outgrown_fit))
        invalid_flags = zip_with(
            "fits",
            "types",
            lambda mask, dtype: mask.bitwiseAND(widening_type_mask(dtype)) == 0,
        )
        has_type_mismatch = array_max("fits").isNotNull()
        bad_values = when(
            has_type_mismatch, size(F.filter(invalid_flags, lambda flag: flag))
        ).otherwise(0)
        key = canonicalize_value(get("texts", "key_place"), get("types", "key_place"))
        values = {
            self.merge_key: key,
            "outgrown_fits": when(has_type_mismatch, col("fits")),
        }
        return rows.withColumns({"bad_values": bad_values, **values}), [
            "texts",
            *values,
        ]

    def widened(self, runs: DataFrame, rows: DataFrame) -> DataFrame:
        """Widen column types, aggregating only the few rows whose values don't already fit."""
        accepted_files = runs.filter(col("reason").isNull()).select("file_id")
        mismatched_rows = rows.filter(col("outgrown_fits").isNotNull())
        type_masks = (
            lookup_join(mismatched_rows, accepted_files, ["file_id"], "left_semi")
            .select(*TABLE, posexplode("outgrown_fits").alias("place", "fit"))
            .groupBy(*TABLE, "place")
            .agg(bit_and("fit").alias("types"))
            .groupBy(*TABLE)
            .agg(
                sort_array(collect_list(struct("place", "types")))["types"].alias(
                    "fitting"
                )
            )
        )

        def widen_field(field: Column, index: Column) -> Column:
            type_mask = coalesce(get("fitting", index), lit(-1))
            widened_type = preferred_type(
                widening_type_mask(field["type"]).bitwiseAND(type_mask)
            )
            return field.withField("type", widened_type)

        runs = lookup_join(runs, type_masks, TABLE, "left")
        return materialize(
            runs.withColumn("columns", transform("columns", widen_field)), "runs"
        )

    def to_stored(self, columns: Columns) -> list[Column]:
        return [
            col("texts")[index].cast(spark_type(data_type)).alias(name)
            for index, (name, data_type) in enumerate(columns)
        ]

    def from_stored(self, columns: Columns) -> list[Column]:
        texts = {name: column(name).cast("string") for name, _ in columns}
        keys = (
            canonicalize_value(texts[n], lit(t))
            for n, t in columns
            if n.lower() == self.key.lower()
        )
        key = next(keys, lit(None).cast("string"))
        return [key.alias(self.merge_key), array(*texts.values()).alias("texts")]

    def to_packed(self, data_type: str, types: Column) -> Column:
        texts = F.filter("texts", lambda _, index: types[index] == data_type)
        # Spark converts empty arrays to Arrow much faster than null arrays.
        values = when(array_contains(types, data_type), texts).otherwise(array())
        return values.cast(f"array<{spark_type(data_type)}>")

    def table_facts(self) -> list[Column]:
        types = col("columns.type")

        def get_packed_index(dtype: Column, index: Column) -> Column:
            return size(
                F.filter(types, lambda t, i: (t < dtype) | ((t == dtype) & (i < index)))
            )

        return [
            transform(types, get_packed_index).alias("packed_places"),
            self._key_place().alias("key_place"),
            get(types, self._key_place()).alias("key_type"),
        ]

    def from_packed(self) -> list[Column]:
        packed_values = concat(
            *(col(packed_column_name(t)).cast("array<string>") for t in self.types)
        )
        texts = let(
            packed_values,
            lambda packed: transform("packed_places", lambda i: packed[i]),
        )
        key_text = get(packed_values, get("packed_places", "key_place"))
        key = let(key_text, lambda text: canonicalize_value(text, col("key_type")))
        return [key.alias(self.merge_key), texts.alias("texts")]

    def _with_unique_names(self, runs: DataFrame) -> DataFrame:
        key_index = csv_fields.index_of(col("folded"), self.key.lower())
        return csv_rows.with_unique_names(runs).withColumn("key_index", key_index)

    def _with_key_place(self, runs: DataFrame) -> DataFrame:
        return runs.withColumn("key_place", self._key_place())

    def _key_place(self) -> Column:
        names = csv_fields.normalize_names(col("columns.name"))
        return csv_fields.index_of(names, self.key.lower())


def layout_from_dict(fields: Mapping) -> Layout:
    """Deserialize a layout from its ``dataclasses.asdict`` representation."""
    return DeclaredLayout(**fields) if "columns" in fields else InferredLayout(**fields)


def _get_first_runs_for_new_tables(runs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the earliest valid run with a header for each table not in ``tables``.

    The result is materialized so that the planner knows its size before joining it to the lines.
    """
    eligible_runs = runs.filter(col("valid") & col("header").isNotNull())
    first_runs = earliest_per_key(eligible_runs, TABLE, LANDING_ORDER_COLUMNS).join(
        tables, TABLE, "left_anti"
    )
    return materialize(first_runs, "founders")


def _with_table_columns(first_runs: DataFrame, rows: DataFrame) -> DataFrame:
    columns = transform("columns", lambda field: struct(field["name"], field["type"]))
    return with_inferred_columns(first_runs, rows).withColumn(
        "columns", columns.cast(COLUMNS_TYPE)
    )
