"""Load a single table from CSV files, one batch at a time.

Use this for a feed that needs more than a ``Lake`` offers: a composite key, a custom delimiter,
or an explicit schema with arbitrary types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    bit_and,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from lakeferry.catalog.messages import build_table_message
from lakeferry.functions import csv_fields
from lakeferry.functions.declarations import schema_to_sql_columns
from lakeferry.functions.names import quote_identifier
from lakeferry.functions.text_types import (
    TYPES,
    convert,
    fits_no_widening,
    compatible_type_mask,
    preferred_type,
    spark_type,
    widening_type_mask,
)
from lakeferry.operators import csv_rows
from lakeferry.operators.conform import MissingColumnsError, require_columns
from lakeferry.operators.keys import repeated_keys
from lakeferry.operators.merge import upsert
from lakeferry.sources.external import Database, is_valid_catalog_name
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.store import Append, Change, Replace, TableStore
from lakeferry.sources.text_files import number_lines, scan_text

ROWS = "rows"
BAD_LINES = "bad_lines"
MANIFEST = "manifest"

_TYPE_WIDENING = "types widen"


class DuplicateKeyError(ValueError):
    """A batch contains a duplicate key, but the table requires unique keys."""


@dataclass(frozen=True)
class SingleTable:
    """The table ``dataset.name``, persisted in ``store`` and upserted on ``keys``.

    By default, all rows that share a new key are inserted, and only cause an ambiguous match if
    the batch is loaded again. With ``unique_keys``, such a batch is rejected on the first load.
    """

    store: TableStore
    dataset: str
    name: str
    keys: Sequence[str] = ("time",)
    unique_keys: bool = False

    def load(
        self, csv_path: str, schema: str | None = None, delimiter: str = ","
    ) -> str:
        """Load the CSV files at ``csv_path`` as one batch and return the result message.

        Each file is parsed with its own header, and large files are split across tasks. The first
        batch creates the table from ``schema`` if given, or else from the first file's columns with
        inferred types. Later batches are conformed to the table and upserted; inferred types widen
        as needed, from int to bigint to double and from date to timestamp. Lines with the wrong
        field count or a failed cast go to ``bad_lines``, and each load appends a row to
        ``manifest``. The message reports the folder that now holds the rows.

        A rejected batch leaves the table unchanged and raises ``MissingColumnsError``,
        ``AmbiguousMatchError`` or ``DuplicateKeyError``.
        """
        with scratch_scope(self.store.spark):
            parsed_df = self._parse(csv_path, schema, delimiter)
            is_valid = col("reason").isNull()
            changes = self._merge(parsed_df.filter(is_valid).select("row.*"), csv_path)
            changes[BAD_LINES] = Append(parsed_df.filter(~is_valid).drop("row"))
            self.store.commit(
                changes, {} if ROWS in self.store else {_TYPE_WIDENING: not schema}
            )
        self.register()
        identifiers = map(lit, [self.dataset, self.name, *self.store.folders(ROWS)])
        message = build_table_message(
            *identifiers, schema_to_sql_columns(self.store.schema(ROWS))
        )
        return self.store.spark.range(1).select(message).first()[0]

    def rows(self) -> DataFrame:
        """Return the stored rows."""
        return self.store.read(ROWS)

    def register(self) -> None:
        """Register the table's current location in the Spark catalog, if its name is valid there.

        This is idempotent, so rerunning it repairs a load that failed between commit and register.
        """
        if is_valid_catalog_name(self.dataset) and is_valid_catalog_name(self.name):
            (folder,) = self.store.folders(ROWS)
            schema_ddl = self.store.schema(ROWS).toDDL()
            database = Database.create_if_absent(self.store.spark, self.dataset)
            database.declare_table(self.name, schema_ddl, folder, owner=self.store.path)

    def _merge(self, source_df: DataFrame, csv_path: str) -> dict[str, Change]:
        """Build the changes that upsert a batch into the table and record it in the manifest."""
        require_columns(source_df, list(self.keys))
        if self.unique_keys and (
            duplicate := repeated_keys(source_df, self.keys).first()
        ):
            raise DuplicateKeyError(
                f"{csv_path} repeats the key {duplicate[: len(self.keys)]}"
            )
        merged_df = source_df
        if ROWS in self.store:
            target_df = self.rows().to(source_df.schema.toNullable())
            merged_df = upsert(target_df, source_df, self.keys)
        manifest_entry = source_df.agg(
            lit(csv_path).alias("source"),
            count("*").alias("good_rows"),
            schema_to_sql_columns(merged_df.schema).alias("columns"),
            current_timestamp().alias("finished_at"),
        )
        return {ROWS: Replace(merged_df), MANIFEST: Append(manifest_entry)}

    def _parse(
        self, csv_path: str, schema_ddl: str | None, delimiter: str
    ) -> DataFrame:
        """Parse each data line into a typed ``row``, or a rejection ``reason`` and the raw line."""
        lines = number_lines(scan_text(self.store.spark.read, csv_path))
        lines = lines.withColumnRenamed("path", "file_id")
        headers = csv_rows.with_unique_names(csv_rows.headers(lines, delimiter))
        headers = materialize(headers, "headers")
        if ROWS in self.store or schema_ddl:
            schema = (
                self.store.schema(ROWS)
                if ROWS in self.store
                else StructType.fromDDL(schema_ddl)
            )
            aligned_df = _align_fields_by_name(lines, headers, schema.names, delimiter)
            if self.store.marks.get(_TYPE_WIDENING):
                schema = _widen_schema(
                    aligned_df.filter(csv_rows.row_shape_error().isNull()), schema
                )
        else:
            names = headers.agg(min_by("names", "file_id")).first()[0] or list(
                self.keys
            )
            aligned_df = _align_fields_by_name(lines, headers, names, delimiter)
            schema = _infer_schema(
                aligned_df.filter(csv_rows.row_shape_error().isNull()), names
            )

        raw_values = [col("texts")[i] for i in range(len(schema))]
        if self.store.marks.get(_TYPE_WIDENING):
            # A plain cast would truncate a timestamp string in a date column that was not widened.
            values = list(map(convert, raw_values, _to_csv_types(schema)))
        else:
            values = [
                raw.try_cast(field.dataType) for raw, field in zip(raw_values, schema)
            ]
        cast_failed = array(
            *(
                raw.isNotNull() & value.isNull()
                for raw, value in zip(raw_values, values)
            )
        )
        reason = csv_rows.row_shape_error().when(array_max(cast_failed), "bad_value")
        parsed_df = aligned_df.withColumn("reason", reason).select(
            col("file_id").alias("source"),
            "line_no",
            "reason",
            when(col("reason").isNotNull(), col("line")).alias("line"),
            struct(*(v.alias(name) for v, name in zip(values, schema.names))).alias(
                "row"
            ),
        )
        return materialize(parsed_df, "delivery")


def _align_fields_by_name(
    lines: DataFrame, headers: DataFrame, names: list[str], delimiter: str
) -> DataFrame:
    """Add a ``texts`` array of each line's fields in ``names`` order, using its file's header."""
    required = csv_fields.normalize_names(lit(names))
    missing = csv_fields.missing_names(col("folded"), required)
    if (
        invalid_file := headers.filter(size(missing) > 0)
        .select("file_id", missing)
        .first()
    ):
        raise MissingColumnsError(
            f"{invalid_file[0]} lacks the columns {invalid_file[1]}"
        )
    files = headers.withColumn("indexes", csv_rows.field_indexes(required))
    parsed_df = csv_rows.parse_lines_after_header(lines, files, delimiter)
    return parsed_df.withColumn("texts", transform("indexes", csv_rows.field_at))


def _infer_schema(df: DataFrame, names: list[str]) -> StructType:
    return _resolve_schema(df, names, map(_common_type_mask, range(len(names))))


def _widen_schema(df: DataFrame, schema: StructType) -> StructType:
    """Widen an inferred ``schema`` to fit ``df``, ignoring rows that no widening can fit."""
    types = _to_csv_types(schema)
    invalid_flags = zip_with("texts", lit(types), fits_no_widening)
    type_masks = (
        widening_type_mask(lit(data_type)).bitwiseAND(
            coalesce(_common_type_mask(i), lit(-1))
        )
        for i, data_type in enumerate(types)
    )
    valid_df = df.filter(~array_max(invalid_flags).eqNullSafe(True))
    return _resolve_schema(valid_df, schema.names, type_masks)


def _to_csv_types(inferred_schema: StructType) -> list[str]:
    by_spark_name = {spark_type(name): name for name in TYPES}
    return [by_spark_name[field.dataType.simpleString()] for field in inferred_schema]


def _common_type_mask(place: int) -> Column:
    return bit_and(compatible_type_mask(col("texts")[place]))


def _resolve_schema(
    df: DataFrame, names: list[str], type_masks: Iterable[Column]
) -> StructType:
    types = df.agg(*map(preferred_type, type_masks)).first()
    fields = (
        f"{quote_identifier(name)} {spark_type(data_type)}"
        for name, data_type in zip(names, types)
    )
    return StructType.fromDDL(", ".join(fields))
