"""Load landed CSV files into lake tables, register the tables and record result messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    lower,
    size,
    struct,
    when,
    zeroifnull,
)

from lakeferry.catalog.messages import build_result_message
from lakeferry.functions import csv_fields
from lakeferry.functions.names import columns, quote_identifier
from lakeferry.lake.folders import LINEAGE_COLUMNS, open_table_folders
from lakeferry.lake.layouts import (
    COLUMNS_TYPE,
    InferredLayout,
    Layout,
    layout_from_dict,
)
from lakeferry.lake.runs import LANDING_ORDER_COLUMNS, TABLE, resolve_runs
from lakeferry.operators import csv_rows
from lakeferry.operators.frames import union_all
from lakeferry.operators.keys import earliest_per_key
from lakeferry.operators.merge import merge_latest
from lakeferry.operators.ordered_merge import OrderedMerge
from lakeferry.sources.external import Database, is_valid_catalog_name
from lakeferry.sources.files import escape_pattern
from lakeferry.sources.scratch import materialize, scratch_scope, run_concurrently
from lakeferry.sources.store import Append, Change, Replace, TableStore

DATABASES = "databases"
TABLES = "tables"
RUNS = "runs"
BAD_LINES = "bad_lines"

_TRACKS_LINEAGE = "keeps origins"
_TABLE_COLUMNS = (
    "container string, dataset string, table_name string, location string,"
    f" landed_at timestamp_ntz, file_id bigint, since_version int, columns {COLUMNS_TYPE},"
    " folder string, staged_in string, written_version int"
)


class UnknownTableError(LookupError):
    """Raised when the requested table is not registered."""


class LayoutError(ValueError):
    """Raised when a store has no lake, or the lake's layout differs from the requested one."""


class Lake:
    """A collection of lake tables under one root, loaded and committed together.

    Each table is a folder of plain Parquet files at the location given in its result messages,
    ``/container/output/delta/dataset/table`` under the path of ``store``. A load takes ``files``
    (id, landing time and run parameters) and their ``lines``, and rewrites only the affected
    tables. The store holds these metadata tables:

    * ``databases`` and ``tables``: an entry for each dataset, and one for each table with its
      location, folder, columns and first file;
    * ``runs``: one row per file, with its result message or rejection reason;
    * ``bad_lines``: the lines that couldn't be loaded, with reasons.

    Loads are idempotent: each file is loaded only once. The ``layout`` is fixed when the lake is
    created and can be omitted when opening an existing lake.
    """

    def __init__(self, store: TableStore, layout: Layout | None = None):
        if "layout" not in store.marks:
            if layout is None:
                raise LayoutError(f"there is no lake in {store.path}")
            store.commit({}, {"layout": asdict(layout)})
        self.store = store
        self.layout = layout_from_dict(store.marks["layout"])
        if layout not in (None, self.layout):
            raise LayoutError(
                f"the lake in {store.path} has {self.layout}, not {layout}"
            )
        self._folders = open_table_folders(store.spark, store.path, self.layout)

    def load(self, files: DataFrame, lines: DataFrame) -> None:
        """Load the files with the same result as loading them sequentially in landing order.

        A table's first file creates it and later files are upserted. A file with duplicates of a
        key that is already in the table at that point is ambiguous and is rejected entirely.
        """
        with scratch_scope(self.store.spark):
            runs = self._runs(files, lines, self.layout.describe)
            if RUNS in self.store and runs.isEmpty():
                return
            parsed_rows, existing_rows = run_concurrently(
                self.store.spark,
                lambda: self._parse(runs, lines),
                lambda: self._stored_rows(runs),
            )
            merge = OrderedMerge(
                existing_rows,
                _filter_valid_rows(parsed_rows),
                TABLE,
                self.layout.merge_key,
                LANDING_ORDER_COLUMNS,
            )
            runs = _mark_rejected_runs(runs, merge.refused, "ambiguous_keys")
            self.store.commit(self._changes(runs, parsed_rows, merge.rewritten))
        self.finish_load()

    def newest_wins(self, files: DataFrame, lines: DataFrame) -> dict[str, Change]:
        """Return the changes to upsert files in any order, keeping the latest landed row per key.

        To identify the latest row, this enables lineage tracking: from now on, rows have three
        extra trailing columns, ``_landed_at``, ``_file_id`` and ``_line_no``.
        """
        runs = self._runs(files, lines, self.layout.describe)
        if _TRACKS_LINEAGE not in self.store.marks:
            self.store.commit({}, {_TRACKS_LINEAGE: True})
        parsed_rows = self._parse(runs, lines)
        existing_rows = self._stored_rows(runs)
        keys = [*TABLE, self.layout.merge_key]
        latest_rows = merge_latest(
            existing_rows,
            _filter_valid_rows(parsed_rows),
            keys,
            list(LINEAGE_COLUMNS),
            keep_newer=True,
        )
        return self._changes(runs, parsed_rows, lambda: latest_rows)

    def load_first_files(self, files: DataFrame, lines: DataFrame) -> None:
        """Create each missing table from all rows of its first file, including ragged rows.

        Existing tables are unchanged, and later files are left for ``load``.
        """
        if not isinstance(self.layout, InferredLayout):
            raise TypeError(
                "only inferred types are sure to fit all rows of a first file"
            )
        with scratch_scope(self.store.spark):
            runs = self._runs(files, lines, self.layout.describe_first_files)
            parsed_rows = self._parse(runs, csv_rows.data_lines(lines), keep_all=True)
            self.store.commit(
                self._changes(
                    runs, parsed_rows, lambda: _filter_valid_rows(parsed_rows)
                )
            )
        self.finish_load()

    def finish_load(self) -> None:
        """Publish any tables still staged by the last committed load to their folders.

        This runs before every table access, so it also completes an interrupted load.
        """
        if TABLES in self.store:
            self._folders.place(self.store.read(TABLES), self.store.version)

    def unseen(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that have not been processed yet."""
        return files.join(
            self.store.read_or_empty(RUNS, "file_id bigint"), "file_id", "left_anti"
        )

    def rows(self) -> DataFrame:
        """Read the rows from all table folders, each with the columns identifying its table."""
        return self._folders.read(self.tables())

    def with_row_counts(self, tables: DataFrame, **count_columns: str) -> DataFrame:
        """Add the ``row_count`` of each table's folder to the given ``tables`` entries.

        Each of ``count_columns`` names a declared column whose values are also counted.
        """
        return self._folders.with_counts(tables, count_columns)

    def databases(self) -> DataFrame:
        """Return the lowercase ``name`` of each database."""
        return self.store.read_or_empty(DATABASES, "name string")

    def tables(self) -> DataFrame:
        """Return one metadata row per table."""
        self.finish_load()
        return self.store.read_or_empty(TABLES, _TABLE_COLUMNS)

    def latest_tables(self) -> DataFrame:
        """Return the ``tables`` entries written by the latest load."""
        return self.tables().filter(col("written_version") == self.store.version)

    def runs(self) -> DataFrame:
        """Return one row per processed file. Successfully loaded files have a ``message``."""
        return self.store.read(RUNS)

    def latest_runs(self) -> DataFrame:
        """Return the ``runs`` added by the latest load."""
        return self.store.read_last_written(RUNS)

    def messages(self) -> DataFrame:
        """Return the result message of every loaded file, in the format the SQL side expects."""
        loaded_runs = self.runs().filter(col("message").isNotNull())
        return loaded_runs.selectExpr(
            "file_id message_id", "landed_at received_at", "message doc"
        )

    def quarantine(self) -> DataFrame:
        """Return bad lines and rejected files with their reasons. Files have a null ``line_no``."""
        rejected_files = (
            self.runs().filter(col("reason").isNotNull()).select("file_id", "reason")
        )
        return union_all([self.store.read(BAD_LINES), rejected_files])

    def table(self, dataset: str, table_name: str) -> DataFrame:
        """Read the typed rows of the table registered under these names (case-insensitive)."""
        entry = self._first_entry(
            _matches_table(dataset, table_name), f"{dataset}.{table_name}"
        )
        return self.store.spark.sql(self._query(entry))

    def table_at(self, location: str) -> DataFrame:
        """Read the typed rows of the table at ``location``, as given in its result messages.

        This also works for a table whose name is shadowed by an earlier table.
        """
        entry = self._first_entry(col("location") == location.rstrip("/"), location)
        return self.store.spark.sql(self._query(entry))

    def expose(
        self, dataset: str, table_name: str, location: str | None = None
    ) -> bool:
        """Register a table's folder as the view ``dataset.table_name``; return True on success.

        Uses the table at ``location``, or by default the one registered under these names.
        Returns False if there is no such table or the names are not valid catalog identifiers.
        """
        if not (is_valid_catalog_name(dataset) and is_valid_catalog_name(table_name)):
            return False
        predicate = (
            col("location") == location
            if location
            else _matches_table(dataset, table_name)
        )
        try:
            entry = self._first_entry(predicate, table_name)
        except UnknownTableError:
            return False
        folder = f"{self.store.path}/{DATABASES}/{dataset.lower()}"
        database = Database.create_if_absent(self.store.spark, dataset, folder)
        database.declare_view(table_name, self._query(entry))
        return True

    def _first_entry(self, predicate: Column, identifier: str) -> Row:
        """Return the matching table entry, choosing the earliest created if names collide."""
        table = (
            self.tables()
            .filter(predicate)
            .orderBy("since_version", *LANDING_ORDER_COLUMNS)
            .first()
        )
        if table is None:
            raise UnknownTableError(f"no table is registered as {identifier}")
        return table

    def _query(self, table: Row) -> str:
        select_list = ", ".join(quote_identifier(name) for name, _ in table["columns"])
        folder = escape_pattern(self.store.path + table["folder"])
        return f"SELECT {select_list} FROM parquet.{quote_identifier(folder)}"

    def _runs(
        self, files: DataFrame, lines: DataFrame, describe: Callable
    ) -> DataFrame:
        """Match unprocessed files to their table schemas, setting ``reason`` for rejected files."""
        runs_with_headers = resolve_runs(self.unseen(files)).join(
            csv_rows.headers(lines), "file_id", "left"
        )

        header_names = col("folded")
        expected_names = csv_fields.normalize_names(col("columns.name"))
        has_missing_columns = expected_names.isNull() | (
            size(csv_fields.missing_names(header_names, expected_names)) > 0
        )
        reason = (
            when(~col("valid"), "no_table_name")
            .when(col("header").isNull(), "no_header")
            .when(has_missing_columns, "missing_columns")
            .when(
                size(csv_fields.duplicate_names(header_names, expected_names)) > 0,
                "repeated_columns",
            )
        )
        match_columns = {
            "reason": reason,
            "indexes": csv_rows.field_indexes(expected_names),
        }
        return materialize(
            describe(runs_with_headers, lines, self.tables()).withColumns(
                match_columns
            ),
            "runs",
        )

    def _parse(
        self, runs: DataFrame, lines: DataFrame, keep_all: bool = False
    ) -> DataFrame:
        """Parse accepted files once into typed values, or a ``reason`` and ``line`` if invalid."""
        accepted_runs = runs.filter(col("reason").isNull()).withColumn(
            "types", col("columns.type")
        )
        rows, value_columns = self.layout.convert(
            csv_rows.parse_lines_after_header(lines, accepted_runs)
        )
        if not keep_all:
            reason = csv_rows.row_shape_error().when(col("bad_values") > 0, "bad_value")
            rows = rows.withColumn("reason", reason)
        bad_line = when(col("reason").isNotNull(), col("line")).alias("line")
        parsed_rows = rows.select(
            *TABLE,
            *columns(value_columns),
            *LANDING_ORDER_COLUMNS,
            "line_no",
            "reason",
            bad_line,
        )
        return materialize(parsed_rows, "rows")

    def _stored_rows(self, runs: DataFrame) -> DataFrame:
        """Read the existing rows of the accepted files' target tables.

        A merge scans them several times, so they are materialized to avoid rereading small files.
        """
        target_tables = runs.filter(col("reason").isNull()).select(*TABLE).distinct()
        rows = self._folders.read(self.tables().join(target_tables, TABLE, "left_semi"))
        if _TRACKS_LINEAGE not in self.store.marks:
            rows = rows.drop(*LINEAGE_COLUMNS)
        return materialize(rows, "stored") if TABLES in self.store else rows.limit(0)

    def _changes(
        self, runs: DataFrame, parsed_rows: DataFrame, merge: Callable[[], DataFrame]
    ) -> dict[str, Change]:
        """Stage the rows returned by ``merge`` and return the metadata changes to commit."""
        spark, runs = self.store.spark, self.layout.widened(
            runs, _filter_valid_rows(parsed_rows)
        )
        loaded_runs = runs.filter(col("reason").isNull())
        existing_tables = self.tables()
        merged_rows, updated_tables = run_concurrently(
            spark,
            merge,
            lambda: materialize(
                self._folders.with_places(self._entries(loaded_runs, existing_tables)),
                "tables",
            ),
        )
        _, audit_changes = run_concurrently(
            spark,
            lambda: self._folders.stage(
                updated_tables, merged_rows, _TRACKS_LINEAGE in self.store.marks
            ),
            lambda: _records(runs, parsed_rows),
        )
        databases = updated_tables.select(lower("dataset").alias("name")).distinct()
        return {
            DATABASES: Append(databases.join(self.databases(), "name", "left_anti")),
            TABLES: Replace(
                existing_tables.join(updated_tables, TABLE, "left_anti").unionByName(
                    updated_tables
                )
            ),
            **audit_changes,
        }

    def _entries(self, loaded_runs: DataFrame, existing_tables: DataFrame) -> DataFrame:
        """Build an entry per loaded table. Existing tables keep their original file and version."""
        version = lit(self.store.version + 1)
        creation_columns = [*LANDING_ORDER_COLUMNS, "since_version"]
        run_metadata = loaded_runs.select(
            *TABLE, *LANDING_ORDER_COLUMNS, "location", "columns"
        )
        first_runs = earliest_per_key(run_metadata, TABLE, LANDING_ORDER_COLUMNS)
        creation_metadata = existing_tables.select(
            *TABLE, struct(*creation_columns).alias("earlier")
        )
        return (
            first_runs.withColumns(
                {"since_version": version, "written_version": version}
            )
            .join(creation_metadata, TABLE, "left")
            .withColumns(
                {name: coalesce(f"earlier.{name}", name) for name in creation_columns}
            )
            .drop("earlier")
        )


def _matches_table(dataset: str, table_name: str) -> Column:
    same_dataset = lower("dataset") == lower(lit(dataset))
    return same_dataset & (lower("table_name") == lower(lit(table_name)))


def _filter_valid_rows(parsed_rows: DataFrame) -> DataFrame:
    return parsed_rows.filter(col("reason").isNull()).drop("reason", "line")


def _mark_rejected_runs(
    runs: DataFrame, rejected_files: DataFrame, reason: str
) -> DataFrame:
    rejections = rejected_files.select("file_id", lit(reason).alias("verdict"))
    joined_runs = runs.join(rejections, "file_id", "left")
    return joined_runs.withColumn("reason", coalesce("reason", "verdict")).drop(
        "verdict"
    )


def _records(runs: DataFrame, parsed_rows: DataFrame) -> dict[str, Change]:
    """Build appends that log each file's result message or rejection and quarantine bad lines."""
    is_accepted = col("reason").isNull()
    row_counts = parsed_rows.groupBy("file_id").agg(
        count_if(is_accepted).alias("good_rows"), count("reason").alias("bad_rows")
    )
    run_log = runs.join(row_counts, "file_id", "left").select(
        *LANDING_ORDER_COLUMNS,
        *TABLE,
        "reason",
        zeroifnull("good_rows").alias("good_rows"),
        zeroifnull("bad_rows").alias("bad_rows"),
        when(is_accepted, build_result_message()).alias("message"),
        current_timestamp().alias("finished_at"),
    )
    bad_lines = parsed_rows.filter(~is_accepted).select(
        "file_id", "line_no", "reason", "line"
    )
    return {RUNS: Append(run_log), BAD_LINES: Append(bad_lines)}
