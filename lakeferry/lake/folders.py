"""Lake table storage: plain Parquet at the published locations, readable by any engine.

A load first writes all its tables to staging. After the commit, each staged folder is swapped in
with two renames. Previous files are archived under ``_earlier`` and never deleted.

On mounted storage, Spark tasks do this directly. Other storage is accessed through Hadoop, with one
partitioned write per distinct schema.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    format_string,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from lakeferry.functions import paths, stored_names
from lakeferry.functions.names import column, quote_identifier
from lakeferry.functions.text_types import spark_type
from lakeferry.lake import table_files
from lakeferry.lake.layouts import COLUMNS_TYPE, Columns, Layout
from lakeferry.lake.runs import TABLE
from lakeferry.operators.frames import union_all
from lakeferry.operators.joins import lookup_join
from lakeferry.session import default_settings
from lakeferry.sources import files
from lakeferry.sources.mounted import MountedVolume, flat_map, is_mounted, local_path
from lakeferry.sources.scratch import materialize, scratch_path, scratch_scope

# Row lineage columns. Lakes that track lineage store them with a leading underscore.
LINEAGE_COLUMNS = {"landed_at": "timestamp", "file_id": "bigint", "line_no": "bigint"}

# Temporary columns added alongside a table's data columns.
_FILE = "lakeferry_file"
_STAGED_TABLE = "lakeferry_table"
_TYPES = "lakeferry_types"

# Up to this many folders, renaming on the driver is faster than launching a Spark job.
_FEW_FOLDERS = 100

# Writing many small tables is slow despite their size, so disable AQE coalescing to use all tasks.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class TableFolders:
    """Table storage under ``root``. Tables are passed as rows of names, columns and locations."""

    spark: SparkSession
    root: str
    layout: Layout

    def with_places(self, tables: DataFrame) -> DataFrame:
        """Add each table's ``folder`` under the root and a new staging path, ``staged_in``."""
        container, dataset, name = (
            stored_names.encode_folder_name(col(part)) for part in TABLE
        )
        staging_path = format_string(
            f"/_staged/{uuid.uuid4().hex}/%s/{_STAGED_TABLE}=%s",
            _digest(to_json("columns")),
            _digest(col("location")),
        )
        folder = paths.storage_path(container, paths.LAKE_AREA, dataset, name)
        return tables.withColumns({"folder": folder, "staged_in": staging_path})

    def read(self, tables: DataFrame) -> DataFrame:
        """Read ``tables`` into the layout's value columns, with table names and lineage."""
        folders_by_schema = defaultdict(list)
        for folder, columns in tables.select("folder", "columns").toLocalIterator():
            folders_by_schema[tuple(columns)].append(folder)
        scans = [
            self._scan(columns, folders).select(
                _FILE,
                *self.layout.from_stored(columns),
                *(col(f"_{name}").alias(name) for name in LINEAGE_COLUMNS),
            )
            for columns, folders in folders_by_schema.items()
            or [(self.layout.common_columns, [])]
        ]
        return _with_table_names(union_all(scans))

    def with_counts(
        self, tables: DataFrame, count_columns: Mapping[str, str]
    ) -> DataFrame:
        """Add each table's ``row_count`` and its non-null counts for ``count_columns``."""
        folders = (folder for (folder,) in tables.select("folder").toLocalIterator())
        exprs = {"row_count": lit(1)} | {
            name: column(source) for name, source in count_columns.items()
        }
        by_file = self._scan(self.layout.common_columns, folders).groupBy(_FILE)
        counts = by_file.agg(*(count(expr).alias(name) for name, expr in exprs.items()))
        totals = (
            _with_table_names(counts)
            .groupBy(*TABLE)
            .agg(*(F.sum(n).alias(n) for n in exprs))
        )
        return tables.join(totals, TABLE, "left").fillna(0, list(exprs))

    def stage(self, tables: DataFrame, rows: DataFrame, with_origins: bool) -> None:
        """Write each table's ``rows`` to its ``staged_in`` path.

        Raises ``FileExistsError`` if a new table's target folder already exists.
        """
        write_path = regexp_extract("staged_in", "(.*)/", 1).alias("write")
        columns_by_path = dict(
            tables.select(write_path, "columns").distinct().collect()
        )
        staged_table = substring_index("staged_in", "=", -1).alias(_STAGED_TABLE)
        rows = lookup_join(rows, tables.select(*TABLE, write_path, staged_table), TABLE)
        lineage_cols = [
            col(name).alias(f"_{name}") for name in LINEAGE_COLUMNS if with_origins
        ]

        def write_tables(folder: str, df: DataFrame) -> None:
            value_cols = self.layout.to_stored(columns_by_path[folder])
            typed_df = df.select(*value_cols, *lineage_cols, _STAGED_TABLE)
            # Rebalance so each small table gets one file and large tables are split across tasks.
            rebalanced_df = typed_df.hint("rebalance", _STAGED_TABLE)
            rebalanced_df.write.partitionBy(_STAGED_TABLE).parquet(self.root + folder)
            typed_df.drop(_STAGED_TABLE).limit(0).write.parquet(
                f"{self.root}{folder}/no_rows"
            )

        rows_by_path = self._split(rows, list(columns_by_path))
        with default_settings(
            self.spark, _NO_COALESCE_CONF
        ), ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(write_tables), *write_args
                )
                for write_args in rows_by_path.items()
            ]
        for future in futures:
            future.result()
        self._complete(tables)

    def place(self, tables: DataFrame, version: int) -> None:
        """Swap in the staged folders of the ``tables`` written in ``version``. Idempotent."""
        success_marker = f"{self.root}/_earlier/{version:08d}/_PLACED"
        if files.exists(self.spark, success_marker):
            return
        root = self.root

        def swap_folder(volume: files.Volume | MountedVolume, table: Row) -> None:
            staging_path = root + table["staged_in"]
            target_path = root + table["folder"]
            if volume.exists(staging_path):
                if not table["is_new"] and volume.exists(target_path):
                    volume.rename(
                        target_path, f"{root}/_earlier/{version:08d}{table['folder']}"
                    )
                volume.rename(staging_path, target_path)

        self._for_each(
            _plan_moves(tables.filter(col("written_version") == version)), swap_folder
        )
        files.create_folder(self.spark, success_marker)

    def _for_each(self, moves: DataFrame, action: Callable[..., None]) -> None:
        files.for_each(moves, partial(action, files.Volume(self.spark, self.root)))

    def _scan(self, columns: Columns, folders: Iterable[str]) -> DataFrame:
        """Read ``columns`` and any lineage columns from ``folders``, adding the source file path."""
        stored_columns = [
            *columns,
            *((f"_{name}", data_type) for name, data_type in LINEAGE_COLUMNS.items()),
        ]
        schema_ddl = ", ".join(
            f"{quote_identifier(name)} {spark_type(data_type)}"
            for name, data_type in stored_columns
        )
        reader = self.spark.read.format("parquet").schema(schema_ddl)
        df = files.load_paths(
            self.spark, reader, (self.root + folder for folder in folders)
        )
        return df.withColumn(_FILE, df.metadataColumn("_metadata")["file_path"])

    def _split(self, rows: DataFrame, write_paths: list[str]) -> dict[str, DataFrame]:
        """Partition ``rows`` by ``write`` path, materializing them once if there are several."""
        if len(write_paths) <= 1:
            return dict.fromkeys(write_paths, rows)
        folder = scratch_path(self.spark, "rows-by-columns")
        rows = rows.withColumn("write", substring_index("write", "/", -1))
        rows.hint("rebalance", "write").write.partitionBy("write").parquet(folder)
        partitions = set(files.list_names(self.spark, folder))
        schema = rows.drop("write").schema

        def read_partition(name: str) -> DataFrame:
            return self.spark.read.schema(schema).parquet(
                *[f"{folder}/{name}"] * (name in partitions)
            )

        return {
            path: read_partition(f"write={path.rpartition('/')[2]}")
            for path in write_paths
        }

    def _complete(self, tables: DataFrame) -> None:
        """Stage a schema-only file for empty tables and check new tables for folder conflicts."""
        volume = files.Volume(self.spark, self.root)

        def finalize_table(table: Row) -> None:
            staging_path = self.root + table["staged_in"]
            target_path = self.root + table["folder"]
            if table["is_new"] and volume.exists(target_path):
                raise _folder_conflict_error(target_path)
            if not volume.exists(staging_path):
                volume.copy(f"{staging_path.rpartition('/')[0]}/no_rows", staging_path)

        files.for_each(_plan_moves(tables), finalize_table)


class MountedTableFolders(TableFolders):
    """``TableFolders`` that Spark tasks access directly, so tables are processed in parallel."""

    def read(self, tables: DataFrame) -> DataFrame:
        passthrough_cols = [*TABLE, *self.layout.table_facts()]
        types = self.layout.types
        lineage_types = {
            f"_{name}": data_type for name, data_type in LINEAGE_COLUMNS.items()
        }
        rows = table_files.read_rows(
            self._located(tables, "folder"), passthrough_cols, types, lineage_types
        )
        return rows.select(
            *TABLE,
            *self.layout.from_packed(),
            *(col(f"_{name}").alias(name) for name in LINEAGE_COLUMNS),
        )

    def with_counts(
        self, tables: DataFrame, count_columns: Mapping[str, str]
    ) -> DataFrame:
        declared_names = {name.lower(): name for name, _ in self.layout.common_columns}
        count_columns = {
            name: declared_names[source.lower()]
            for name, source in count_columns.items()
        }
        counts = table_files.count_rows(
            self._located(tables, "folder"), TABLE, count_columns
        )
        count_names = ["row_count", *count_columns]
        totals = counts.groupBy(*TABLE).agg(
            *(F.sum(name).alias(name) for name in count_names)
        )
        return tables.join(totals, TABLE, "left").fillna(0, count_names)

    def stage(self, tables: DataFrame, rows: DataFrame, with_origins: bool) -> None:
        self._check_new_folders(tables)
        tag = substring_index("staged_in", "=", -1)
        common_columns = self.layout.common_columns
        staged_tables = self._located(tables, "staged_in").withColumn(
            table_files.TAG, tag
        )
        # Keep per-row table metadata compact: a path or column list is many times the size of a row.
        common_schema = array(
            *(struct(*map(lit, pair)) for pair in common_columns)
        ).cast(COLUMNS_TYPE)
        schema_override = when(col("columns") == common_schema, "").otherwise(
            col(table_files.COLUMNS)
        )
        metadata_df = staged_tables.withColumns(
            {table_files.COLUMNS: schema_override, _TYPES: col("columns.type")}
        )
        metadata_cols = [table_files.TAG, table_files.COLUMNS]
        # A sort-merge join clusters rows by table and lets large tables be split across tasks.
        rows = lookup_join(
            rows,
            metadata_df.select(*TABLE, *metadata_cols, _TYPES).hint("merge"),
            TABLE,
        )
        packed_cols = {
            table_files.packed_column_name(data_type): self.layout.to_packed(
                data_type, col(_TYPES)
            )
            for data_type in self.layout.types
        }
        lineage_cols = {
            f"_{name}": col(name) for name in LINEAGE_COLUMNS if with_origins
        }
        rows = rows.withColumns(packed_cols | lineage_cols).select(
            *metadata_cols, *packed_cols, *lineage_cols
        )

        temp_folder = files.TemporaryFolder(self.spark, f"{self.root}/_staged")
        with closing(temp_folder), scratch_scope(self.spark):
            part_files = table_files.write_pieces(
                rows, common_columns, list(lineage_cols), local_path(temp_folder.path)
            )
            table_files.move_part_files(
                staged_tables, materialize(part_files, "pieces")
            )

    def _for_each(self, moves: DataFrame, action: Callable[..., None]) -> None:
        def apply_action(move: dict) -> tuple:
            action(MountedVolume(), move)
            return ()

        if len(moves.take(_FEW_FOLDERS + 1)) <= _FEW_FOLDERS:
            super()._for_each(moves, action)
        else:
            flat_map(moves, apply_action, [struct("*")], "nothing int").collect()

    def _located(self, tables: DataFrame, path_col: str) -> DataFrame:
        folder = make_valid_utf8(concat(lit(local_path(self.root)), path_col))
        columns_json = to_json("columns")
        return tables.withColumns(
            {table_files.FOLDER: folder, table_files.COLUMNS: columns_json}
        )

    def _check_new_folders(self, tables: DataFrame) -> None:
        def find_conflict(folder: str) -> list[tuple[str]]:
            return [(folder,)] if MountedVolume().exists(folder) else []

        new_tables = _plan_moves(tables).filter("is_new")
        folder = concat(lit(self.root), "folder")
        (conflict,) = (
            flat_map(new_tables, find_conflict, [folder], "folder string")
            .agg(F.min("folder"))
            .first()
        )
        if conflict:
            raise _folder_conflict_error(conflict)


def open_table_folders(spark: SparkSession, root: str, layout: Layout) -> TableFolders:
    """Return the fastest ``TableFolders`` implementation for the fully qualified ``root``."""
    return (MountedTableFolders if is_mounted(root) else TableFolders)(
        spark, root, layout
    )


def _folder_conflict_error(folder: str) -> FileExistsError:
    return FileExistsError(f"{folder} holds something that this lake didn't write")


def _digest(text: Column) -> Column:
    return substring(sha2(text, 256), 1, 32)


def _plan_moves(tables: DataFrame) -> DataFrame:
    is_new = col("since_version") == col("written_version")
    return tables.select("staged_in", "folder", is_new.alias("is_new"))


def _with_table_names(rows: DataFrame) -> DataFrame:
    """Replace each row's file path with the table name columns parsed from it.

    This runs for every stored row, so it uses only codegen-compatible expressions, decodes paths
    only when needed, and trims each path to the table folder before splitting it.
    """
    uri = col(_FILE)
    depth = len(TABLE) + len(paths.LAKE_AREA.split("/"))
    decoded = stored_names.join_split_segments(stored_names.uri_to_path(uri))
    path = when(uri.contains("%"), decoded).otherwise(uri)
    folder = substring_index(substring_index(path, "/", -depth - 1), "/", depth)
    segments = (
        substring_index(_FILE, "/", 1),
        substring_index(substring_index(_FILE, "/", -2), "/", 1),
        substring_index(_FILE, "/", -1),
    )
    table_key_cols = (segment.alias(name) for name, segment in zip(TABLE, segments))
    keyed_df = rows.withColumn(_FILE, folder).select(*table_key_cols, "*").drop(_FILE)
    return keyed_df.withColumns(
        {name: stored_names.original_name(col(name)) for name in TABLE}
    )
