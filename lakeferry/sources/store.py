"""Parquet tables with atomic multi-table commits and snapshot isolation for readers.

Parquet files are immutable, and overwriting a directory breaks its readers, including the
merge that is reading it. Every write therefore goes to a new directory, and a small commit
record lists the directories that make up each table::

    store/
      _records/00000002.json
      readings/00000001-5f0c2a9e/month=2023-11/
      readings/00000002-b41d77c3/month=2023-12/

A commit becomes visible only when its record is renamed into place. Files are never deleted.
A store supports one writer at a time; a concurrent writer fails when it tries to publish.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from lakeferry.sources import files
from lakeferry.sources.scratch import scratch_path
from lakeferry.sources.tables import empty_table

logger = logging.getLogger(__name__)

_UNPARTITIONED = ""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that computes it.

    ``value`` must be derived from the merge key, or a merge would miss matches in other
    partitions. It must be non-null and yield simple, low-cardinality values, such as months.

    ``rebalance`` shuffles before writing, so small partitions produce few files and large ones
    are spread across tasks: up to ``writers`` through salting, and more if adaptive query
    execution splits them. The shuffle isn't worth its cost with only a few partitions.
    """

    name: str
    value: Column
    rebalance: bool = True
    writers: int = 4

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {
            row[0] for row in df.select(self.value.cast("string")).distinct().collect()
        }


@dataclass(frozen=True)
class Append:
    """Append rows to a table without rewriting existing files."""

    rows: DataFrame
    partitioning: Partitioning | None = None


@dataclass(frozen=True)
class Replace:
    """Replace a whole table."""

    rows: DataFrame
    partitioning: Partitioning | None = None


@dataclass(frozen=True)
class ReplacePartitions:
    """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""

    rows: DataFrame
    partitioning: Partitioning


@dataclass(frozen=True)
class Link:
    """Initialize a table from external Parquet data, which is never copied or modified."""

    path: str
    schema: str


Change = Append | Replace | ReplacePartitions | Link


class TableStore:
    """Versioned tables stored under ``path``, or in scratch space if no path is given.

    An instance sees a snapshot of the store as of when it was opened, plus its own commits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path or scratch_path(spark, "store"))
        self._records = f"{self.path}/_records"
        self._record = {"version": 0, "marks": {}, "tables": {}}
        if version := self._latest_version():
            self._record = self._read_record(f"{version:08d}.json")

    def __contains__(self, table: str) -> bool:
        return table in self._record["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._record["version"]

    @property
    def marks(self) -> dict[str, Any]:
        """Small metadata values saved with commits, such as the last committed batch ID."""
        return dict(self._record["marks"])

    def schema(self, table: str) -> StructType:
        """Return the schema of ``table``."""
        return StructType.fromJson(self._record["tables"][table]["schema"])

    def partition_column(self, table: str) -> str | None:
        """Return the partition column of ``table``, or None if it is unpartitioned."""
        return self._record["tables"][table]["partitioned_by"]

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Map each partition of ``table`` to its data directories."""
        return dict(self._record["tables"][table]["folders"])

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the data directories of ``table``, optionally limited to ``partitions``."""
        return [
            folder
            for partition, folders in self.partitions(table).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Scan ``table`` or some of its partitions. Later commits don't affect the scan."""
        return self._scan(table, self.folders(table, partitions))

    def read_or_empty(
        self,
        table: str,
        schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist."""
        return (
            self.read(table, partitions)
            if table in self
            else empty_table(self.spark, schema)
        )

    def read_last_written(self, table: str) -> DataFrame:
        """Scan only the rows that the latest commit wrote to ``table``."""
        prefix = f"{self.path}/{table}/{self.version:08d}-"
        return self._scan(
            table, [f for f in self.folders(table) if f.startswith(prefix)]
        )

    def read_with_partition(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the partition column as a string."""
        schema = self.schema(table).add(self.partition_column(table), "string")
        folders_by_base_path = defaultdict(list)
        for folder in self.folders(table, partitions):
            folders_by_base_path[folder.rpartition("/")[0]].append(
                files.escape_pattern(folder)
            )
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        ]
        return reduce(DataFrame.unionByName, scans, empty_table(self.spark, schema))

    def commit(
        self, changes: Mapping[str, Change], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically apply ``changes`` and save the commit metadata in ``marks``."""
        self.publish(self.stage(changes, marks))

    def create_if_absent(self, tables: Mapping[str, Change]) -> None:
        """Create and populate any of ``tables`` that don't exist yet."""
        missing_tables = {
            name: change for name, change in tables.items() if name not in self
        }
        if missing_tables:
            self.commit(missing_tables)

    def stage(
        self, changes: Mapping[str, Change], marks: Mapping[str, Any] | None = None
    ) -> str:
        """Write the changes in parallel without publishing; return the draft record's name."""
        version = self.version + 1
        attempt_id = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self._write),
                    table,
                    change,
                    attempt_id,
                )
                for table, change in changes.items()
            }
        record = {
            "version": version,
            "marks": {**self.marks, **(marks or {})},
            "tables": {
                **self._record["tables"],
                **{t: f.result() for t, f in futures.items()},
            },
        }
        draft = f"drafts/{attempt_id}.json"
        files.write_text(
            self.spark, f"{self._records}/{draft}", json.dumps(record, indent=1)
        )
        return draft

    def drafts(self) -> list[str]:
        """List the fully staged but unpublished drafts based on the current version."""
        names = files.list_names(self.spark, f"{self._records}/drafts")
        prefix = f"{self.version + 1:08d}-"
        return [
            f"drafts/{n}" for n in names if n.startswith(prefix) and n.endswith(".json")
        ]

    def publish(self, draft: str) -> None:
        """Commit a staged draft. Raises ``FileExistsError`` if another writer committed first."""
        record = self._read_record(draft)
        target = f"{self._records}/{record['version']:08d}.json"
        files.rename(self.spark, f"{self._records}/{draft}", target)
        self._record = record
        logger.info("published version %d of %s", self.version, self.path)

    def _latest_version(self) -> int:
        """Find the latest version by binary search, avoiding a listing. Versions count from 1."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, f"{self._records}/{version:08d}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_record(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self._records}/{name}"))

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema(table))
        reader = self.spark.read.format("parquet").schema(self.schema(table))
        return files.load_paths(self.spark, reader, folders)

    def _write(self, table: str, change: Change, attempt_id: str) -> dict:
        """Write one change and return the table's entry for the next commit record."""
        if isinstance(change, Link):
            linked_folders = {
                _UNPARTITIONED: [files.qualify_path(self.spark, change.path)]
            }
            return _build_table_entry(
                StructType.fromDDL(change.schema), None, linked_folders
            )

        data_df = (
            change.rows.drop(change.partitioning.name)
            if change.partitioning
            else change.rows
        )
        entry = _build_table_entry(
            data_df.schema.toNullable(), change.partitioning, folders={}
        )
        if table in self and not isinstance(change, Replace):
            _check_same_layout(table, self._record["tables"][table], entry)
            entry["folders"] = self.partitions(table)
        written = _write_rows(
            change.rows, change.partitioning, f"{self.path}/{table}/{attempt_id}"
        )
        for partition, folder in written.items():
            existing = (
                entry["folders"].get(partition, [])
                if isinstance(change, Append)
                else []
            )
            entry["folders"][partition] = [*existing, folder]
        return entry


def _build_table_entry(
    schema: StructType, partitioning: Partitioning | None, folders: dict
) -> dict:
    return {
        "schema": schema.jsonValue(),
        "partitioned_by": partitioning.name if partitioning else None,
        "folders": folders,
    }


def _check_same_layout(table: str, existing: dict, incoming: dict) -> None:
    """Raise ``ValueError`` if the incoming schema or partition column differs from the table's."""

    def get_layout(entry: dict) -> tuple[dict[str, str], str | None]:
        schema = StructType.fromJson(entry["schema"])
        return {f.name: f.dataType.simpleString() for f in schema}, entry[
            "partitioned_by"
        ]

    if get_layout(incoming) != get_layout(existing):
        raise ValueError(
            f"{table} has the columns and partitioning {get_layout(existing)}, not {get_layout(incoming)}"
        )


def _write_rows(
    df: DataFrame, partitioning: Partitioning | None, path: str
) -> dict[str, str]:
    """Write ``df`` under ``path`` and return the directory of each partition."""
    if partitioning is None:
        df.write.parquet(path)
        return {_UNPARTITIONED: path}
    column = partitioning.name
    df = df.withColumn(column, partitioning.value)
    if partitioning.rebalance:
        salted_df = df.withColumn("_salt", spark_partition_id() % partitioning.writers)
        df = salted_df.hint("rebalance", column, "_salt").drop("_salt")
    df.write.partitionBy(column).parquet(path)
    subdirs = (
        n for n in files.list_names(df.sparkSession, path) if n.startswith(f"{column}=")
    )
    return {subdir.removeprefix(f"{column}="): f"{path}/{subdir}" for subdir in subdirs}
