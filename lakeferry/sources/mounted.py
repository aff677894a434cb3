"""Distributed processing of many small files on storage mounted on every executor.

Spark's readers and writers list and commit each file on the driver, and take milliseconds to open
each one. Tasks can access ``file:`` paths directly, so this module keeps the paths as DataFrame
rows and lets Spark distribute them across executors.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEME = "file:"

_ARGUMENTS = "lakeferry_arguments"
_TASKS_PER_CORE = 2


def is_mounted(path: str) -> bool:
    """Return whether tasks can open the qualified ``path`` without Hadoop."""
    return path.startswith(SCHEME)


def local_path(path: str) -> str:
    """Strip the scheme from a mounted ``path`` to get its local file system path."""
    return path.removeprefix(SCHEME)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip this file or directory based on its name."""
    name = path.rpartition("/")[2]
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


class MountedVolume:
    """Executor-side subset of the ``files.Volume`` interface for mounted paths."""

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return os.path.exists(local_path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, creating missing parents. Fail if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        move(local_path(source), local_path(target))


def move(source: str, target: str) -> None:
    """Move a local path, creating missing parents and overwriting any file at ``target``."""
    if not os.path.isdir(parent := os.path.dirname(target)):
        os.makedirs(parent, exist_ok=True)
    os.replace(source, target)


def repartition_across_cores(paths: DataFrame) -> DataFrame:
    """Repartition across all cores. Based on size alone, Spark would use a single task."""
    return paths.repartition(
        _TASKS_PER_CORE * paths.sparkSession.sparkContext.defaultParallelism
    )


def flat_map(
    paths: DataFrame,
    func: Callable[..., Iterable[tuple]],
    arg_cols: Sequence[Column | str],
    schema: str,
    passthrough_cols: Sequence[Column | str] = (),
    batch_size: int = 4096,
) -> DataFrame:
    """Call ``func`` with the ``arg_cols`` values of each row in ``paths`` and flatten the results.

    Each output row has the input row's ``passthrough_cols``, followed by the ``schema`` fields.
    """
    input_df = paths.select(
        *passthrough_cols, to_json(struct(*arg_cols)).alias(_ARGUMENTS)
    )
    func_schema = StructType.fromDDL(schema)
    output_schema = StructType(input_df.schema.fields[:-1] + func_schema.fields)
    names = output_schema.names
    types = to_arrow_schema(func_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, json_args = batch.columns
            output_rows = (
                (index, *row)
                for index, row_args in enumerate(json_args.to_pylist())
                for row in func(*json.loads(row_args).values())
            )
            for rows in batched(output_rows, batch_size):
                indices, *arrays = map(pa.array, zip(*rows), [pa.int32(), *types])
                yield pa.record_batch(
                    [*(col.take(indices) for col in passthrough), *arrays], names
                )

    return repartition_across_cores(input_df).mapInArrow(map_batches, output_schema)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str | int
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key``, lazily yielding each value with its batch slices."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            ends = runs.run_ends.to_pylist()
            for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                yield value, batch.slice(start, end - start)

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)
