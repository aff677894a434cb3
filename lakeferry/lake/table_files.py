"""Write, read and count rows in the Parquet files of many tables on mounted storage, from tasks.

To let tables with different schemas share one job, rows are *packed* into one array per data type,
holding the row's values of that type in column order. A table's ``columns`` are used to unpack them.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.text_types import TYPES, spark_type
from lakeferry.sources.mounted import (
    flat_map,
    group_batches_by_key,
    is_hidden,
    move,
    repartition_across_cores,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Internal columns: a table's local folder, its column definitions as JSON, and a short unique ID.
FOLDER = "lakeferry_folder"
COLUMNS = "lakeferry_columns"
TAG = "lakeferry_tag"

_FILE = "lakeferry_file"
_BATCH_ROWS, _BATCHES_PER_FILE = 10_000, 25

# Below this row count, setting up dictionary encoding takes longer than writing the values.
_DICTIONARY_ROWS = 1000


def packed_column_name(data_type: str) -> str:
    """Return the name of the packed array column that holds values of ``data_type``."""
    return f"lakeferry_{data_type}"


def write_pieces(
    rows: DataFrame,
    usual: Sequence[tuple[str, str]],
    plain: Sequence[str],
    scratch: str,
) -> DataFrame:
    """Write packed ``rows`` to part files under ``scratch``.

    Returns each file's path as ``piece``, with its table's ``TAG``. Rows with an empty ``COLUMNS``
    value use the default column definitions in ``usual``.

    Consecutive rows of a table share a file, with the unpacked ``plain`` columns last. Each task
    attempt writes its own files, so only those listed in a materialized result are safe to use.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns_json, slices in group_batches_by_key(batches, COLUMNS):
            columns = _parse_column_pairs(columns_json) if columns_json else usual
            yield from (_unpack_rows(batch, columns, plain) for batch in slices)

    def write_part_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str]]:
        os.mkdir(attempt_dir := f"{scratch}/{uuid.uuid4().hex}")
        for tag, slices in group_batches_by_key(unpack_batches(batches), 0):
            for file_batches in batched(slices, _BATCHES_PER_FILE):
                part_path = f"{attempt_dir}/part-{uuid.uuid4().hex}.parquet"
                _write(pa.Table.from_batches(file_batches).remove_column(0), part_path)
                yield tag, part_path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for written_files in batched(write_part_files(batches), _BATCH_ROWS):
            yield pa.record_batch(
                list(map(pa.array, zip(*written_files))), [TAG, "piece"]
            )

    return rows.mapInArrow(write_partition, f"{TAG} string, piece string")


def move_part_files(tables: DataFrame, part_files: DataFrame) -> None:
    """Move part files into their table's ``FOLDER``. A table with none gets a schema-only file."""
    all_types_schema = StructType.fromDDL(
        ", ".join(f"`{name}` {spark_type(name)}" for name in TYPES)
    )
    empty_table = to_arrow_schema(all_types_schema).empty_table()

    def move_table_files(folder: str, columns: str, paths: list[str]) -> tuple:
        os.makedirs(folder, exist_ok=True)
        for path in filter(os.path.exists, paths):
            move(path, f"{folder}/{os.path.basename(path)}")
        if not paths:
            names, types = zip(*_parse_column_pairs(columns))
            _write(
                pa.table([empty_table[t] for t in types], list(names)),
                f"{folder}/part-0.parquet",
            )
        return ()

    paths_df = part_files.groupBy(TAG).agg(collect_list("piece").alias("paths"))
    arguments = [FOLDER, COLUMNS, coalesce("paths", F.array())]
    flat_map(
        tables.join(paths_df, TAG, "left"), move_table_files, arguments, "nothing int"
    ).collect()


def read_rows(
    tables: DataFrame,
    keep_cols: Sequence[Column | str],
    types: Sequence[str],
    plain: Mapping[str, str],
) -> DataFrame:
    """Read the rows in each table's ``FOLDER``, packed into one array for each of ``types``.

    The result has the ``keep_cols`` of ``tables``, the packed arrays, and then the unpacked
    ``plain`` columns, given as a name-to-type mapping. Columns missing from a file are null.
    """
    fields = [f"{packed_column_name(name)} array<{spark_type(name)}>" for name in types]
    fields += [f"{name} {spark_type(data_type)}" for name, data_type in plain.items()]
    data_schema = StructType.fromDDL(", ".join(fields))
    files_df = repartition_across_cores(
        _list_table_files(tables, [*keep_cols, COLUMNS])
    )
    output_schema = StructType(files_df.schema.fields[:-2] + data_schema.fields)
    names = output_schema.names
    arrow_schema = to_arrow_schema(data_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([COLUMNS, _FILE])
            for columns_json, file_indexes, rows in _read_file_batches(batch):
                values = _pack_rows(
                    rows, _parse_column_pairs(columns_json), types, arrow_schema
                )
                yield pa.record_batch(
                    [*passthrough.take(file_indexes).columns, *values], names
                )

    return files_df.mapInArrow(
        lambda batches: _coalesce_batches(read_partition(batches)), output_schema
    )


def count_rows(
    tables: DataFrame, keep_cols: Sequence[str], count_cols: Mapping[str, str]
) -> DataFrame:
    """Return the ``row_count`` and non-null counts of each file in a table's ``FOLDER``.

    ``count_cols`` maps each output name to the column whose non-null values are counted.
    """
    columns = list(count_cols.values())

    def count_file_rows(path: str) -> Iterator[tuple]:
        with pa.OSFile(path) as file:
            reader = pq.ParquetFile(file)
            null_counts = Counter()
            for name in set(columns):
                batches = reader.iter_batches(columns=[name], use_threads=False)
                null_counts[name] = sum(batch[name].null_count for batch in batches)
            num_rows = reader.metadata.num_rows
        yield num_rows, *(num_rows - null_counts[name] for name in columns)

    count_names = [f"count_{i}" for i in range(len(columns) + 1)]
    schema = ", ".join(f"{name} bigint" for name in count_names)
    file_counts = flat_map(
        _list_table_files(tables, keep_cols),
        count_file_rows,
        [_FILE],
        schema,
        keep_cols,
    )
    return file_counts.toDF(*keep_cols, "row_count", *count_cols)


def _list_table_files(
    tables: DataFrame, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per data file, so that a large table can be split across tasks."""

    def list_files(folder: str) -> Iterator[tuple[str]]:
        return (
            (f"{folder}/{name}",) for name in os.listdir(folder) if not is_hidden(name)
        )

    return flat_map(tables, list_files, [FOLDER], f"{_FILE} string", keep_cols)


def _read_file_batches(
    files: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, pa.RecordBatch]]:
    """Read ``files`` in batches, yielding each with its ``COLUMNS`` and every row's file index.

    Consecutive small files with the same schema share a batch, so they are converted together.
    """

    def iter_chunks() -> Iterator[tuple[tuple[str, pa.Schema], int, pa.RecordBatch]]:
        file_entries = zip(files[COLUMNS].to_pylist(), files[_FILE].to_pylist())
        for file_index, (columns_json, path) in enumerate(file_entries):
            with pa.OSFile(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _BATCH_ROWS, use_threads=False
                ):
                    yield (columns_json, batch.schema), file_index, batch

    for (columns_json, _), schema_group in groupby(iter_chunks(), itemgetter(0)):
        for chunks in _group_into_batches(schema_group, lambda chunk: len(chunk[-1])):
            _, file_indexes, batches = zip(*chunks)
            yield columns_json, np.repeat(
                file_indexes, list(map(len, batches))
            ), pa.concat_batches(batches)


def _parse_column_pairs(columns: str) -> list[tuple[str, str]]:
    return [(column["name"], column["type"]) for column in json.loads(columns)]


def _write(table: pa.Table, path: str) -> None:
    buffer = pa.BufferOutputStream()
    use_dictionary = len(table) >= _DICTIONARY_ROWS
    pq.write_table(table, buffer, store_schema=False, use_dictionary=use_dictionary)
    with open(path, "wb") as file:
        file.write(buffer.getvalue())


def _unpack_rows(
    rows: pa.RecordBatch, columns: Sequence[tuple[str, str]], plain: Sequence[str]
) -> pa.RecordBatch:
    """Unpack ``rows`` into ``TAG``, the table's ``columns`` and then the ``plain`` columns."""
    values, next_index = {}, Counter()
    for name, data_type in columns:
        index = pa.scalar(next_index[data_type], pa.int32())
        values[name] = pc.list_element(rows[packed_column_name(data_type)], index)
        next_index[data_type] += 1
    arrays = [rows[TAG], *values.values(), *(rows[name] for name in plain)]
    return pa.record_batch(arrays, [TAG, *values, *plain])


def _pack_rows(
    rows: pa.RecordBatch,
    columns: list[tuple[str, str]],
    types: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.Array]:
    """Yield the columns of ``schema``: a packed array per type, then the unpacked columns."""
    num_rows = len(rows)
    arrays_by_name = dict(zip(rows.schema.names, rows.columns))

    def get_column(name: str, data_type: pa.DataType) -> pa.Array:
        array = (
            arrays_by_name[name]
            if name in arrays_by_name
            else pa.nulls(num_rows, data_type)
        )
        return array if array.type == data_type else array.cast(data_type)

    for type_name, list_type in zip(types, schema.types):
        arrays = [
            get_column(name, list_type.value_type)
            for name, col_type in columns
            if col_type == type_name
        ]
        flat = pa.concat_arrays(arrays or [pa.nulls(0, list_type.value_type)])
        if len(arrays) > 1:
            flat = flat.take(np.arange(len(flat)).reshape(-1, num_rows).T.ravel())
        yield pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * len(arrays), flat, list_type
        )
    yield from map(get_column, schema.names[len(types) :], schema.types[len(types) :])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into larger ones."""
    return map(pa.concat_batches, _group_into_batches(batches, len))


def _group_into_batches(
    chunks: Iterator, row_count: Callable[..., int]
) -> Iterator[list]:
    """Group consecutive ``chunks`` until they reach ``_BATCH_ROWS`` rows or the input ends."""
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += row_count(chunk)
        if buffered_rows >= _BATCH_ROWS:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffer:
        yield buffer
