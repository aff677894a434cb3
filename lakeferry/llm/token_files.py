"""Write the token ids of a corpus as compressed binary files, and read them back.

Documents are range-partitioned and sorted by id, with one partition per task. A partition is a
sequence of independently decodable segments, a few per file. Each segment contains, little-endian:

* the magic bytes ``PFT1``, its partition id (u32), its token offset within that partition (u64),
  its document count (u32) and the byte size of its packed token ids (u64);
* each document's id (i64), token count (u32) and null-id flag (u8);
* the token ids of all its documents, in the patched frame-of-reference blocks of ``pfor``;
* a trailing line feed.

``_parts.json`` is written last and records each partition's global token offset. Segments are
written with Spark's text writer, which preserves raw bytes. As a result, any Hadoop path works,
task retries leave no duplicate output, and the files have a ``.txt`` extension despite being binary.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from lakeferry.llm import pfor
from lakeferry.llm.batches import binary_array, lengths_to_offsets, slice_by_bytes
from lakeferry.llm.tokenizing import ID_TYPE, worker_encoder
from lakeferry.llm.workers import ship_package
from lakeferry.sources import files

_MAGIC = b"PFT1"
_HEADER = struct.Struct("<4sIQIQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("no_id", "?")])
_PARTS_FILE_NAME = "_parts.json"


@dataclass(frozen=True)
class Segment:
    """Consecutive documents in partition ``part``, starting at its token offset ``ids_before``."""

    part: int
    ids_before: int
    documents: np.ndarray
    packed: bytes | memoryview

    def to_bytes(self) -> bytes:
        """Serialize the segment, excluding its trailing line feed."""
        sizes = len(self.documents), len(self.packed)
        header = _HEADER.pack(_MAGIC, self.part, self.ids_before, *sizes)
        return b"".join([header, self.documents.tobytes(), self.packed])

    def document_ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``, unpacking only its blocks."""
        start, stop = lengths_to_offsets(self.documents["n_tokens"])[
            index : index + 2
        ].tolist()
        return pfor.decode(self.packed, start, stop)


def parse_segments(content: bytes | memoryview) -> Iterator[Segment]:
    """Parse the content of one token file and yield its segments."""
    remaining = memoryview(content)
    while len(remaining):
        magic, partition_id, token_offset, num_docs, packed_size = _HEADER.unpack_from(
            remaining
        )
        packed_offset = _HEADER.size + num_docs * _DOCUMENT_DTYPE.itemsize
        if magic != _MAGIC or len(remaining) <= packed_offset + packed_size:
            raise ValueError("not a whole token file")
        documents = np.frombuffer(remaining, _DOCUMENT_DTYPE, num_docs, _HEADER.size)
        yield Segment(
            partition_id,
            token_offset,
            documents,
            remaining[packed_offset : packed_offset + packed_size],
        )
        remaining = remaining[packed_offset + packed_size + 1 :]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | os.PathLike,
    eos_token_id: int,
    segment_text_bytes: int = 2**22,
    segments_per_file: int = 4,
) -> None:
    """Tokenize each full ``text``, append ``eos_token_id`` and write to the new directory ``path``.

    Documents are ordered by ascending ``doc_id``, nulls first, with ties broken by text hash.
    Duplicate rows are preserved. Null text is treated as empty, other columns are ignored, and empty
    input produces a directory that reads back as empty. Invalid UTF-8 is replaced with U+FFFD.
    ``tokenizer_file`` only needs to exist on the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in slice_by_bytes(batch["text"], segment_text_bytes)
            ):
                ids, offsets = worker_encoder(tokenizer_broadcast.value).encode(
                    rows["text"]
                )
                ids = np.insert(ids, offsets[1:], eos_token_id)
                documents = np.empty(len(rows), _DOCUMENT_DTYPE)
                documents["doc_id"] = rows["doc_id"].fill_null(0)
                documents["n_tokens"] = np.diff(offsets) + 1
                documents["no_id"] = rows["doc_id"].is_null()
                segment = Segment(
                    rows["part"][0].as_py(), token_offset, documents, pfor.encode(ids)
                )
                yield pa.record_batch({"segment": [segment.to_bytes()]})
                token_offset += len(ids)

    # The text hash spreads a hot id across partitions and keeps full texts out of the range sample.
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    segments = sorted_docs.mapInArrow(encode_segments, "segment binary").select(
        col("segment").cast("string")
    )
    segments.write.option("maxRecordsPerFile", segments_per_file).text(
        path, "none", lineSep="\n"
    )
    files.write_text(
        spark, f"{path}/{_PARTS_FILE_NAME}", json.dumps(_read_part_offsets(spark, path))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` into one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers.
    """
    ship_package(spark)
    partition_offsets = json.loads(files.read_text(spark, f"{path}/{_PARTS_FILE_NAME}"))

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_batch_segments(batches):
            documents = segment.documents
            offsets = lengths_to_offsets(segment.documents["n_tokens"])
            ids = binary_array(pfor.decode(segment.packed), offsets * ID_TYPE.itemsize)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["no_id"].copy()
                    ),
                    "start": partition_offsets[str(segment.part)]
                    + segment.ids_before
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_file_contents(spark, path).mapInArrow(decode_segments, schema)


def _read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(files.escape_pattern(path))
        .select("content")
    )


def _iter_batch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    for batch in batches:
        for content in batch["content"]:
            yield from parse_segments(content.as_buffer())


def _read_part_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    """Compute each partition's global token offset from the headers of the committed files."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_batch_segments(batches):
            num_tokens = int(segment.documents["n_tokens"].sum())
            yield pa.record_batch({"part": [segment.part], "size": [num_tokens]})

    token_counts = _read_file_contents(spark, path).mapInArrow(
        count_tokens, "part bigint, size bigint"
    )
    offsets, total = {}, 0
    for partition_id, num_tokens in sorted(
        token_counts.groupBy("part").sum("size").collect()
    ):
        offsets[partition_id], total = total, total + num_tokens
    return offsets
