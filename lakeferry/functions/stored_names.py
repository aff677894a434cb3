"""Encode names from the data as storage-safe path segments, and decode them.

Names that are valid in storage are unchanged. Others are percent-encoded with a marker prefix and
split into nested folders if too long for one segment. This prevents path traversal and makes the
original names recoverable from the path alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

_ENCODED_PREFIX = "%%"
# Percent-encoded text never has consecutive percent signs, so it can't collide with this marker.
_CONTINUATION_MARKER = f"/{_ENCODED_PREFIX}{_ENCODED_PREFIX}"
_LONGEST_NAME, _LONGEST_PIECE = 255, 240

_UNSAFE_NAME_PATTERN = rf"\A(?:\.\.?\z|{_ENCODED_PREFIX})|[/:\\\p{{Cntrl}}]"
# File names that Spark would skip or try to decompress.
_SPECIAL_FILE_PATTERN = (
    r"(?i)\A[._]|\.(?:_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
)


def encode_folder_name(name: Column) -> Column:
    """Return a storage-safe folder name for ``name``."""
    return _encode_if(
        name.rlike(_UNSAFE_NAME_PATTERN) | (octet_length(name) > _LONGEST_NAME), name
    )


def file_name(name: Column) -> Column:
    """Return a storage-safe name for a plain text file, leaving room for its checksum file name."""
    is_too_long = octet_length(name) > _LONGEST_PIECE
    return _encode_if(
        name.rlike(_UNSAFE_NAME_PATTERN)
        | name.rlike(_SPECIAL_FILE_PATTERN)
        | is_too_long,
        name,
    )


def decode_path_names(path: Column) -> Column:
    """Decode a storage path into an array of the original names."""
    return transform(split(join_split_segments(path), "/"), original_name)


def join_split_segments(path: Column) -> Column:
    """Rejoin names split across nested folders, so the path has one segment per name."""
    return replace(path, lit(_CONTINUATION_MARKER))


def original_name(segment: Column) -> Column:
    """Decode one segment of a path returned by ``join_split_segments``."""
    decoded = try_url_decode(substr(segment, lit(len(_ENCODED_PREFIX) + 1)))
    return when(
        segment.startswith(_ENCODED_PREFIX), coalesce(decoded, segment)
    ).otherwise(segment)


def uri_to_path(uri: Column) -> Column:
    """Decode the URI that Spark reports for a scanned file, preserving literal plus signs."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def _encode_if(condition: Column, name: Column) -> Column:
    encoded = replace(url_encode(name), lit("."), lit("%2E"))
    nested_path = regexp_replace(
        encoded, f".{{{_LONGEST_PIECE}}}(?=.)", f"$0{_CONTINUATION_MARKER}"
    )
    return when(condition, concat(lit(_ENCODED_PREFIX), nested_path)).otherwise(name)
