"""Load CSV files from the landing area, ``container/staging/dataset``.

For a file directly in that folder, the landing time is its modification time. Its id is a hash of
its path and that time, so an overwritten file is loaded again. To keep deliveries with the same
file name separate, each gets a subfolder named by landing time and id: ``2024-04-01T093000_17``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    element_at,
    format_string,
    get,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from lakeferry.functions import stored_names
from lakeferry.functions.paths import STAGING_AREA, storage_path
from lakeferry.lake.loader import RUNS, Lake
from lakeferry.lake.runs import RunParameters, get_valid_runs
from lakeferry.operators.joins import lookup_join
from lakeferry.session import default_settings
from lakeferry.sources import small_files, text_files
from lakeferry.sources.files import escape_pattern, matches, qualify_path
from lakeferry.sources.mounted import is_mounted
from lakeferry.sources.scratch import materialize, scratch_scope

_DELIVERY_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2})([0-9]{2})([0-9.]+)_(-?[0-9]+)\z"
)


class RejectedFileError(ValueError):
    """Raised when a landed file cannot be loaded. Existing rows are left unchanged."""


def staged_files_glob(root: str) -> str:
    """Return a glob matching all landed files, treating each folder in ``root`` as a container."""
    return f"{escape_pattern(root)}/*/{STAGING_AREA}/*/*"


def restore_deliveries(files: DataFrame, lines: DataFrame, root: str) -> None:
    """Restore archived ``files`` that resolve to a table under ``root``, with ``lines`` unchanged.

    A file with no first line gets an empty one, so that it is still discovered and rejected.
    """
    landed_at = regexp_replace(col("landed_at").cast("string"), " (..):(..):", "T$1$2")
    file_name = stored_names.file_name(col("file_name"))
    delivery_path = format_string("%s_%s/%s", landed_at, "file_id", file_name)
    container, dataset = (
        stored_names.encode_folder_name(col(c)) for c in ("container", "dataset")
    )
    path = storage_path(container, STAGING_AREA, dataset, delivery_path)
    with scratch_scope(files.sparkSession):
        file_paths = materialize(
            get_valid_runs(files).select("file_id", path.alias("path")), "deliveries"
        )
        headerless_files = file_paths.join(
            lines.filter(col("line_no") == 1), "file_id", "left_anti"
        )
        empty_headers = headerless_files.withColumns(
            {"line_no": lit(1), "line": lit("")}
        )
        text_files.write_files(
            lookup_join(lines, file_paths, ["file_id"]).unionByName(empty_headers), root
        )


def split_files_and_lines(scan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``scan_text`` result into the file metadata and lines that a load takes."""
    lines = text_files.number_lines(scan)
    files = materialize(
        _derive_landing_metadata(lines.select("path", "modified_at").distinct()),
        "files",
    )
    lines = lookup_join(lines, files.select("path", "file_id"), ["path"])
    return files.drop("path"), lines.select("file_id", "line_no", "line")


def load_landing_area(lake: Lake, root: str) -> int:
    """Load all unprocessed files under ``root``, oldest first, and return their count.

    Files already processed are only listed, so a long history adds no read cost.
    """
    root = qualify_path(lake.store.spark, root)
    with scratch_scope(lake.store.spark):
        file_count = (_load_mounted if is_mounted(root) else _load_through_hadoop)(
            lake, root
        )
    lake.finish_load()
    return file_count


def _load_mounted(lake: Lake, root: str) -> int:
    """List files and read small ones in tasks. Spark's reader splits or decompresses the rest."""
    spark = lake.store.spark
    listed_files = _derive_landing_metadata(
        small_files.list_files(spark, root, f"*/{STAGING_AREA}/*"), "is_small"
    )
    new_files = materialize(
        lake.unseen(listed_files).select("path", "is_small"), "unseen"
    )
    file_count = new_files.count()
    if file_count or RUNS not in lake.store:
        files, lines = _read_small_files(new_files.filter("is_small"))
        if remaining_paths := [
            path for path, _ in new_files.filter("NOT is_small").collect()
        ]:
            remaining_files, remaining_lines = split_files_and_lines(
                text_files.scan_files(spark, remaining_paths)
            )
            files = files.unionByName(remaining_files)
            lines = lines.unionByName(remaining_lines)
        lake.load(files, lines)
    return file_count


def _read_small_files(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``split_files_and_lines``, but read each file whole to avoid shuffling its lines."""
    landed_files = _derive_landing_metadata(small_files.read_files(paths), "lines")
    run_metadata = struct(
        *(name for name in landed_files.columns if name not in ("path", "lines"))
    )
    line_no = col("pos").cast("bigint") + 1
    lines = landed_files.select(
        "file_id", run_metadata.alias("run"), posexplode("lines")
    ).select(
        "file_id",
        line_no.alias("line_no"),
        col("col").cast("string").alias("line"),
        when(line_no == 1, col("run")).alias("run"),
    )
    lines = materialize(lines, "lines")
    return lines.filter("line_no = 1").select("run.*"), lines.drop("run")


def _load_through_hadoop(lake: Lake, root: str) -> int:
    spark = lake.store.spark
    pattern = staged_files_glob(root)
    new_paths = []
    if matches(spark, pattern):
        # Skip the streaming sink metadata lookup, which would warn that the glob isn't a path.
        with default_settings(
            spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
        ):
            listed_files = _derive_landing_metadata(
                text_files.list_files(spark, pattern)
            )
        new_paths = [
            path for (path,) in lake.unseen(listed_files).select("path").collect()
        ]
    if new_paths or RUNS not in lake.store:
        lake.load(*split_files_and_lines(text_files.scan_files(spark, new_paths)))
    return len(new_paths)


def load_landed_file(lake: Lake, container_path: str, parameters: RunParameters) -> str:
    """Load one landed file into ``lake``; return its result message or raise ``RejectedFileError``.

    ``container_path`` is a path template such as ``s3a://{account}/{container}``. The table is
    also exposed to Spark SQL if its dataset and table names are valid catalog identifiers.
    """
    spark = lake.store.spark
    resolved = parameters.resolve(spark)
    container = container_path.format(
        account=resolved["account"], container=resolved["container"]
    )
    path = f"{container}/{STAGING_AREA}/{resolved['dataset']}/{resolved['file_name']}"
    with scratch_scope(spark):
        files, lines = split_files_and_lines(text_files.scan_files(spark, [path]))
        lake.load(files.withColumns(parameters.as_columns()), lines)
        run = lake.runs().join(files, "file_id", "left_semi").first()
    if run is None or run["reason"]:
        raise RejectedFileError(f"{path}: {run['reason'] if run else 'no_header'}")
    lake.expose(run["dataset"], run["table_name"])
    return run["message"]


def _derive_landing_metadata(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive the file id, landing time and run parameters from ``path`` and ``modified_at``."""
    path_segments = col("names")
    parent_folder = element_at(path_segments, -2)
    is_delivery = parent_folder.rlike(_DELIVERY_PATTERN) & (
        element_at(path_segments, -4) == STAGING_AREA
    )
    prefix = F.slice(path_segments, when(is_delivery, -5).otherwise(-4), 3)

    def extract_delivery_field(
        template: str, data_type: str, default: Column
    ) -> Column:
        parsed_value = regexp_replace(
            parent_folder, _DELIVERY_PATTERN, template
        ).try_cast(data_type)
        return coalesce(when(is_delivery, parsed_value), default)

    return (
        files.withColumn("names", stored_names.decode_path_names(col("path")))
        .filter(get(prefix, 1) == STAGING_AREA)
        .select(
            "path",
            extract_delivery_field("$5", "bigint", text_files.file_id()).alias(
                "file_id"
            ),
            extract_delivery_field(
                "$1 $2:$3:$4", "timestamp_ntz", col("modified_at")
            ).alias("landed_at"),
            lit(None).cast("string").alias("storage_account"),
            array_join(prefix, "/").alias("input_path_prefix"),
            element_at(path_segments, -1).alias("file_name"),
            *passthrough_columns,
        )
    )
