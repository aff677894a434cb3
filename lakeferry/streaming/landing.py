"""Watch a landing area in storage and load its CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeferry.lake.landing import split_files_and_lines, staged_files_glob
from lakeferry.lake.loader import Lake
from lakeferry.sources.store import Change, TableStore
from lakeferry.sources.text_files import scan_text
from lakeferry.streaming.runner import file_stream_reader, start_merging


def watch_landing_area(
    lake: Lake,
    root: str,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each new file under ``root`` into its table exactly once.

    The latest file takes precedence. Spark processes each path only once, so a file redelivered
    under the same name requires ``load_landing_area``. Reopen the lake to see the stream's commits.
    """

    def merge_batch(store: TableStore, batch_df: DataFrame) -> dict[str, Change]:
        return Lake(store, lake.layout).newest_wins(*split_files_and_lines(batch_df))

    def finish_load(store: TableStore) -> None:
        Lake(store).finish_load()

    lines_df = scan_text(
        file_stream_reader(lake.store.spark, files_per_batch), staged_files_glob(root)
    )
    return start_merging(
        lines_df,
        lake.store.path,
        merge_batch,
        trigger_interval,
        after_commit=finish_load,
    )
