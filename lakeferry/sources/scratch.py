"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources import files

_app_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_app_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if cache_key not in _app_folders:
            _app_folders[cache_key] = files.TemporaryFolder(spark, shared_dir).path
        return _app_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return f"{_scope_folder.get() or _get_app_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running loads don't fill up storage."""
    with closing(files.TemporaryFolder(spark, shared_folder(spark))) as temp_dir:
        token = _scope_folder.set(temp_dir.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` concurrently in the caller's scratch scope and return the results.

    While one step is being planned or waits for its last task, the others keep the cores busy.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, truncates lineage in iterative jobs and
    gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
