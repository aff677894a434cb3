"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeferry.plans import (
    catalog_changes,
    catalog_reports,
    climate,
    csv_checks,
    estimates,
    ingest,
    lake_checks,
    merges,
    messages,
    models,
    people,
)
from lakeferry.streaming import jobs as streams

_MODULES = (
    ingest,
    csv_checks,
    merges,
    lake_checks,
    catalog_changes,
    catalog_reports,
    messages,
    people,
    climate,
    estimates,
    models,
    streams,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
