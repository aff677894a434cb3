"""Make this library importable by Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from lakeferry.sources import files
from lakeferry.sources.scratch import shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    folder = files.TemporaryFolder(spark, shared_folder(spark))
    path = f"{folder.path}/{_PACKAGE_DIR.name}-sources.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)
