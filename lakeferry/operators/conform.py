"""Validate that incoming data has the columns required by the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, required_cols: list[str]) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any of ``required_cols`` (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_cols if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"the rows lack the columns {missing}")
