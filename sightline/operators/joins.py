"""Scalar results of a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate (a scalar result) as a dict."""
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0].asDict()
