"""Size-checked broadcast.

A broadcast copies one side to every executor, so it is only safe when that side has a proven
bound. ``broadcast_if_small`` checks Catalyst's size estimate of the optimized plan (no job is
run) against a limit and hints a broadcast only below it; above it the DataFrame is returned
unchanged and the planner (and AQE, with measured shuffle sizes) picks a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024
DEFAULT_LIMIT_ROWS = 500_000


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when it cannot be read."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only when its estimated size is at most ``limit_bytes``."""
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def broadcast_if_few(df: DataFrame, limit_rows: int = DEFAULT_LIMIT_ROWS) -> DataFrame:
    """Hint a broadcast of ``df``, a table of narrow rows, only when it has at most ``limit_rows``.

    Runs one job that counts them. For small results of joins and aggregations over large tables,
    whose size Catalyst overestimates.
    """
    return F.broadcast(df) if df.limit(limit_rows + 1).count() <= limit_rows else df
