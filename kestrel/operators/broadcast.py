"""Broadcast only what is proven small.

A side is broadcast when its size estimate is known and below a limit;
otherwise the join stays a shuffle join and adaptive execution may still
switch to a broadcast at run time once the real size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimized plan, or None when unknown."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_LIMIT_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when the estimate is at most ``limit_bytes``, else ``df``."""
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df
