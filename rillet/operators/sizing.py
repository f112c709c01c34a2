"""Size checks that gate broadcasting.

A side is broadcast only after a bounded count proves it small; otherwise the
join is left to a shuffled plan (sort-merge, with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` when a bounded count proves it small.

    A streaming side cannot be counted; it is returned unchanged.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def spread_if_narrow(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Spread an under-split batch input over all cores before CPU-heavy row work.

    A small input (say one file with one row group) is read by one task, and
    everything up to the first shuffle would run on one core.  When the input
    has fewer splits than the session's default parallelism it is hash-
    partitioned on ``by`` (or round-robin) into that many parts.  A large input
    already has many splits and is returned unchanged, so no extra shuffle is
    added at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    cols = [c for c in (by or []) if c in df.columns]
    return df.repartition(cores, *cols) if cols else df.repartition(cores)
