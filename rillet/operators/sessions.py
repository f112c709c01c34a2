"""Gap sessions over batch data without sending a key's raw rows to one task.

Two rows less than one gap apart always share a session, so rows are first
reduced per (key, gap-wide time bucket) to ``min, max, count, sum`` - a
partial/final aggregate that splits any hot key across tasks.  Sessions are
then found among those bucket summaries with a lag and a running count, and
the buckets of a session are merged.  Keyless (global) sessions scan the
summaries in bucket-range blocks so that no single task sees them all.  A
row spans ``[t, t + gap)``; spans that overlap or touch merge.

Streams use Spark's own ``session_window`` (see ``windows.session_aggregate``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.aggregates import exact
from rillet.operators.ordered import Scan, blocked_prefix, key_struct, keyed_lags

# Gap buckets scanned by one window task.
BUCKETS_PER_BLOCK = 4096
SKEY = "_skey"


def gap_sessions(df: DataFrame, ts: str, gap_seconds: float, keys: list[str],
                 value: str | None = None, buckets_per_block: int | None = None, kind: str | None = None) -> DataFrame:
    """One row per session: ``*keys, session_start, session_end, n, total``.

    ``kind`` names a column with few different values and adds ``kinds``, the
    number of different non-null ones in the session.

    ``total`` is the exact sum of non-null ``value`` (null when none), returned
    as double; it is omitted when ``value`` is None.

    With keys, a key's bucket summaries (at most ``time span / gap`` of them,
    however many rows it has) are scanned by one window task per key.  Without
    keys, or when ``buckets_per_block`` is given, the summaries are scanned in
    blocks of that many buckets (previous bucket by a chunked lag, session
    numbers by a blocked prefix sum), so a global session scan never runs in a
    single task.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    t = F.unix_micros(F.col(ts))
    rows = df.filter(F.col(ts).isNotNull()).select(
        key_struct(keys).alias(SKEY), t.alias("_t"),
        *([exact(value).alias("_v")] if value else []), *([F.col(kind).alias("_kind")] if kind else []))
    buckets = rows.groupBy(SKEY, F.floor(F.col("_t") / gap_us).alias("_bucket")).agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.count(F.lit(1)).alias("_n"),
        *([F.sum("_v").alias("_s")] if value else []), *([F.collect_set("_kind").alias("_kinds")] if kind else []))
    if buckets_per_block is None and keys:
        order = Window.partitionBy(SKEY).orderBy("_lo")
        flagged = buckets.withColumn("_new", F.when(
            F.lag("_hi").over(order).isNull() | (F.col("_lo") > F.lag("_hi").over(order) + gap_us), 1).otherwise(0))
        numbered = flagged.withColumn(
            "_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    else:
        per_block = buckets_per_block or BUCKETS_PER_BLOCK
        block = F.floor(F.col("_bucket") / F.lit(per_block)).cast("bigint")
        lagged = keyed_lags(buckets, [SKEY], [F.col("_lo")], block, F.col("_hi"), 1, prefix="_prev_hi")
        flagged = lagged.withColumn("_new", F.when(
            F.col("_prev_hi1").isNull() | (F.col("_lo") > F.col("_prev_hi1") + gap_us), 1).otherwise(0))
        numbered = blocked_prefix(flagged, [SKEY], [F.col("_lo")], block, [Scan("_sid", "sum", F.col("_new"))])
    sessions = numbered.groupBy(SKEY, "_sid").agg(
        F.min("_lo").alias("_start"), F.max("_hi").alias("_end"), F.sum("_n").alias("n"),
        *([F.sum("_s").cast("double").alias("total")] if value else []),
        *([F.size(F.array_distinct(F.flatten(F.collect_list("_kinds")))).cast("bigint").alias("kinds")] if kind else []))
    return sessions.select(
        *[F.col(f"{SKEY}.{k}").alias(k) for k in keys],
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros(F.col("_end") + gap_us).alias("session_end"),
        "n", *(["total"] if value else []), *(["kinds"] if kind else []))
