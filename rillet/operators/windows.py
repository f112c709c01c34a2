"""Time windows over event time or processing time.

One window function serves tumbling, sliding and session windows on batch and
streaming DataFrames.  Windows are epoch-aligned and half-open ``[start, end)``.
Aggregations use Spark's partial + final plan, so a hot key is pre-combined in
every task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import millis_to_ts
from rillet.operators.aggregates import exact


def event_windows(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; a sliding window repeats the row per window."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.withColumn("_win", win)
            .withColumn("window_start", F.col("_win.start"))
            .withColumn("window_end", F.col("_win.end")).drop("_win"))


def with_event_time(df: DataFrame, epoch_ms: str, ts: str = "ts",
                    delay: str | None = None) -> DataFrame:
    """Event time from an epoch-ms column, rows without one dropped; on a stream also a watermark."""
    out = df.filter(F.col(epoch_ms).isNotNull()).withColumn(ts, millis_to_ts(epoch_ms))
    if delay is not None and out.isStreaming:
        out = out.withWatermark(ts, delay)
    return out


def window_aggregate(df: DataFrame, ts: str, size: str, keys: list[str],
                     aggs: list[Column], slide: str | None = None) -> DataFrame:
    """Aggregate per (window, *keys); one row per window and key that has rows."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(win.alias("_win"), *keys).agg(*aggs)
    return out.select(F.col("_win.start").alias("window_start"), F.col("_win.end").alias("window_end"),
                      *keys, *[c for c in out.columns if c not in ("_win", *keys)])


def session_aggregate(df: DataFrame, ts: str, gap: str, keys: list[str],
                      aggs: list[Column]) -> DataFrame:
    """Aggregate per event-time session: rows whose ``[ts, ts + gap)`` spans touch share a session.

    This is Spark's ``session_window`` (the streaming form; batch jobs use
    ``operators.sessions.gap_sessions``).  A stream cannot sessionise without a
    key, so a keyless stream is grouped by a constant key column.
    """
    group = list(keys)
    if not keys and df.isStreaming:
        df = df.withColumn("_all", F.lit(0))
        group = ["_all"]
    out = df.groupBy(F.session_window(ts, gap).alias("_ses"), *group).agg(*aggs)
    return out.select(*keys, F.col("_ses.start").alias("session_start"),
                      F.col("_ses.end").alias("session_end"),
                      *[c for c in out.columns if c not in ("_ses", *group)])


def sliding_pane_aggregate(df: DataFrame, ts: str, size_seconds: int, slide_seconds: int,
                           keys: list[str], count: str | None = "n",
                           sums: dict[str, str] | None = None) -> DataFrame:
    """Sliding-window counts and exact sums, pre-aggregated into slide-wide panes.

    Rows are first reduced per (pane, *keys) - a partial/final aggregate - and
    only the pane summaries are repeated into the ``size / slide`` windows that
    cover them.  Windows are epoch-aligned and half-open; ``size`` must be a
    multiple of ``slide``.  ``sums`` maps output names to the columns to sum.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    sums = sums or {}
    slide_us = slide_seconds * 1_000_000
    pane = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).cast("bigint")
    partial = []
    if count:
        partial.append(F.count(F.lit(1)).alias("_n"))
    partial += [F.sum(exact(col)).alias(f"_s_{name}") for name, col in sums.items()]
    panes = df.filter(F.col(ts).isNotNull()).groupBy(pane.alias("_pane"), *keys).agg(*partial)
    covers = size_seconds // slide_seconds
    spread = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(covers - 1))))
    start_us = (F.col("_pane") - F.col("_k")) * F.lit(slide_us)
    final = []
    if count:
        final.append(F.sum("_n").alias(count))
    final += [F.sum(f"_s_{name}").cast("double").alias(name) for name in sums]
    out = spread.groupBy(start_us.alias("_start"), *keys).agg(*final)
    return out.select(F.timestamp_micros("_start").alias("window_start"),
                      F.timestamp_micros(F.col("_start") + F.lit(size_seconds * 1_000_000)).alias("window_end"),
                      *keys, *([count] if count else []), *sums)


def moving_mean(df: DataFrame, keys: list[str], ts: str, value: str, span_seconds: int, name: str) -> DataFrame:
    """Add the mean of the key's values from ``span_seconds`` before each row's time up to that time.

    ``ts`` has whole seconds.  Values are first merged to one (sum, count) per key and
    second.  Time is cut into blocks; seconds near the end of a block also go to
    the next one, so a task scans one block of a key, however many rows the key has.
    Rows with a null time or value must be dropped before; a null key is one group.
    """
    block = max(span_seconds, 3600)
    seconds = (df.groupBy(F.struct(*keys).alias("_key"), F.unix_seconds(ts).alias("_s"))
               .agg(F.sum(exact(value)).alias("_sum"), F.count(value).alias("_n")))
    own = F.floor(F.col("_s") / F.lit(block)).cast("bigint")
    blocks = F.array_distinct(F.array(own, F.floor((F.col("_s") + F.lit(span_seconds)) / F.lit(block)).cast("bigint")))
    spread = seconds.withColumn("_own", own).withColumn("_blk", F.explode(blocks))
    span = Window.partitionBy("_key", "_blk").orderBy("_s").rangeBetween(-span_seconds, 0)
    mean = F.sum("_sum").over(span).cast("double") / F.sum("_n").over(span)
    means = spread.withColumn(name, mean).filter("_blk = _own").select("_key", "_s", name)
    rows = df.withColumn("_key", F.struct(*keys)).withColumn("_s", F.unix_seconds(ts))
    return rows.join(means, ["_key", "_s"]).select(*df.columns, name)


def window_apply(df: DataFrame, ts: str, size: str, keys: list[str], fn, schema: str) -> DataFrame:
    """Run ``fn(pandas_frame) -> pandas_frame`` over the whole contents of each (window, *keys).

    For functions that need every row of a window at once.  Each group is held
    in memory by one task, so use it where a window of one key is bounded by
    its event rate (built-in aggregates such as ``max`` need no such bound).
    The frame passed in carries ``window_start`` and ``window_end``.
    """
    from rillet.session import ship_package
    ship_package(df.sparkSession)
    framed = event_windows(df, ts, size)
    return framed.groupBy("window_start", *keys).applyInPandas(fn, schema)
