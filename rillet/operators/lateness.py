"""Late-data tagging for event-time windows, deterministic in arrival order.

The watermark seen by a row is the highest event time among rows that arrived
before it (any key) minus the delay.  With ``last = window end - 1 ms`` a row is
``on_time`` while ``wm < last``, ``late_update`` while ``wm < last + grace`` and
``too_late`` after that.  The watermark is a global prefix maximum; it is
computed by ``global_prefix_max`` (block summaries, broadcast back), never by
one window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.timefmt import possible_millis
from rillet.operators.aggregates import add_before, exact, exact_sum
from rillet.operators.ordered import Scan, global_prefix_max, keyed_prefix

ON_TIME, LATE_UPDATE, TOO_LATE, LATE = "on_time", "late_update", "too_late", "late"


def tag_lateness(df: DataFrame, seq: str, event_ms: str, size_ms: int, delay_ms: int,
                 grace_ms: int | None = None, seen_ms: int | None = None) -> DataFrame:
    """Add ``window_start`` (timestamp), ``window_last_ms`` and ``status``.

    Without ``grace_ms`` the statuses are ``on_time`` and ``late``; with it,
    ``on_time``, ``late_update`` and ``too_late``.  Rows without event time, or with
    one that no timestamp can show, are dropped and do not move the watermark.
    ``seen_ms`` is the highest event time before these rows, if there were others.
    """
    timed = df.filter(possible_millis(event_ms).isNotNull())
    marked = global_prefix_max(timed, seq, event_ms, "_seen")
    if seen_ms is not None:
        marked = marked.withColumn("_seen", F.greatest("_seen", F.lit(seen_ms)))
    start_ms = F.col(event_ms) - F.pmod(F.col(event_ms), F.lit(size_ms))
    last = start_ms + F.lit(size_ms - 1)
    wm = F.col("_seen") - F.lit(delay_ms)
    if grace_ms is None:
        status = F.when(F.col("_seen").isNull() | (wm < last), ON_TIME).otherwise(LATE)
    else:
        status = (F.when(F.col("_seen").isNull() | (wm < last), ON_TIME)
                  .when(wm < last + F.lit(grace_ms), LATE_UPDATE).otherwise(TOO_LATE))
    return marked.select(*df.columns, F.timestamp_millis(start_ms).alias("window_start"),
                         last.alias("window_last_ms"), status.alias("status")).drop("_seen")


def store_late(tagged: DataFrame, path: str) -> DataFrame:
    """Write the rows that came too late to count to a new folder, their side table, and return ``tagged`` unchanged."""
    tagged.filter(F.col("status").isin(LATE, TOO_LATE)).write.parquet(path)
    return tagged


def on_time_window_sums(tagged: DataFrame, keys: list[str], value: str, size_ms: int) -> DataFrame:
    """The main output beside the side output: per (window, key) sums of on-time rows."""
    kept = tagged.filter(F.col("status") == ON_TIME)
    return kept.groupBy("window_start", *keys).agg(exact_sum(value).alias("total")) \
        .withColumn("window_end", F.col("window_start") + F.expr(f"make_dt_interval(0, 0, 0, {size_ms / 1000})"))


def emitted_totals(tagged: DataFrame, keys: list[str], value: str, seq: str,
                   before: DataFrame | None = None) -> DataFrame:
    """Add ``emitted_total`` to late-update rows: the corrected sum their window re-emits.

    The sum runs over the (key, window) rows that were accepted (on time or late
    update) with seq at or below the row.  It is scanned in blocks, so a hot key's
    window isn't one task's work.  ``before`` may hold the sums of earlier rows, as
    ``window_start``, ``keys``, ``run`` and ``n``.
    """
    accepted = F.when(F.col("status") != TOO_LATE, exact(value))
    groups = ["window_start", *keys]
    running = keyed_prefix(tagged, groups, seq, [Scan("run", "sum", accepted), Scan("n", "count", accepted)])
    if before is not None:
        running = add_before(running.withColumn("run", F.coalesce("run", F.lit(0))), before, groups)
    return running.withColumn("emitted_total", F.when(
        (F.col("status") == LATE_UPDATE) & (F.col("n") > 0), F.col("run").cast("double"))).drop("run", "n")
