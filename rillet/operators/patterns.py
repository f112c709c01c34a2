"""Event patterns per key in event-time order: adjacent pairs and V-shaped price moves.

Both patterns only look at a row's near neighbours plus, for V-shapes, the
start of the current falling run.  Neighbours come from ``keyed_lags`` and the
run start from ``blocked_prefix``; both cut a key's rows into time blocks so a
busy key (one user or one symbol with a third of the rows) is spread over many
tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import BLOCK, KEY, Scan, blocked_prefix, keyed_lags, with_key_block


def time_block(ts_seconds: Column, block_seconds: int) -> Column:
    return F.floor(ts_seconds / F.lit(block_seconds)).cast("bigint")


def adjacent_pairs(df: DataFrame, keys: list[str], ts_seconds: str, tie: str, state: str,
                   wanted: str, within: float, block_seconds: int = 3600) -> DataFrame:
    """Pairs of neighbouring rows (per key, by time then ``tie``) both in state ``wanted``,
    the second less than ``within`` seconds after the first.

    Adjacency is decided before looking at state, so any row in between breaks a
    pair; matches overlap, so three in a row give two.  Rows without time are dropped.
    """
    timed = df.filter(F.col(ts_seconds).isNotNull())
    row = F.struct(F.col(ts_seconds).alias("t"), F.col(tie).alias("tie"), F.col(state).alias("state"))
    lagged = keyed_lags(timed, keys, [F.col(ts_seconds), F.col(tie)],
                        time_block(F.col(ts_seconds), block_seconds), row, 1)
    prev = F.col("_lag1")
    match = (prev.isNotNull() & (prev["state"] == F.lit(wanted)) & (F.col(state) == F.lit(wanted))
             & ((F.col(ts_seconds) - prev["t"]) < F.lit(within)))
    return lagged.filter(match).select(
        *keys, prev["tie"].alias(f"first_{tie}"), F.col(tie).alias(f"second_{tie}"),
        prev["t"].alias("first_t"), F.col(ts_seconds).alias("second_t"))


def v_shapes(df: DataFrame, keys: list[str], ts: str, tie: str, price: str,
             block_seconds: int = 3600, fold_repeats: bool = False) -> DataFrame:
    """Falls of at least two strictly lower prices followed by a rebound.

    A maximal strictly falling run goes from its peak P through D1..Dk.  It
    matches when k >= 2 and the row R right after Dk is priced above D(k-1).
    A flat step ends a run; R may be the peak of the next run.  Output per
    match: ``*keys, start_ts`` (P), ``bottom_ts`` (Dk), ``end_ts`` (R).

    With ``fold_repeats`` rows equal in keys, time and price count once (the
    lowest ``tie`` is kept).  Rows are shuffled once, on (key, time block); the
    fold, the neighbour lags and the run-start scan all reuse that partitioning.
    """
    seconds = F.unix_seconds(F.col(ts))
    order = [F.col(ts), F.col(tie)]
    rows = with_key_block(df, keys, time_block(seconds, block_seconds))
    if fold_repeats:
        rows = rows.groupBy(KEY, BLOCK, *keys, ts, price).agg(F.min(tie).alias(tie))
    row = F.struct(F.col(ts).alias("ts"), F.col(price).alias("p"))
    lagged = keyed_lags(rows, keys, order, None, row, 3)
    falling = F.col("_lag1").isNotNull() & (F.col(price) < F.col("_lag1.p"))
    marked = lagged.withColumn("_falling", falling)
    peak_candidate = F.when(~F.col("_falling"), F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie")))
    scanned = blocked_prefix(marked, keys, order, None, [Scan("_peak", "max", peak_candidate)],
                             inclusive=False)
    d_k, d_k1, d_k2 = F.col("_lag1"), F.col("_lag2"), F.col("_lag3")
    match = (d_k2.isNotNull() & (d_k["p"] < d_k1["p"]) & (d_k1["p"] < d_k2["p"])
             & (F.col(price) > d_k1["p"]))
    return scanned.filter(match).select(
        *keys, F.col("_peak.ts").alias("start_ts"), d_k["ts"].alias("bottom_ts"), F.col(ts).alias("end_ts"))
