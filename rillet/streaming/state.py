"""Keyed-state streaming forms of the ordered operators (``applyInPandasWithState``).

Batch jobs compute these with blocked scans; a stream instead keeps a small
state per key and emits as rows arrive:

* ``count_window_means``: partial groups of n values per key.
* ``lateness_tags``: on-time / late-update / too-late against Spark's event-time
  watermark, with the open windows' accepted sums per key (closed windows are
  evicted, so state stays bounded by the grace period).
* ``adjacent_failures``: rows buffered per key and released in event-time order
  once the watermark passes them; rows already behind the watermark are dropped.
* ``as_of_names``: facts and dimension updates in one stream, keyed by the
  dimension key; the latest update is the state.

Within a micro-batch rows are sorted by ``seq`` (arrival order); arrival order
must not go backwards between micro-batches.  Sums are exact decimals.  All
functions but ``adjacent_failures`` use ``NoTimeout``: late rows must reach the
function to be tagged.  ``adjacent_failures`` uses an event-time timeout so that
buffered rows are released when the watermark passes them, even without new
rows for the key; rows behind the watermark are dropped there anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rillet.session import ship_package

_QUANTUM = Decimal("1e-10")


def _exact(x) -> Decimal:
    """The amount to ten decimals, by the rule of ``operators.aggregates.exact``."""
    amount = Decimal(repr(float(x)))
    held = amount.quantize(_QUANTUM, context=Context(prec=40)) if amount.is_finite() and abs(amount) < 10 ** 28 - 1 else None
    if held is None or abs(held - amount) > abs(amount) * Decimal("1e-9"):
        raise ValueError(f"no exact running sum with the amount {x}")
    return held


def _concat(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(frames)
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def count_window_means(df: DataFrame, key: str, value: str, seq: str, n: int = 3) -> DataFrame:
    """``key, group_no, avg, last_seq`` for every full group of ``n`` values; partial groups wait in state."""
    ship_package(df.sparkSession)

    def step(keys, frames, state):
        rows = _concat(frames)
        if state.exists:
            done, pending_v, pending_s = state.get
            pending = list(zip(pending_v, pending_s))
        else:
            done, pending = 0, []
        out = []
        for s, v in rows.sort_values(seq)[[seq, value]].itertuples(index=False):
            pending.append((str(_exact(v)), int(s)))
            if len(pending) == n:
                done += 1
                total = sum(Decimal(p[0]) for p in pending)
                out.append((keys[0], done, float(total) / n, pending[-1][1]))
                pending = []
        state.update((done, [p[0] for p in pending], [p[1] for p in pending]))
        yield pd.DataFrame(out, columns=[key, "group_no", "avg", "last_seq"])

    kept = df.filter(F.col(value).isNotNull()).select(seq, key, value)
    schema = f"{key} {dict(df.dtypes)[key]}, group_no bigint, avg double, last_seq bigint"
    return kept.groupBy(key).applyInPandasWithState(
        step, schema, "done bigint, pending_v array<string>, pending_s array<bigint>", "append",
        GroupStateTimeout.NoTimeout)


def lateness_tags(df: DataFrame, key: str, value: str, seq: str, event_ms: str, size_ms: int,
                  grace_ms: int | None = None, event_ts: str = "ts") -> DataFrame:
    """``seq, key, window_start, status, emitted_total`` per row, against the stream's watermark.

    ``df`` must carry a watermark on ``event_ts`` (its delay is the lateness delay).  Without
    ``grace_ms`` the statuses are on_time / late; with it on_time / late_update /
    too_late, and late updates carry their window's corrected sum.
    """
    ship_package(df.sparkSession)

    def step(keys, frames, state):
        rows = _concat(frames)
        wm = state.getCurrentWatermarkMs()
        open_windows = dict(zip(*state.get)) if state.exists else {}
        out = []
        for s, t, v in rows.sort_values(seq)[[seq, event_ms, value]].itertuples(index=False):
            start = int(t) - int(t) % size_ms
            last = start + size_ms - 1
            if wm <= 0 or wm < last:
                status = "on_time"
            elif grace_ms is not None and wm < last + grace_ms:
                status = "late_update"
            else:
                status = "too_late" if grace_ms is not None else "late"
            emitted = None
            if status in ("on_time", "late_update") and grace_ms is not None:
                total = Decimal(open_windows.get(start, "0")) + (Decimal(0) if pd.isna(v) else _exact(v))
                if pd.isna(v) and start not in open_windows:
                    total = None
                if total is not None:
                    open_windows[start] = str(total)
                if status == "late_update":
                    emitted = None if total is None else float(total)
            out.append((int(s), keys[0], pd.Timestamp(start, unit="ms"), status, emitted))
        horizon = (grace_ms or 0) + size_ms - 1
        kept = {w: tot for w, tot in open_windows.items() if wm <= 0 or w + horizon > wm}
        state.update((list(kept.keys()), list(kept.values())))
        yield pd.DataFrame(out, columns=[seq, key, "window_start", "status", "emitted_total"])

    timed = df.filter(F.col(event_ms).isNotNull()).select(seq, key, value, event_ms, event_ts)
    schema = (f"{seq} bigint, {key} {dict(df.dtypes)[key]}, window_start timestamp, status string, "
              "emitted_total double")
    return timed.groupBy(key).applyInPandasWithState(
        step, schema, "starts array<bigint>, totals array<string>", "append", GroupStateTimeout.NoTimeout)


def adjacent_failures(df: DataFrame, key: str, seq: str, ts_seconds: str, state_col: str,
                      wanted: str = "failure", within: float = 3.0, event_ts: str = "ts") -> DataFrame:
    """Pairs of neighbouring ``wanted`` rows less than ``within`` seconds apart, on an event-time stream.

    Rows are buffered per key and released in (time, seq) order once the
    watermark (on ``event_ts``) passes them; rows arriving behind it are dropped.
    A key's state is removed once the watermark is ``within`` seconds past its
    last released row, since no later row could pair with it.
    """
    ship_package(df.sparkSession)

    def step(keys, frames, state):
        rows = _concat(frames)
        wm_s = state.getCurrentWatermarkMs() / 1000.0
        if state.exists:
            prev_t, prev_s, prev_state, buf_t, buf_s, buf_st = state.get
            buffer = list(zip(buf_t, buf_s, buf_st))
        else:
            prev_t = prev_s = prev_state = None
            buffer = []
        for t, s, st in rows[[ts_seconds, seq, state_col]].itertuples(index=False):
            if wm_s > 0 and t <= wm_s:
                continue
            buffer.append((int(t), int(s), None if pd.isna(st) else st))
        buffer.sort()
        ready = [r for r in buffer if wm_s > 0 and r[0] <= wm_s]
        buffer = [r for r in buffer if not (wm_s > 0 and r[0] <= wm_s)]
        out = []
        for t, s, st in ready:
            if prev_t is not None and prev_state == wanted and st == wanted and t - prev_t < within:
                out.append((keys[0], prev_s, s, prev_t, t))
            prev_t, prev_s, prev_state = t, s, st
        if not buffer and prev_t is not None and wm_s > 0 and wm_s >= prev_t + within:
            # Any later row is at least ``within`` after the last one: nothing left to pair.
            state.remove()
        else:
            state.update((prev_t, prev_s, prev_state, [r[0] for r in buffer], [r[1] for r in buffer],
                          [r[2] for r in buffer]))
            # Call back when the watermark passes the earliest buffered row (to release it)
            # or the last row's pairing horizon (to drop the state), even without new rows.
            wake = buffer[0][0] if buffer else (prev_t + within if prev_t is not None else None)
            if wake is not None:
                state.setTimeoutTimestamp(int(wake * 1000))
        yield pd.DataFrame(out, columns=[key, "first_seq", "second_seq", "first_s", "second_s"])

    timed = df.filter(F.col(ts_seconds).isNotNull()).select(key, seq, ts_seconds, state_col, event_ts)
    schema = f"{key} string, first_seq bigint, second_seq bigint, first_s bigint, second_s bigint"
    state_schema = ("prev_t bigint, prev_s bigint, prev_state string, buf_t array<bigint>, "
                    "buf_s array<bigint>, buf_state array<string>")
    return timed.groupBy(key).applyInPandasWithState(step, schema, state_schema, "append",
                                                     GroupStateTimeout.EventTimeTimeout)


def as_of_names(events: DataFrame, key: str, seq: str, kind: str, value: str, missing: str = "") -> DataFrame:
    """Facts enriched with the latest dimension update of their key, on one combined stream.

    ``events`` holds both inputs: ``kind`` 0 for an update (carrying ``value``),
    1 for a fact.  On equal seq the update applies first.  Output: ``seq, key, value``
    for facts; a key without updates, or a null key, gives ``missing``.
    """
    ship_package(events.sparkSession)

    def step(keys, frames, state):
        rows = _concat(frames)
        current = state.get[0] if state.exists else None
        seen = state.exists
        out = []
        for s, k, v in rows.sort_values([seq, kind])[[seq, kind, value]].itertuples(index=False):
            if k == 0:
                current, seen = (None if pd.isna(v) else v), True
            else:
                out.append((int(s), keys[0], current if seen else missing))
        if seen:
            state.update((current,))
        yield pd.DataFrame(out, columns=[seq, key, value])

    schema = f"{seq} bigint, {key} string, {value} string"
    keyed = events.filter(F.col(key).isNotNull())
    named = keyed.groupBy(key).applyInPandasWithState(step, schema, "current string", "append",
                                                      GroupStateTimeout.NoTimeout)
    rest = events.filter(F.col(key).isNull() & (F.col(kind) == 1))
    return named.unionAll(rest.select(F.col(seq).cast("bigint"), F.col(key).cast("string"), F.lit(missing).alias(value)))


def v_shape_matches(df: DataFrame, key: str, ts: str, tie: str, price: str) -> DataFrame:
    """V-shaped price moves per key on an event-time stream (``ts`` must carry the watermark).

    Quotes are buffered per key and released in (time, tie) order once the
    watermark passes them; quotes behind the watermark are dropped, and a
    repeat (same time and price) counts once.  State keeps only the last three
    released quotes and the start of the current falling run.  Output:
    ``key, start_ts, bottom_ts, end_ts`` as in the batch operator.
    """
    ship_package(df.sparkSession)

    def step(keys, frames, state):
        rows = _concat(frames)
        wm_us = state.getCurrentWatermarkMs() * 1000
        if state.exists:
            last_t, last_p, peak, seen_t, seen_p, buf_t, buf_k, buf_p = state.get
            recent = [(t, p) for t, p in zip(last_t, last_p)]
            buffer = list(zip(buf_t, buf_k, buf_p))
        else:
            recent, peak, seen_t, seen_p, buffer = [], None, None, [], []
        for t, k, p in rows[["_us", tie, price]].itertuples(index=False):
            if wm_us > 0 and t <= wm_us:
                continue
            buffer.append((int(t), int(k), float(p)))
        buffer.sort()
        ready = [r for r in buffer if wm_us > 0 and r[0] <= wm_us]
        buffer = [r for r in buffer if not (wm_us > 0 and r[0] <= wm_us)]
        out = []
        for t, _k, p in ready:
            if t == seen_t and p in seen_p:
                continue
            seen_p = seen_p + [p] if t == seen_t else [p]
            seen_t = t
            falling = bool(recent) and p < recent[-1][1]
            if len(recent) == 3:
                (t3, p3), (t2, p2), (t1, p1) = recent
                if p1 < p2 < p3 and p > p2 and peak is not None:
                    out.append((keys[0], peak, t1, t))
            if not falling:
                peak = t
            recent = (recent + [(t, p)])[-3:]
        state.update(([r[0] for r in recent], [r[1] for r in recent], peak, seen_t, seen_p,
                      [r[0] for r in buffer], [r[1] for r in buffer], [r[2] for r in buffer]))
        if buffer:
            state.setTimeoutTimestamp(buffer[0][0] // 1000)
        yield pd.DataFrame([(k, pd.Timestamp(a, unit="us"), pd.Timestamp(b, unit="us"), pd.Timestamp(c, unit="us"))
                            for k, a, b, c in out], columns=[key, "start_ts", "bottom_ts", "end_ts"])

    timed = df.filter(F.col(ts).isNotNull() & F.col(price).isNotNull()).select(
        key, tie, price, ts, F.unix_micros(ts).alias("_us"))
    schema = f"{key} string, start_ts timestamp, bottom_ts timestamp, end_ts timestamp"
    state_schema = ("last_t array<bigint>, last_p array<double>, peak bigint, seen_t bigint, seen_p array<double>, "
                    "buf_t array<bigint>, buf_k array<bigint>, buf_p array<double>")
    return timed.groupBy(key).applyInPandasWithState(step, schema, state_schema, "append",
                                                     GroupStateTimeout.EventTimeTimeout)
