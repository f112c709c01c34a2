"""Operators against short row-by-row Python models, on many random keys at once.

Each key is an independent random example; one Spark job checks them all.
Small value ranges force ties, flat steps, repeats and nulls.
"""

import datetime as dt
import random
from decimal import Decimal


from rillet.operators import aggregates as agg
from rillet.operators import patterns
from rillet.operators.lateness import emitted_totals, tag_lateness

KEYS = 150


def _v_shape_model(prices):
    """Matches by walking the series: peak, >= 2 strict falls, rebound above the second-to-last fall."""
    out = []
    i = 0
    n = len(prices)
    while i < n - 1:
        j = i
        while j + 1 < n and prices[j + 1] < prices[j]:
            j += 1
        falls = j - i
        if falls >= 2 and j + 1 < n and prices[j + 1] > prices[j - 1]:
            out.append((i, j, j + 1))
        i = j if j > i else i + 1
    return out


def test_v_shapes_model(spark):
    rnd = random.Random(5)
    rows, want = [], []
    for k in range(KEYS):
        prices = [float(rnd.randint(1, 4)) for _ in range(rnd.randint(1, 12))]
        for i, p in enumerate(prices):
            rows.append((f"s{k}", dt.datetime(2026, 3, 1) + dt.timedelta(seconds=i * 700), i, p))
        for a, b, c in _v_shape_model(prices):
            base = dt.datetime(2026, 3, 1)
            want.append((f"s{k}", base + dt.timedelta(seconds=a * 700), base + dt.timedelta(seconds=b * 700),
                         base + dt.timedelta(seconds=c * 700)))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, tick long, price double")
    got = patterns.v_shapes(df, ["symbol"], "ts", "tick", "price", block_seconds=1800)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_adjacent_pairs_model(spark):
    rnd = random.Random(9)
    rows, want = [], []
    seq = 0
    for k in range(KEYS):
        events = []
        for _ in range(rnd.randint(0, 10)):
            seq += 1
            events.append((seq, rnd.choice([None, 100, 101, 102, 104, 107]), rnd.choice(["failure", "failure", "success", None])))
        rows += [(s, f"u{k}", st, t) for s, t, st in events]
        ordered = sorted((e for e in events if e[1] is not None), key=lambda e: (e[1], e[0]))
        for (s1, t1, st1), (s2, t2, st2) in zip(ordered, ordered[1:]):
            if st1 == st2 == "failure" and t2 - t1 < 3:
                want.append((f"u{k}", s1, s2, t1, t2))
    df = spark.createDataFrame(rows, "seq long, user_id string, state string, epoch_s long")
    got = patterns.adjacent_pairs(df, ["user_id"], "epoch_s", "seq", "state", "failure", 3, block_seconds=2)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_last_non_null_model(spark):
    rnd = random.Random(13)
    rows, want = [], {}
    seq = 0
    for k in range(KEYS):
        hi, merged, seen = None, [None, None], False
        for _ in range(rnd.randint(0, 8)):
            seq += 1
            key = rnd.choice([None, "1", "2", "3", "10"])
            a, b = rnd.choice([None, "x", "y"]), rnd.choice([None, "p", "q"])
            rows.append((seq, f"k{k}", key, a, b))
            if key is None:
                continue
            if not seen:
                merged, seen, hi = [a, b], True, key
            elif key >= hi:
                hi = key
                merged = [a if a is not None else merged[0], b if b is not None else merged[1]]
        if seen:
            want[f"k{k}"] = "".join(("null" if v is None else v) + "," for v in merged)
    df = spark.createDataFrame(rows, "seq long, name string, okey string, a string, b string")
    got = agg.last_non_null(df, ["name"], "okey", "seq", ["a", "b"], ",")
    assert {r.name: r.merged for r in got.collect()} == want


def test_count_windows_and_running_totals_model(spark):
    rnd = random.Random(17)
    rows, want_avg, want_run = [], [], []
    seq = 0
    for k in range(KEYS):
        values, total = [], Decimal(0)
        for _ in range(rnd.randint(0, 10)):
            seq += rnd.randint(1, 3)
            v = rnd.choice([None, 1.25, 2.5, -0.75, 10.0])
            rows.append((seq, f"k{k}", v))
            if v is not None:
                values.append((seq, v))
                total += Decimal(str(v))
                want_run.append((seq, f"k{k}", float(total)))
        for g in range(len(values) // 3):
            chunk = values[g * 3:(g + 1) * 3]
            want_avg.append((f"k{k}", g + 1, float(sum(Decimal(str(v)) for _, v in chunk)) / 3, chunk[-1][0]))
    df = spark.createDataFrame(rows, "seq long, name string, money double")
    got = agg.count_window_avg(df, ["name"], "money", "seq", 3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want_avg)
    run = agg.running_total(df, ["name"], "money", "seq").select("seq", "name", "total")
    assert sorted(tuple(r) for r in run.collect()) == sorted(want_run)


def test_lateness_model(spark):
    rnd = random.Random(25)
    rows = []
    t = 50_000
    for seq in range(1, 400):
        t += rnd.choice([0, 300, 900, 2500])
        event = None if rnd.random() < 0.03 else t - rnd.choice([0, 0, 1000, 4000, 9000, 20000])
        rows.append((seq, rnd.choice(["a", "b", None]), event, rnd.choice([None, 1.5, 2.0])))
    size, delay, grace = 6000, 2000, 3000
    seen, sums, want = None, {}, {}
    for seq, name, ev, money in rows:
        if ev is None:
            continue
        start = ev - ev % size
        last = start + size - 1
        wm = None if seen is None else seen - delay
        status = ("on_time" if wm is None or wm < last else "late_update" if wm < last + grace else "too_late")
        emitted = None
        if status != "too_late" and money is not None:
            sums[(name, start)] = sums.get((name, start), Decimal(0)) + Decimal(str(money))
        if status == "late_update":
            emitted = float(sums[(name, start)]) if (name, start) in sums else None
        want[seq] = (status, emitted)
        seen = ev if seen is None else max(seen, ev)
    df = spark.createDataFrame(rows, "seq long, name string, event_ms long, money double")
    tagged = tag_lateness(df, "seq", "event_ms", size, delay, grace)
    got = {r.seq: (r.status, r.emitted_total) for r in emitted_totals(tagged, ["name"], "money", "seq").collect()}
    assert got == want
