"""Small worked cases for the subtle operators, with odd rows (nulls, ties, repeats)."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.functions.crypto import decrypt_text, encrypt_text
from rillet.functions.ipv4 import ipv4_to_number, number_to_ipv4, to_signed32
from rillet.functions.text import TOKEN_SEPARATORS, control_trim, split_literal, split_tokens
from rillet.functions.timefmt import day_hour, parse_local_time_ms, parse_month_name_time
from rillet.operators import aggregates as agg
from rillet.operators import  patterns
from rillet.operators.lateness import emitted_totals, tag_lateness
from rillet.operators.sessions import gap_sessions
from rillet.plans.logins import parse_delimited


def test_jvm_split_rules(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",",), ("x",), (",a",)], "line string")
    got = [r[0] for r in df.select(split_literal("line", ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["x"], ["", "a"]]


def test_token_separators(spark):
    df = spark.createDataFrame([("a，b c\td,,e\t",)], "line string")
    assert df.select(split_tokens("line", TOKEN_SEPARATORS)).first()[0] == ["a", "b", "c", "d", "", "e"]


def test_control_trim_keeps_wide_spaces(spark):
    df = spark.createDataFrame([("\t a b 　\n",), (" x ",)], "s string")
    assert [r[0] for r in df.select(control_trim("s")).collect()] == ["a b 　", " x"]


def test_ipv4_round_trip(spark):
    df = spark.createDataFrame([(607649792,), (-569376768,)], "n long")
    assert [r[0] for r in df.select(number_to_ipv4(F.col("n"))).collect()] == ["36.56.0.0", "222.16.0.0"]
    ips = spark.createDataFrame([(" 10.1.2.3",), ("310.1.2.9",), (None,), ("1.2.3",), ("255.255.255.255",)], "ip string")
    nums = [r[0] for r in ips.select(ipv4_to_number("ip")).collect()]
    assert nums == [167838211, None, None, None, 4294967295]
    assert ips.select(to_signed32(ipv4_to_number("ip"))).collect()[4][0] == -1


def test_day_hour_zones(spark):
    df = spark.createDataFrame([(1801085116692,), (None,)], "t long")
    utc = df.select(*day_hour("t")).collect()
    sh = df.select(*day_hour("t", "Asia/Shanghai")).collect()
    assert tuple(utc[0]) == ("20270127", "21") and tuple(sh[0]) == ("20270128", "05")
    assert tuple(utc[1]) == (None, None)


def test_time_text_parsing(spark):
    df = spark.createDataFrame([("2026-3-2 08:00:05",), ("2026-03-02 08:00:05",), ("n/a",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_local_time_ms("s", "Asia/Shanghai")).collect()]
    assert got[0] == got[1] == 1772409605000 and got[2] is None and got[3] is None
    ticks = spark.createDataFrame([("01-Apr-11 10:00:00",), ("01-APR-11 10:00:00",), ("2026-03-05 10:00:00",)], "s string")
    got = [r[0] for r in ticks.select(parse_month_name_time("s")).collect()]
    assert got == [dt.datetime(2011, 4, 1, 10, 0), None, None]


def test_v_shapes_cases(spark):
    series = {"ACME": [12, 17, 19, 21, 25, 18, 15, 14, 24, 25, 19], "ONE": [10, 5, 20], "WEAK": [10, 8, 5, 7],
              "FLAT": [10, 8, 5, 5, 20], "TWO": [10, 8, 5, 9, 7, 4, 8]}
    rows = [(sym, dt.datetime(2011, 4, 1, 10, 0, i), i, float(p)) for sym, ps in series.items() for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, tick long, price double")
    got = sorted((r.symbol, r.start_ts.second, r.bottom_ts.second, r.end_ts.second)
                 for r in patterns.v_shapes(df, ["symbol"], "ts", "tick", "price", block_seconds=2).collect())
    assert got == [("ACME", 4, 7, 8), ("TWO", 0, 2, 3), ("TWO", 3, 5, 6)]


def test_consecutive_failures(spark):
    rows = [(1, "001", "success", 1622689918), (2, "002", "failure", 1622689952), (3, "002", "failure", 1622689953),
            (4, "002", "failure", 1622689954), (5, "002", "success", 1622689959), (6, "002", "failure", 1622689958),
            (7, "003", "failure", None), (8, "004", "failure", 100), (9, "004", "failure", 103)]
    df = spark.createDataFrame(rows, "seq long, user_id string, state string, epoch_s long")
    got = sorted(tuple(r) for r in patterns.adjacent_pairs(df, ["user_id"], "epoch_s", "seq", "state", "failure", 3,
                                                          block_seconds=1).collect())
    assert got == [("002", 2, 3, 1622689952, 1622689953), ("002", 3, 4, 1622689953, 1622689954)]


def test_lateness_statuses(spark):
    rows = [(1, "w", 1000, 1.0), (2, "w", 8000, 1.0), (3, "w", 2000, 1.0), (4, "w", 15000, 1.0), (5, "w", 3000, 1.0),
            (6, "w", None, 1.0)]
    df = spark.createDataFrame(rows, "seq long, name string, event_ms long, money double")
    grace = tag_lateness(df, "seq", "event_ms", 6000, 2000, 3000)
    got = {r.seq: (r.status, r.emitted_total) for r in emitted_totals(grace, ["name"], "money", "seq").collect()}
    assert got == {1: ("on_time", None), 2: ("on_time", None), 3: ("late_update", 2.0), 4: ("on_time", None),
                   5: ("too_late", None)}
    plain = {r.seq: r.status for r in tag_lateness(df, "seq", "event_ms", 10000, 5000).collect()}
    assert plain == {1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "late"}


def test_sessions_touching_spans_merge(spark):
    rows = [(1000, "sf", 35.0), (2000, "zy", 36.0), (4000, "sf", 35.0), (6000, "zy", 42.0), (8000, "sf", 48.0),
            (10000, "zy", 29.0), (15000, "zy", None), (None, "zy", 1.0)]
    df = spark.createDataFrame(rows, "ms long, name string, money double").withColumn("ts", F.timestamp_millis("ms"))
    for per_block in (None, 1):
        got = sorted((r.name, r.session_start.second, r.session_end.second, r.n, r.total)
                     for r in gap_sessions(df, "ts", 5, ["name"], "money", buckets_per_block=per_block).collect())
        assert got == [("sf", 1, 13, 3, 118.0), ("zy", 2, 20, 4, 107.0)]


def test_count_window_and_last_non_null(spark):
    rows = [(1, 1, 5.0), (2, 2, 7.0), (3, 1, 4.0), (4, 2, 3.0), (5, 1, 8.0), (6, 2, 2.0), (7, 1, 9.0), (8, 1, None)]
    df = spark.createDataFrame(rows, "seq long, k long, v double")
    got = sorted(tuple(r) for r in agg.count_window_avg(df, ["k"], "v", "seq", 3).collect())
    assert got == [(1, 1, 17 / 3, 5), (2, 1, 4.0, 6)]
    parts = spark.createDataFrame([(1, "k", "2", "a", None, None), (2, "k", "1", "x", "y", "z"),
                                   (3, "k", "3", None, "b", None), (4, "k", None, "q", "q", "q")],
                                  "seq long, key string, ok string, c1 string, c2 string, c3 string")
    merged = agg.last_non_null(parts, ["key"], "ok", "seq", ["c1", "c2", "c3"], ",").first()
    assert merged.merged == "a,b,null,"


def test_aes_round_trip(spark):
    key = "MDEyMzQ1Njc4OWFiY2RlZg=="  # made-up key for the test
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), (None,), ("x" * 100,)], "ip string")
    ecb = df.select(encrypt_text("ip", key, "ECB").alias("e")).withColumn("d", decrypt_text("e", key, "ECB")).collect()
    assert ecb[0].e == ecb[1].e and ecb[0].d == "10.0.0.1" and ecb[2].e is None and "\n" not in ecb[3].e
    gcm = df.select(encrypt_text("ip", key).alias("e")).withColumn("d", decrypt_text("e", key)).collect()
    assert gcm[0].e != gcm[1].e and gcm[0].d == gcm[1].d == "10.0.0.1"


def test_parse_delimited_rejects(spark):
    lines = spark.createDataFrame([(1, "u, x,failure,12,extra"), (2, "u,,,"), (3, "u,ip,ok"), (4, "u,ip,ok,1.5")],
                                  "ln long, line string")
    ok, bad = parse_delimited(lines)
    assert [tuple(r) for r in ok.collect()] == [(1, "u", " x", "failure", 12)]
    assert sorted(r.ln for r in bad.collect()) == [2, 3, 4]


def test_results_do_not_depend_on_session_zone(spark):
    from rillet.functions.timefmt import format_instant
    df = spark.createDataFrame([(1801085116692, "2026-3-2 08:00:05", "04-Mar-26 09:17:00")], "ms long, t string, m string")

    def run():
        day, hour = day_hour("ms", "Asia/Shanghai")
        return df.select(day, hour, parse_local_time_ms("t", "Asia/Shanghai"),
                         F.unix_millis(parse_month_name_time("m")),
                         format_instant(F.timestamp_millis("ms"), "yyyy-MM-dd HH:mm:ss")).first()

    before = run()
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert before == after
    assert tuple(before) == ("20270128", "05", 1772409605000, 1772615820000, "2027-01-27 21:25:16")


def test_strict_delimited_fails(spark):
    import pytest as _pytest
    lines = spark.createDataFrame([(1, "u,ip,ok,12"), (2, "u,ip,ok")], "ln long, line string")
    ok, _ = parse_delimited(lines, strict=True)
    with _pytest.raises(Exception, match="does not fit"):
        ok.collect()


def test_lateral_table_function_matches_native(spark, sf001):
    from rillet.plans import ticks
    ticks.register_split_time(spark)
    ticks.ticks(spark, sf001).createOrReplaceTempView("tick_rows")
    sql = spark.sql("SELECT tick_id, days, hours FROM tick_rows, LATERAL split_time(time_text)")
    native = ticks.udtf_split_time(spark, sf001)
    assert sorted(tuple(r) for r in sql.collect()) == sorted(tuple(r) for r in native.collect())


def test_window_apply_matches_native_max(spark, sf001):
    from rillet.operators.windows import window_aggregate, window_apply
    from rillet.plans.spend import timed_spend
    rows = timed_spend(spark, sf001).select("ts", "name", "money")

    def largest(frame):
        import pandas as pd
        first = frame.iloc[:1]
        return pd.DataFrame({"window_start": first["window_start"].to_numpy(), "window_end": first["window_end"].to_numpy(),
                             "name": first["name"].to_numpy(), "max_money": [frame["money"].max()]})

    got = window_apply(rows, "ts", "5 seconds", ["name"], largest,
                       "window_start timestamp, window_end timestamp, name string, max_money double")
    want = window_aggregate(rows, "ts", "5 seconds", ["name"], [F.max("money").alias("max_money")])

    def bag(df):
        return sorted(((r.window_start, r.name, None if r.max_money != r.max_money else r.max_money)
                       for r in df.collect()), key=repr)

    assert bag(got) == bag(want)


def test_on_time_window_sums(spark):
    from rillet.operators.lateness import on_time_window_sums
    rows = [(1, "w", 1000, 1.0), (2, "w", 8000, 1.0), (3, "w", 2000, 1.0), (4, "w", 15000, 1.0), (5, "w", 3000, 1.0)]
    df = spark.createDataFrame(rows, "seq long, name string, event_ms long, money double")
    sums = on_time_window_sums(tag_lateness(df, "seq", "event_ms", 10000, 5000), ["name"], "money", 10000)
    got = sorted((r.window_start.second, r.window_end.second, r.name, r.total) for r in sums.collect())
    assert got == [(0, 10, "w", 3.0), (10, 20, "w", 1.0)]


def test_kafka_values_start_position(spark, sf001):
    from rillet.sources.kafka import kafka_values
    from rillet.sources.tables import read_table
    records = read_table(spark, sf001, "kafka_records")
    cut = records.agg(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    by_ms = kafka_values(records, ["word_lines"], start=int(cut)).count()
    by_text = kafka_values(records, "word_lines",
                           start=dt.datetime.fromtimestamp(cut / 1000, dt.timezone.utc).isoformat()).count()
    everything = kafka_values(records, "word_lines").count()
    assert 0 < by_ms == by_text < everything


def test_event_delay_profile_brute_force(spark, sf001):
    import json

    import numpy as np

    from rillet.plans.access_reports import event_delay_profile
    from rillet.sources.tables import read_table
    seen, hours = set(), {}
    for r in read_table(spark, sf001, "kafka_records").filter("topic = 'app_access'").collect():
        if (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        try:
            event = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(event, dict) or not isinstance(event.get("time"), int):
            continue
        t = event["time"]
        stamp = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc)
        rec_ms = int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        hours.setdefault((stamp.strftime("%Y%m%d"), stamp.strftime("%H")), []).append(rec_ms - t)
    want = {k: (len(v), sum(d > 60_000 for d in v), int(np.percentile(v, 50, method="inverted_cdf")),
                int(np.percentile(v, 99, method="inverted_cdf"))) for k, v in hours.items()}
    got = {(r.day, r.hour): (r.events, r.late, r.p50_delay_ms, r.p99_delay_ms)
           for r in event_delay_profile(spark, sf001).collect()}
    assert got == want


def test_with_event_time(spark):
    from rillet.operators.windows import with_event_time
    df = spark.createDataFrame([(1, 1000), (2, None)], "seq long, event_ms long")
    out = with_event_time(df, "event_ms", delay="5 seconds")
    assert [(r.seq, r.ts) for r in out.collect()] == [(1, dt.datetime(1970, 1, 1, 0, 0, 1))]
    import contextlib
    import io
    import os

    from rillet.session import fresh_subdir
    folder = fresh_subdir(spark, "events").removeprefix("file:")
    os.makedirs(folder)
    stream = spark.readStream.schema("seq long, event_ms long").parquet(folder)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        with_event_time(stream, "event_ms", delay="5 seconds").explain(extended=True)
    assert "EventTimeWatermark" in text.getvalue()
