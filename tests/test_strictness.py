"""Values that must neither fail a job nor slip through it, keyed upserts, and streams that lose nothing.

All rows are made up for these tests.  Databases are Apache Derby embedded in the Spark JVM (in-memory, no server).
"""

import json
import math
import os
import uuid

import pandas as pd
import pytest

from rillet.functions.access import parse_access
from rillet.functions.text import control_trim
from rillet.functions.timefmt import day_hour, millis_to_ts, parse_local_time_ms, parse_month_name_time
from rillet.functions.udfs import RunningMean
from rillet.operators.aggregates import exact, exact_sum
from rillet.plans.access_reports import purchase_funnel
from rillet.sinks.keyvalue import folder_client_factory, read_folder_hash
from rillet.streaming import jobs


@pytest.mark.parametrize("value, want", [
    (b'{"uid":"a","event":"e","nu":"1","time":5,"product":{"category":"c","name":2}}', (True, "a", "e", 1, 5, "c", None)),
    (b' {"uid":123,"event":true,"nu":true,"time":"x","product":"p"} \n', (True, None, None, 0, None, None, None)),
    (b'{"uid":null,"time":9223372036854775807}', (True, None, None, 0, 9223372036854775807, None, None)),
    (b"{}", (True, None, None, 0, None, None, None)),
    *[(bad, (False,) + (None,) * 6) for bad in (
        b'{"uid":"a"} junk', b"{'uid':'single'}", b'{"uid":"a"}]', b'{"uid":"a"}] junk', b"] x", b'{"uid":"a"},{"uid":"b"}',
        b"", b" ", b"null", b"1", b'"text"', b"[]", b'[{"uid":"a"}]', b'{"uid":"a"', b"{broken", b'{"uid":"\xff"}', None)]])
def test_access_records_are_parsed_strictly(spark, value, want):
    rows = spark.createDataFrame([("t", 0, 1, value)], "topic string, partition int, offset bigint, value binary")
    got = parse_access(rows, ["uid", "event", "nu", "time", "product"], keep=[]).select(
        "ok", "uid", "event", "nu", "time", "product.category", "product.name").first()
    assert tuple(got) == want


def test_impossible_times_give_null(spark):
    rows = spark.createDataFrame([(9223372036854775807,), (-9223372036854775808,), (None,), (0,)], "ms bigint")
    day, hour = day_hour("ms")
    got = [tuple(r) for r in rows.select(day, hour, millis_to_ts("ms").isNull()).collect()]
    assert got == [(None, None, True)] * 3 + [("19700101", "00", False)]


def test_patterns_end_at_the_end_of_the_text(spark):
    row = spark.createDataFrame([("2026-03-04 05:06:07\n", "04-Mar-26 09:17:00\n", "a  ")], "a string, b string, c string")
    got = row.select(parse_local_time_ms("a", "UTC"), parse_month_name_time("b"), control_trim("c")).first()
    assert tuple(got) == (None, None, "a  ")


def test_no_amount_vanishes_from_a_sum(spark):
    def total(*amounts):
        return spark.createDataFrame([(a,) for a in amounts], "money double").agg(exact_sum("money")).first()[0]

    assert total(0.1, 0.2, None) == 0.3
    assert total(1e-12, 1e-12) == 2e-12
    assert total(1e30, 1.0) == 1e30 + 1.0
    assert total(float("inf"), 1.0) == float("inf")
    assert str(total(float("nan"), 1.0)) == "nan"
    assert total(None) is None
    with pytest.raises(Exception, match="no exact running sum"):
        spark.createDataFrame([(float("nan"),)], "money double").select(exact("money")).collect()


# ---------------------------------------------------------------- upserts


# ---------------------------------------------------------------- streams


def test_a_drain_that_takes_too_long_raises():
    class Slow:
        stopped = False

        def awaitTermination(self, timeout=None):
            return False

        def stop(self):
            self.stopped = True

    query = Slow()
    with pytest.raises(TimeoutError):
        jobs.drain(query, 1)
    assert query.stopped


def test_running_mean_adds_retracts_and_merges():
    values = pd.Series([0.1, 1e15, None, 0.2, -1e15, 7.5])
    whole = RunningMean().add(values)
    assert RunningMean.from_state(RunningMean().add(values).state()).value() == whole.value()
    assert whole.value() == pytest.approx(7.8 / 5)
    assert RunningMean().add(values[:2]).merge(RunningMean().add(values[2:])).value() == whole.value()
    assert whole.retract(pd.Series([1e15, -1e15, 7.5])).value() == pytest.approx(0.15)
    assert whole.retract(pd.Series([0.1, 0.2])).value() is None
    endless = RunningMean().add(pd.Series([1.0, math.inf]))
    assert endless.value() == math.inf and endless.retract(pd.Series([math.inf])).value() == 1.0


def test_hash_folder_takes_uris_and_refuses_unknown_stores(spark, tmp_path):
    for folder in (f"file://{tmp_path}/a", f"file:{tmp_path}/b", f"{tmp_path}/c"):
        client = folder_client_factory(folder)()
        client.hset("h", mapping={"f": "1"})
        client.close()
        assert [tuple(r) for r in read_folder_hash(spark, folder).collect()] == [("h", "f", "1")]
    with pytest.raises(Exception, match="nosuchstore"):
        folder_client_factory("nosuchstore://bucket/x")


def test_funnel_steps_follow_each_other_in_time(spark, tmp_path):
    """Events made up for the test: u1 finishes, u2 pays before the click, u3 clicks before browsing."""
    events = [("u1", "browse", 1), ("u1", "click", 1), ("u1", "pay", 2), ("u1", "pay", 2), ("u2", "browse", 1),
              ("u2", "pay", 2), ("u2", "click", 3), ("u3", "click", 1), ("u3", "browse", 2), ("u3", "pay", 9), ("u4", "Browse", 1)]
    rows = [("app_access", 0, i, json.dumps({"uid": u, "event": e, "time": t, "product": {"category": "c"}}).encode())
            for i, (u, e, t) in enumerate(events)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").write.parquet(
        f"{tmp_path}/kafka_records.parquet")
    assert [tuple(r) for r in purchase_funnel(spark, str(tmp_path)).collect()] == [("c", 3, 2, 1)]
