"""Blocked scans agree with plain per-key windows, including across many tiny blocks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators.ordered import Scan, blocked_prefix, global_prefix_max, keyed_lags, keyed_prefix


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None]
    return [(i * 3 + rnd.randint(0, 2), rnd.choice(keys), rnd.choice([None, 1.5, -2.0, 4.25, 10.0]))
            for i in range(n)]


def test_keyed_prefix_matches_window(spark):
    df = spark.createDataFrame(_rows(), "seq long, k string, v double")
    got = keyed_prefix(df, ["k"], "seq", [Scan("s", "sum", F.col("v")), Scan("c", "count", F.lit(1)),
                                          Scan("m", "max", F.col("v"))], width=16)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("c"),
                     F.max("v").over(w).alias("m"))
    assert sorted(got.select("seq", "s", "c", "m").collect()) == sorted(want.collect())


def test_exclusive_prefix_matches_window(spark):
    df = spark.createDataFrame(_rows(seed=3), "seq long, k string, v double")
    got = keyed_prefix(df, ["k"], "seq", [Scan("m", "max", F.col("v"))], inclusive=False, width=8)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("v").over(w).alias("m"))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.collect())


def test_global_prefix_max_small_blocks(spark):
    df = spark.createDataFrame([(s, k, None if v is None else int(v * 4)) for s, k, v in _rows(seed=5)],
                               "seq long, k string, v long")
    got = global_prefix_max(df, "seq", "v", "seen", max_blocks=7)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.max("v").over(w).alias("seen"))
    assert sorted(got.select("seq", "seen").collect()) == sorted(want.collect())


def test_keyed_lags_across_blocks(spark):
    rows = [(i, "hot" if i % 3 else "cold", i // 2) for i in range(120)]
    df = spark.createDataFrame(rows, "t long, k string, v long")
    block = F.floor(F.col("t") / 5)
    got = keyed_lags(df, ["k"], [F.col("t")], block, F.struct("t", "v"), 3)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("t", *[F.lag(F.struct("t", "v"), j).over(w).alias(f"_lag{j}") for j in (1, 2, 3)])
    assert sorted(got.select("t", "_lag1", "_lag2", "_lag3").collect()) == sorted(want.collect())


def test_blocked_prefix_with_time_blocks(spark):
    rows = [(i, "x" if i % 4 else None, float(i % 7)) for i in range(90)]
    df = spark.createDataFrame(rows, "t long, k string, v double")
    got = blocked_prefix(df, ["k"], [F.col("t")], F.floor(F.col("t") / 4), [Scan("s", "sum", F.col("v"))])
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("t", F.sum("v").over(w).alias("s"))
    assert sorted(got.select("t", "s").collect()) == sorted(want.collect())


def test_small_blocks_on_real_rows(spark, sf001):
    from rillet.operators.ordered import keyed_prefix as prefix
    from rillet.sources.tables import read_table
    rows = read_table(spark, sf001, "spend_events").select("seq", "name", "money").filter("money is not null")
    scans = [Scan("total", "sum", F.col("money").cast("decimal(38,10)")), Scan("n", "count", F.lit(1)),
             Scan("top", "max", F.col("money"))]
    small = prefix(rows, ["name"], "seq", scans, width=997).select("seq", "total", "n", "top")
    large = prefix(rows, ["name"], "seq", scans).select("seq", "total", "n", "top")
    assert sorted(small.collect()) == sorted(large.collect())
