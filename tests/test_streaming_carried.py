"""Streams that carry sums over equal the batch jobs, however the input is cut, across restarts and replays."""

import os
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rillet.operators import aggregates as agg
from rillet.plans import access_reports, shop
from rillet.session import fresh_subdir
from rillet.sources.kafka import RECORD_KEY
from rillet.sources.tables import read_table
from rillet.streaming import jobs

SPEND = "seq long, name string, event_ms long, money double"


def feed(spark, parts, run, per_start=2):
    """Land the parts as one micro-batch each; the stream stops and starts again after every few of them."""
    inbox = fresh_subdir(spark, "inbox")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{inbox}/part-{i:03d}")
        if i % per_start == per_start - 1 or i == len(parts) - 1:
            run(spark.readStream.schema(part.schema).option("recursiveFileLookup", "true")
                .option("maxFilesPerTrigger", 1).parquet(inbox))


def spend_rows(n=60, seed=11):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["guest", "guest", "a", None]), rnd.choice([None, *[10_000 + rnd.randint(-9000, 9000) + i * 900] * 9]),
             rnd.choice([1.25, 2.5, None, -0.75, 10.0, 0.1])) for i in range(n)]


def cut(spark, rows, schema, size):
    return [spark.createDataFrame(rows[i:i + size], schema) for i in range(0, len(rows), size)]


def result(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).drop("batch_id").collect()), key=repr)


def test_top_products_of_closed_windows(spark, sf001):
    records = read_table(spark, sf001, "kafka_records")
    path, checkpoint = fresh_subdir(spark, "top"), fresh_subdir(spark, "checkpoint")
    edges = [None, *(r[0] for r in [records.agg(F.percentile_approx("timestamp", 0.5)).first()]), None]
    halves = [records.filter(F.col("timestamp") < edges[1]), records.filter(F.col("timestamp") >= edges[1])]
    feed(spark, halves, lambda s: jobs.run_top_products(s, path, checkpoint, delay="1 day"), per_start=1)
    got = [tuple(r) for r in spark.read.parquet(path).drop("batch_id").collect()]
    last = max(r[1] for r in got)
    want = access_reports.window_top_n(spark, sf001).filter(F.col("window_end") <= last)
    order = ["window_start", "window_end", "event", "category", "product_name", "n", "rank"]
    assert got and sorted(got, key=repr) == sorted((tuple(r) for r in want.select(order).collect()), key=repr)


def test_folds_that_depend_on_the_order(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice(["a", "a", None, "b"]), rnd.choice([None, chr(97 + i % 26)])) for i in range(300)]
    table = spark.createDataFrame(rows + [(999, "empty", None)], "seq long, k string, v string").repartition(7)
    want = {}
    for _, k, v in rows:
        if v is not None:
            want[k] = want.get(k, "") + v
    for width in (9, 10_000):
        got = agg.ordered_fold(table, ["k"], "v", "seq", lambda a, b: a + b, "text", width)
        assert {r.k: r.text for r in got.collect()} == want
