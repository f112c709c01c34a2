"""Keyed-state streams equal the batch operators when replayed micro-batch by micro-batch."""

import os
import random
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rillet.operators import aggregates as agg
from rillet.operators import patterns
from rillet.operators.lateness import emitted_totals, tag_lateness
from rillet.session import shared_dir
from rillet.streaming import state


class Replay:
    """Feeds rows to a file stream, one file per micro-batch, and collects the output."""

    def __init__(self, spark, schema):
        self.spark = spark
        self.schema = schema
        base = os.path.join(shared_dir(spark).removeprefix("file:"), f"replay-{uuid.uuid4().hex[:8]}")
        self.inbox, self.out, self.ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
        os.makedirs(self.inbox)
        self.files = 0

    def add(self, rows):
        """Land one micro-batch (a list of tuples in schema order)."""
        df = self.spark.createDataFrame(rows, self.schema)
        table = pa.Table.from_pandas(df.toPandas(), schema=to_arrow_schema(df.schema), preserve_index=False)
        path = os.path.join(self.inbox, f"{self.files:05d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 10_000 + self.files
        os.utime(path, (stamp, stamp))
        self.files += 1

    def run(self, build):
        stream = (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
                  .parquet(self.inbox))
        out = build(stream)
        query = (out.writeStream.outputMode("append").option("checkpointLocation", self.ckpt)
                 .foreachBatch(lambda b, _: b.write.mode("append").parquet(self.out))
                 .trigger(availableNow=True).start())
        query.awaitTermination(300)
        query.stop()

    def result(self):
        if not os.path.exists(self.out):
            return []
        return [tuple(r) for r in self.spark.read.parquet(self.out).collect()]


SPEND = "seq long, name string, event_ms long, money double"


def _spend_rows(n=24, seed=11):
    rnd = random.Random(seed)
    names = ["guest", "guest", "a", None]
    return [(i, rnd.choice(names), 10_000 + rnd.randint(-4000, 9000) + i * 900,
             rnd.choice([1.25, 2.5, None, -0.75, 10.0])) for i in range(n)]


def test_count_window_means(spark):
    rows = _spend_rows(seed=4)
    replay = Replay(spark, SPEND)
    for i in range(0, len(rows), 5):
        replay.add(rows[i:i + 5])
    replay.run(lambda s: state.count_window_means(s, "name", "money", "seq", 3))
    batch = agg.count_window_avg(spark.createDataFrame(rows, SPEND), ["name"], "money", "seq", 3)
    assert sorted(replay.result()) == sorted(tuple(r) for r in batch.collect())


def test_lateness_one_row_per_batch(spark):
    rows = [(1, "w", 1000, 1.0), (2, "w", 8000, 2.0), (3, "w", 2000, 4.0), (4, "v", 15000, 1.0),
            (5, "w", 3000, 8.0), (6, "w", 13000, None), (7, "w", 12500, 3.0)]
    replay = Replay(spark, SPEND)
    for r in rows:
        replay.add([r])

    def build(s):
        timed = s.withColumn("ts", F.timestamp_millis("event_ms")).withWatermark("ts", "2 seconds")
        return state.lateness_tags(timed, "name", "money", "seq", "event_ms", 6000, grace_ms=3000)

    replay.run(build)
    tagged = tag_lateness(spark.createDataFrame(rows, SPEND), "seq", "event_ms", 6000, 2000, 3000)
    batch = emitted_totals(tagged, ["name"], "money", "seq").select(
        "seq", "name", "window_start", "status", "emitted_total")
    assert sorted(replay.result()) == sorted(tuple(r) for r in batch.collect())


def test_adjacent_failures_reordered(spark):
    schema = "seq long, user_id string, state string, epoch_s long"
    rows = [(1, "002", "failure", 1000), (2, "002", "failure", 1002), (3, "002", "failure", 1001),
            (4, "001", "failure", 1003), (5, "002", "success", 1004), (6, "002", "failure", 1005),
            (7, "001", "failure", 1004), (8, "002", "failure", 1007), (9, "002", "failure", 990)]
    flush = [(10, "002", "success", 9999), (11, "001", "success", 9999)]
    replay = Replay(spark, schema)
    for chunk in (rows[:3], rows[3:6], rows[6:], flush):
        replay.add(chunk)

    def build(s):
        timed = s.withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", "3 seconds")
        return state.adjacent_failures(timed, "user_id", "seq", "epoch_s", "state")

    replay.run(build)
    # Row 9 arrives behind the watermark and is dropped, as on a stream.
    kept = [r for r in rows if r[0] != 9] + flush
    batch = patterns.adjacent_pairs(spark.createDataFrame(kept, schema), ["user_id"], "epoch_s", "seq",
                                    "state", "failure", 3)
    assert sorted(replay.result()) == sorted(tuple(r) for r in batch.collect())


def test_v_shapes_stream(spark):
    import datetime as dt
    schema = "symbol string, ts timestamp, tick long, price double"
    series = {"ACME": [12, 17, 19, 21, 25, 18, 15, 14, 24, 25, 19], "TWO": [10, 8, 5, 9, 7, 4, 8],
              "FLAT": [10, 8, 5, 5, 20]}
    rows = [(sym, dt.datetime(2011, 4, 1, 10, 0, i), 100 * i + j, float(p))
            for j, (sym, ps) in enumerate(series.items()) for i, p in enumerate(ps)]
    rows.append(("ACME", dt.datetime(2011, 4, 1, 10, 0, 7), 999, 14.0))  # a repeated quote
    flush = [(sym, dt.datetime(2011, 4, 1, 12, 0, 0), 5000 + j, 1.0) for j, sym in enumerate(series)]
    random.Random(2).shuffle(rows)
    replay = Replay(spark, schema)
    for i in range(0, len(rows), 6):
        replay.add(sorted(rows[i:i + 6], key=lambda r: r[1]))
    replay.add(flush)

    def build(s):
        return state.v_shape_matches(s.withWatermark("ts", "1 hour"), "symbol", "ts", "tick", "price")

    replay.run(build)
    batch = patterns.v_shapes(spark.createDataFrame(rows + flush, schema), ["symbol"], "ts", "tick", "price",
                              fold_repeats=True)
    assert sorted(replay.result()) == sorted(tuple(r) for r in batch.collect())
    assert len(replay.result()) == 3


def test_line_stream_reads_new_files(spark):
    from rillet.sources.files import line_stream
    replay = Replay(spark, "value string")
    folder = replay.inbox.replace("/in", "/lines")
    os.makedirs(folder)
    # Made-up lines for the test, including an empty line and tabs.
    for i, text in enumerate(["a,b\n\nc\td\n", "x , y\n"]):
        path = os.path.join(folder, f"{i}.txt")
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
    query = (line_stream(spark, folder, files_per_trigger=1).writeStream
             .option("checkpointLocation", replay.ckpt)
             .foreachBatch(lambda b, _: b.write.mode("append").parquet(replay.out))
             .trigger(availableNow=True).start())
    query.awaitTermination(300)
    query.stop()
    assert sorted(r[0] for r in replay.result()) == sorted(["a,b", "", "c\td", "x , y"])
