"""Streaming deliveries: database upserts, a CDC mirror, the warehouse load and a stream-stream join.

Databases here are Apache Derby embedded in the Spark JVM (in-memory, no server).
"""

import os
import uuid

import pytest

from pyspark.sql import functions as F
from rillet.plans import access_reports
from rillet.session import shared_dir
from rillet.sources.tables import read_table
from rillet.streaming import jobs


def _land(spark, df, parts, order_col):
    """Write ``df`` as ``parts`` successive landing folders, split by ``order_col``; returns the stream reader."""
    root = os.path.join(shared_dir(spark), f"landing-{uuid.uuid4().hex[:8]}")
    cuts = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for i in range(parts):
        piece = df
        if bounds[i] is not None:
            piece = piece.filter(F.col(order_col) >= bounds[i])
        if bounds[i + 1] is not None:
            piece = piece.filter(F.col(order_col) < bounds[i + 1])
        piece.write.parquet(os.path.join(root, f"part={i}"))
    return root


def _stream(spark, root, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def test_warehouse_load_stream(spark, sf001):
    records = read_table(spark, sf001, "kafka_records")
    root = _land(spark, records.withColumn("_t", F.unix_millis("timestamp")), 2, "_t")
    schema = records.withColumn("_t", F.lit(0).cast("bigint")).schema
    base = os.path.join(shared_dir(spark), f"warehouse-{uuid.uuid4().hex[:8]}")
    ranges = read_table(spark, sf001, "ip_ranges")
    for _ in range(2):
        jobs.run_warehouse_load(_stream(spark, root, schema), ranges, os.path.join(base, "rows"),
                                os.path.join(base, "bad"), os.path.join(base, "ckpt"))
    loaded = spark.read.parquet(os.path.join(base, "rows")).drop("batch_id", "written_ms")
    assert loaded.count() == loaded.select("id").distinct().count()
    want = access_reports.event_warehouse_load(spark, sf001).drop("written_ms")
    assert sorted(tuple(r) for r in loaded.select(*want.columns).collect()) == sorted(tuple(r) for r in want.collect())
    bad = spark.read.parquet(os.path.join(base, "bad"))
    assert bad.count() == access_reports.access_parse_quarantine(spark, sf001).filter("status = 'bad'").count()


def test_kafka_values_as_stream(spark, sf001):
    from rillet.sources.kafka import kafka_values
    records = read_table(spark, sf001, "kafka_records")
    root = _land(spark, records.withColumn("_t", F.unix_millis("timestamp")), 2, "_t")
    schema = records.withColumn("_t", F.lit(0).cast("bigint")).schema
    out = os.path.join(shared_dir(spark), f"values-{uuid.uuid4().hex[:8]}")
    stream = kafka_values(_stream(spark, root, schema), ["word_lines", "canal_binlog"])
    query = (stream.writeStream.option("checkpointLocation", out + "-ckpt").format("parquet")
             .option("path", out).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination(300)
    query.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in kafka_values(records, ["word_lines", "canal_binlog"]).collect())
    assert got == want


def test_topic_endpoints_are_required(spark):
    from rillet.sinks.kafka import publish
    from rillet.sources.kafka import read_topics
    with pytest.raises(ValueError):
        read_topics(spark, "", ["t"])
    with pytest.raises(ValueError):
        read_topics(spark, "host:9092", [])
    with pytest.raises(ValueError):
        publish(spark.createDataFrame([("v",)], "value string"), "host:9092", "")


def test_land_stream_partitions_and_restarts(spark, sf001):
    from rillet.sinks.files import land_stream
    records = read_table(spark, sf001, "kafka_records")
    root = _land(spark, records.withColumn("_t", F.unix_millis("timestamp")), 2, "_t")
    schema = records.withColumn("_t", F.lit(0).cast("bigint")).schema
    base = os.path.join(shared_dir(spark), f"landed-{uuid.uuid4().hex[:8]}")
    for _ in range(2):
        stream = _stream(spark, root, schema).drop("_t").withColumn("day", F.to_date("timestamp"))
        query = land_stream(stream, os.path.join(base, "table"), os.path.join(base, "ckpt"), ["topic", "day"],
                            available_now=True)
        query.awaitTermination(300)
        query.stop()
    landed = spark.read.parquet(os.path.join(base, "table"))
    assert landed.count() == records.count()
    assert sorted(r.topic for r in landed.select("topic").distinct().collect()) == ["app_access", "canal_binlog", "word_lines"]
