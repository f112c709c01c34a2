"""Streams equal their batch jobs, across a stop and a restart from the checkpoint."""

import os
import uuid

from pyspark.sql import functions as F

from rillet.plans import access_reports
from rillet.session import shared_dir
from rillet.sinks.keyvalue import folder_client_factory, hash_field, read_folder_hash
from rillet.sources.tables import read_table
from rillet.streaming import jobs


def _landing(spark, sf001):
    """Kafka records landed in two files, the second arriving after the first run stops."""
    records = read_table(spark, sf001, "kafka_records")
    cut = records.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    root = os.path.join(shared_dir(spark), f"landing-{uuid.uuid4().hex[:8]}")
    return records, cut, root


def _run_twice(spark, sf001, runner, name):
    records, cut, root = _landing(spark, sf001)
    landing = os.path.join(root, "in")
    schema = records.schema
    hash_dir = os.path.join(shared_dir(spark), f"{name}-hash-{uuid.uuid4().hex[:8]}")
    checkpoint = os.path.join(shared_dir(spark), f"{name}-ckpt-{uuid.uuid4().hex[:8]}")
    factory = folder_client_factory(hash_dir)
    records.filter(F.col("timestamp") < cut).write.parquet(os.path.join(landing, "batch=1"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    runner(spark, stream, checkpoint, factory)
    records.filter(F.col("timestamp") >= cut).write.parquet(os.path.join(landing, "batch=2"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
    runner(spark, stream, checkpoint, factory)
    runner(spark, stream, checkpoint, factory)  # nothing new: no change
    return read_folder_hash(spark, hash_dir) if os.path.exists(hash_dir.removeprefix("file:")) else None


def test_startup_counts_resume(spark, sf001):
    got = {r.field: r.value for r in _run_twice(spark, sf001, jobs.run_startup_counts, "startups").collect()}
    batch = access_reports.startups_by_os(spark, sf001)
    want = {r.field: r.value for r in batch.select(hash_field("os", "nu").alias("field"),
                                                    F.col("n").cast("string").alias("value")).collect()}
    assert got == want
