"""Kafka records: live topics and landed record dumps share one shape.

A landed dump (parquet written by a Kafka connector or a streaming sink) and a
live ``readStream.format("kafka")`` source both carry
``topic, partition, offset, timestamp, key, value``, so every job below runs on
either.  ``(topic, partition, offset)`` names a record; a dump may hold the same
record twice, so jobs de-duplicate on that key after they have filtered and
pruned columns, which keeps the shuffle narrow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def read_topics(spark: SparkSession, servers: str, topics: Iterable[str],
                starting_offsets: str = "earliest", stream: bool = True,
                options: dict | None = None) -> DataFrame:
    """Subscribe to live topics.  Servers and topics are required; nothing is hard-coded.

    Needs the ``spark-sql-kafka`` package on the cluster's classpath.
    """
    topics = list(topics)
    if not servers or not topics:
        raise ValueError("servers and topics are required")
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def utf8_text(binary: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(binary).cast("string") if isinstance(binary, str) else binary.cast("string"))


def strict_utf8(binary: Column | str) -> Column:
    """Bytes as UTF-8 text, or null when they are not valid UTF-8."""
    text = (F.col(binary) if isinstance(binary, str) else binary).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def record_id(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """Replay-stable record id ``<topic>_<partition>_<offset>``."""
    return F.concat_ws("_", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one row per record key.

    Landed copies of a record are whole duplicates, so any deterministic per-row
    transform may run before this step, and a plain ``distinct`` over the
    projected columns (which must include the record key) drops the copies while
    staying a hash aggregate.  Call it after filtering and projecting so the
    shuffle is narrow.  With an explicit ``key`` that is not the whole row,
    ``dropDuplicates`` keeps one row per key instead.
    """
    if key is None:
        missing = [c for c in RECORD_KEY if c not in df.columns]
        if missing:
            raise ValueError(f"record key columns missing: {missing}")
        return df.distinct()
    return df.dropDuplicates(key)


def topic_records(records: DataFrame, topics: Iterable[str] | str,
                  start_ts: str | int | None = None) -> DataFrame:
    """Records of the given topics, optionally only those stamped at or after ``start_ts``.

    ``start_ts`` is epoch milliseconds, or timestamp text (give it a zone
    offset, e.g. ``2026-03-04T00:00:00Z``, or it is read in the session zone).
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    out = records.filter(F.col("topic").isin(topics))
    if start_ts is not None and start_ts != "earliest":
        bound = (F.timestamp_millis(F.lit(int(start_ts))) if isinstance(start_ts, (int, float))
                 else F.to_timestamp(F.lit(start_ts)))
        out = out.filter(F.col("timestamp") >= bound)
    return out


def kafka_values(records: DataFrame, topics: Iterable[str] | str,
                 start: str | int = "earliest") -> DataFrame:
    """One row per distinct record of the chosen topics: ``topic, partition, offset, value``.

    ``start`` is ``earliest`` or a timestamp (epoch ms or text with offset);
    with a timestamp only records stamped at or after it are read.
    """
    picked = topic_records(records, topics, None if start == "earliest" else start)
    return distinct_records(
        picked.select("topic", "partition", "offset", utf8_text("value").alias("value")))


def kafka_record_ids(records: DataFrame, topics: Iterable[str] | str | None = None) -> DataFrame:
    """``id, value`` per distinct record; the id survives any replay of the same records."""
    picked = records if topics is None else topic_records(records, topics)
    deduped = distinct_records(picked.select(*RECORD_KEY, "value"))
    return deduped.select(record_id().alias("id"), utf8_text("value").alias("value"))


def topic_lines(records: DataFrame, topic: str) -> DataFrame:
    """Distinct records of a text topic as ``id, timestamp, line`` (UTF-8, invalid bytes replaced)."""
    picked = topic_records(records, topic).select(*RECORD_KEY, "timestamp", "value")
    return distinct_records(picked).select(
        record_id().alias("id"), "timestamp", utf8_text("value").alias("line"))
