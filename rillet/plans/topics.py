"""Jobs reading topics as text: values from a start position and replay-stable record ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.sources import kafka
from rillet.sources.tables import read_table

# Topics the ``kafka_values`` job subscribes to.
VALUE_TOPICS = ["word_lines", "canal_binlog"]


def kafka_values(spark: SparkSession, tables_dir: str, topics=None, start: str = "earliest") -> DataFrame:
    """``topic, partition, offset, value`` per distinct record of the subscribed topics."""
    return kafka.kafka_values(read_table(spark, tables_dir, "kafka_records"), topics or VALUE_TOPICS, start)


def kafka_record_ids(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    """``id, value`` per distinct record of all topics (or the given ones)."""
    return kafka.kafka_record_ids(read_table(spark, tables_dir, "kafka_records"), topics)
