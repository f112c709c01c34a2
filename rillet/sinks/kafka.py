"""Publishing text messages to a topic (needs the Kafka connector on the cluster's classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish(messages: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Write ``key`` (may be null) and ``value`` columns of a batch DataFrame to ``topic``."""
    if not servers or not topic:
        raise ValueError("servers and topic are required")
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                   output_mode: str = "update") -> StreamingQuery:
    """Continuously publish a streaming DataFrame's ``key``/``value`` rows to ``topic``."""
    if not servers or not topic:
        raise ValueError("servers and topic are required")
    return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).outputMode(output_mode).start())
