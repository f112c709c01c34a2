"""Helpers shared by the operators: stored intermediate tables, batch slicing, connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.wordhash import text_buffer
from rillet.session import fresh_subdir

#: Text bytes that one step of array arithmetic looks at; it needs up to 100 times as much memory.
SLICE_BYTES = 1 << 20
#: Rows to look up are marked in a bitmap of this many hash slots, 4 MB that every task gets.
SLOTS = 1 << 25


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing ``df`` again.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def possible_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose hash in column ``key`` is among those of ``wanted``, and a few others.

    Every task gets a bitmap of ``SLOTS`` bits, so wide rows needn't be shuffled to be sorted out.
    """
    slot = F.pmod(F.col(key), F.lit(SLOTS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmap = F.broadcast(wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright("_bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", bucket).withColumn("_bit", bit).join(bitmap, "_bucket")
            .filter(F.bit_get(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, or a single longer text."""
    if batch.num_rows == 0:
        return
    _, offsets = text_buffer(batch[text])
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def connected_groups(links: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Name every node of an undirected graph by the smallest node it reaches.

    ``links`` has two long columns, whatever their names.  Returns ``node,
    component`` for each node with a link to another one.  Every round hangs the
    neighbours of each node under the smallest one, first all larger neighbours,
    then all smaller ones, so the graph becomes a set of stars in about as many
    rounds as the logarithm of its longest path.  Rounds are checkpointed.
    """
    a, b = links.columns
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct().checkpoint())
    state = _state(edges)
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select("component", "node"))
        low = both.groupBy("node").agg(F.min("component").alias("_low"))
        low = low.select("node", F.least("node", "_low").alias("_low"))
        hung = (both.filter(F.col("component") > F.col("node")).join(low, "node")
                .select(F.col("component").alias("node"), F.col("_low").alias("component"))
                .distinct())
        low = hung.groupBy("node").agg(F.min("component").alias("_low"))
        rest = (hung.join(low, "node").filter(F.col("component") != F.col("_low"))
                .select(F.col("component").alias("node"), F.col("_low").alias("component")))
        edges = rest.unionAll(low.select("node", F.col("_low").alias("component"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges
    raise RuntimeError(f"the groups did not settle in {max_rounds} rounds")


def _state(edges: DataFrame) -> tuple:
    """Row count and two order-free checksums: equal for equal sets of edges."""
    mixed = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))"),
                           F.sum(F.pmod(mixed, F.lit(1 << 31)))).first())
