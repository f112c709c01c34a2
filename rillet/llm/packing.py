"""Pack documents into as few training sequences as possible: bulk-synchronous best fit.

Documents and the gaps of open sequences are kept sorted by size, as runs of
equal size.  A sweep takes the longest documents first and finds the successor
of their size among the gaps, the smallest gap that holds them.  All documents
of a run are matched at once: the n-th document of the run goes to the n-th
sequence of the gap's run, so no two claim the same place.  The gaps shrink,
join the run of their new size, and the next sweep follows.

A run is a size and a count.  There are never more runs than token places in a
sequence, whatever the number of documents, so the sweeps need only a small
table.  Counting, ranking and placing the documents are Spark jobs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import slices, stored
from rillet.llm.wordtokens import word_encoder
from rillet.session import ship_package

#: Plan rows up to this many are sent to every task; each takes 40 bytes.
BROADCAST_PLAN_ROWS = 500_000


def plan_sweeps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[size]`` pieces of each size into sequences of ``capacity``.

    Returns runs ``(size, first_rank, count, first_sequence, offset)``: the
    pieces of that size with ranks from ``first_rank`` go to consecutive
    sequences, at the same offset.
    """
    gaps: dict[int, deque[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, opened = [], 0

    def add(gap: int, first: int, count: int) -> None:
        if gap:
            if gap not in gaps:
                gaps[gap] = deque()
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(sizes, size)
            if at == len(sizes):
                new = -(-left // (capacity // size))
                add(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, count = gaps[gap].popleft()
            used = min(count, left)
            if used < count:
                gaps[gap].appendleft((first + used, count - used))
            elif not gaps[gap]:
                del gaps[gap]
                sizes.pop(at)
            plan.append((size, rank, used, first, capacity - gap))
            add(gap - size, first, used)
            rank, left = rank + used, left - used
    return plan


def pack(pieces: DataFrame, capacity: int, order: list[str], length: str = "length",
         bucket_rows: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row; ``length`` is between 1 and ``capacity``.

    Offsets of a sequence leave no gap from 0.  ``order`` names the columns that
    rank rows of equal length; rows that are equal in all of them may swap places.
    Columns named ``sequence_id`` and ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in rows.groupBy(length).count().collect()}  # capacity rows at most
    # Equal lengths are ranked in salted buckets, so a very common length is no task's burden.
    buckets = max(1, -(-max(counts.values(), default=0) // bucket_rows))
    salted = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = salted.groupBy(F.col(length).alias("_length"), F.col("_bucket").alias("_b")).count()
    before = sizes.select("_length", "_b", (F.sum("count").over(Window.partitionBy("_length").orderBy("_b"))
                                            - F.col("count")).alias("_before"))
    inner = Window.partitionBy(length, "_bucket").orderBy(*order)
    ranked = (salted.withColumn("_rank", F.row_number().over(inner) - 1)
              .join(before, (F.col(length) == F.col("_length")) & (F.col("_bucket") == F.col("_b")))
              .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_length", "_b", "_before", "_bucket"))
    plan = plan_sweeps(counts, capacity)
    table = pa.table({name: pa.array(column, pa.int64()) for name, column in
                      zip(("_size", "_from", "_count", "_sequence", "_at"), zip(*plan) if plan else [[]] * 5)})
    runs = spark.createDataFrame(table)
    if len(plan) <= BROADCAST_PLAN_ROWS:
        runs = F.broadcast(runs)
    here = (F.col(length) == F.col("_size")) & (F.col("_rank") >= F.col("_from")) & (
        F.col("_rank") < F.col("_from") + F.col("_count"))
    return (ranked.join(runs, here)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .withColumn("offset", F.col("_at")).drop("_size", "_from", "_count", "_sequence", "_at", "_rank"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``capacity`` into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32``.  A null text is an
    empty one, so every row has at least one piece, which holds the end id.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4")
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, offsets = encoder.encode(batch["text"])
            ids = ids.astype("<u4")
            rows = []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                total = b - a + 1
                for piece, start in enumerate(range(0, total, capacity)):
                    stop = min(total, start + capacity)
                    crc = zlib.crc32(ids[a + start:min(b, a + stop)])
                    if stop == total:
                        crc = zlib.crc32(end, crc)
                    rows.append((row, piece, start, stop - start, crc))
            row, piece, start, length, crc = map(np.array, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc.astype(np.int64))], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, **columns: str) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` ids; only longer ones are cut.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``.
    An empty table gives an empty result; repeated rows are packed each.
    """
    cut = stored(token_pieces(docs, tokenizer, capacity, **columns), "pieces")
    return pack(cut, capacity, ["doc_id", "piece", "ids_crc32"])
