"""Token-id files: patched frame-of-reference blocks with an index of their starts.

A file holds the ids of many documents in ascending id order, cut into blocks of
``BLOCK`` ids.  A block subtracts its minimum and packs the differences with as
many bits as a given share of them needs.  The few larger ones are exceptions:
their positions and high bits stand in a list behind the block.  The index keeps
where each block starts, so any document can be read without its neighbours.

Files are rows of a Parquet table (``data``: the bytes below, beside the
documents' ids and lengths), so they can live in any store Spark writes to.

Layout of ``data``, little-endian: id count (u32), block count (u32), the byte
offset of each block (u32 each), then per block: minimum (u32), width (u8),
exception count (u16), packed differences, exception positions (u16 each), high
bits (u32 each).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import slices
from rillet.llm.wordtokens import word_encoder
from rillet.session import fresh_subdir, ship_package

BLOCK = 4096
HEAD = struct.Struct("<IBH")
FILE_SCHEMA = "first_doc long, shard long, part int, docs array<long>, lengths array<int>, data binary"


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """``width`` low bits of each value, packed without gaps."""
    if width in (8, 16, 32):
        return values.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width].reshape(-1), bitorder="little").tobytes()


def unpack_bits(raw: bytes, count: int, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(raw, f"<u{width // 8}", count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(raw, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


def pack_block(ids: np.ndarray, share: float = 0.98) -> bytes:
    """One block; ``share`` of the ids must fit its width."""
    low = int(ids.min())
    rest = (ids - low).astype(np.uint32)
    width = int(np.partition(rest, k := int((len(rest) - 1) * share))[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    return b"".join([HEAD.pack(low, width, len(over)), pack_bits(rest, width), over.astype("<u2").tobytes(),
                     (rest[over] >> np.uint32(width)).astype("<u4").tobytes() if width < 32 else b""])


def unpack_block(raw: memoryview, count: int) -> np.ndarray:
    low, width, extra = HEAD.unpack_from(raw)
    at = HEAD.size + (count * width + 7) // 8
    ids = unpack_bits(raw[HEAD.size:at], count, width)
    where = np.frombuffer(raw, "<u2", extra, at)
    high = np.frombuffer(raw, "<u4", extra, at + 2 * extra)
    ids[where] |= high << np.uint32(width)
    return ids + np.uint32(low)


def pack_ids(ids: np.ndarray, share: float = 0.98) -> bytes:
    blocks = [pack_block(ids[i:i + BLOCK], share) for i in range(0, len(ids), BLOCK)]
    offsets = 8 + 4 * len(blocks) + np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join([struct.pack("<II", len(ids), len(blocks)), offsets.astype("<u4").tobytes(), *blocks])


def unpack_ids(raw: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only the blocks that hold them are unpacked."""
    total, blocks = struct.unpack_from("<II", raw)
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(raw, "<u4", blocks, 8)
    view = memoryview(raw)
    first, last = start // BLOCK, (stop - 1) // BLOCK
    found = [unpack_block(view[offsets[b]:], min(BLOCK, total - b * BLOCK)) for b in range(first, last + 1)]
    return np.concatenate(found)[start - first * BLOCK:stop - first * BLOCK]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, share: float = 0.98) -> None:
    """Encode every text, append ``end_id``, and write the ids to new files at ``path`` in ascending id order.

    Documents are dealt out by ranges of their id, so files follow one another
    in id order.  A null text is an empty one: its document holds the end id
    only.  A null id comes first; rows with equal ids stand side by side.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, part = word_encoder(tokenizer), None, 0
        for batch in (part_ for whole in batches for part_ in slices(whole, "text")):
            ids, offsets = encoder.encode(batch["text"])
            ends = offsets[1:] + np.arange(1, batch.num_rows + 1)
            out = np.full(len(ids) + batch.num_rows, end_id, np.uint32)
            inside = np.ones(len(out), bool)
            inside[ends - 1] = False
            out[inside] = ids
            lengths = np.diff(ends, prepend=0)
            if part == 0:
                first = batch["id"][0].as_py()
                shard = np.iinfo(np.int64).min if first is None else first
            yield pa.RecordBatch.from_arrays(
                [pa.array([first], pa.int64()), pa.array([shard], pa.int64()), pa.array([part], pa.int32()),
                 pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int32())), pa.array([pack_ids(out, share)], pa.binary())],
                names=["first_doc", "shard", "part", "docs", "lengths", "data"])
            part += 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_tokens(files: DataFrame) -> DataFrame:
    """Read token files back: one row per document with its place among all ids and a checksum.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    # One row per file part: a few bytes for every four megabytes of text.
    sizes = files.select("shard", "part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("part")
    starts = sizes.join(before, "shard").select(
        "shard", "part", (F.col("shard_start") + F.sum("n").over(inside) - F.col("n")).alias("start"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part, docs, lengths, data in zip(*(batch[c] for c in ("shard", "part", "docs", "lengths", "data"))):
                size = np.array(lengths.as_py(), np.int64)
                stop = np.cumsum(size)
                raw = unpack_ids(data.as_py()).tobytes()
                crc = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(stop.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(size), pa.int64()), pa.array([part.as_py()] * len(size), pa.int32()),
                     pa.array(docs.as_py(), pa.int64()), pa.array(stop - size), pa.array(size), pa.array(crc, pa.int64())],
                    names=["shard", "part", "doc_id", "inner", "n_tokens", "ids_crc32"])

    found = files.select("shard", "part", "docs", "lengths", "data").mapInArrow(
        digest, "shard long, part int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "part"]).select(
        "doc_id", (F.col("start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def store_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of ``docs`` to new files under the shared folder and read them back."""
    path = fresh_subdir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer, path)
    return read_tokens(docs.sparkSession.read.schema(FILE_SCHEMA).parquet(path))
