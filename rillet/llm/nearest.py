"""Nearest vectors by randomly rotated one-bit codes.

A random rotation spreads each vector evenly over all coordinates; the signs of
the rotated coordinates are its code, beside two correction scalars: its length
and how well the code stands for it.  From these the inner product with a query
is estimated together with an error bound.  Only vectors whose upper bound
reaches the k-th best lower bound are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.llm.vector_groups import usable, vector_lengths
from rillet.session import ship_package


def rotation(length: int, bits: int, seed: int = 11) -> np.ndarray:
    """The first ``length`` columns of a random rotation of ``bits`` dimensions."""
    square = np.random.default_rng(seed).standard_normal((bits, bits))
    return np.linalg.qr(square)[0][:, :length]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the cosine between each rotated vector and its code."""
    size = np.linalg.norm(vectors, axis=1)
    turned = (vectors / size[:, None]) @ turn.T
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[0])
    return np.packbits(turned >= 0, axis=1), size, fit


def estimate(turned: np.ndarray, codes: np.ndarray, size: np.ndarray, fit: np.ndarray,
             certainty: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of rotated queries with coded vectors, and their error bounds."""
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    near = (turned.astype(np.float32) @ signs.T) * (size / (fit * np.sqrt(bits))).astype(np.float32)
    spread = certainty * np.sqrt(np.maximum(0, 1 - fit ** 2)) / (fit * np.sqrt(bits - 1)) * size
    return near, np.linalg.norm(turned, axis=1)[:, None].astype(np.float32) * spread.astype(np.float32)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray,
                 size: np.ndarray, fit: np.ndarray, turn: np.ndarray, k: int, certainty: float) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query, by exact score, ties to the smaller id."""
    out = []
    for low in range(0, len(queries), 256):
        part = queries[low:low + 256]
        near, error = estimate(part @ turn.T, codes, size, fit, certainty)
        own = query_ids[low:low + 256, None] == ids[None, :]
        least = np.where(own, -np.inf, near - error)
        if len(ids) > k:
            bar = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            bar = np.full(len(part), -np.inf, np.float32)
        hopeful = (near + error >= bar[:, None]) & ~own
        for i, query in enumerate(part):
            pick = np.flatnonzero(hopeful[i])
            score = (vectors[pick] * query).sum(axis=1)
            best = np.lexsort((ids[pick], -score))[:k]
            out.append((np.full(len(best), query_ids[low + i]), ids[pick[best]], score[best]))
    if not out:
        return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))


def nearest(rows: DataFrame, is_query: F.Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            bits: int = 256, certainty: float = 3.0, block_rows: int = 8192, block_queries: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` selects.

    Returns ``query_id, rank, <id_col>, score``; the score is the exact inner
    product in double precision.  All rows but the query's own id are searched,
    in blocks: each block of queries meets each block of codes, and only ``k``
    rows per query leave a block.  ``certainty`` is the error bound in standard
    deviations; at 3, about one in 700 vectors that belong to the answer is
    missed by a block's estimate alone.

    Vectors that are null, zero or non-finite, and rows with a null id, take no
    part, neither as queries nor as answers.  Each query is answered by vectors of
    its own length.
    Repeated rows count once.  Ties go to the smaller id.
    """
    ship_package(rows.sparkSession)
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & usable("vector"))
    found = [_search(vectors.filter(F.size("vector") == length), length, k, bits, certainty, block_rows, block_queries)
             for length in vector_lengths(vectors, "vector") or [1]]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search(vectors: DataFrame, length: int, k: int, bits: int, certainty: float, block_rows: int,
            block_queries: int) -> DataFrame:
    """The best rows of every block for the queries among vectors of one length: ``query_id, id, score``."""
    vectors = vectors.dropDuplicates(["id", "vector"])
    width = max(bits, -(-length // 64) * 64)
    turn = rotation(length, width)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                plain = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                plain = plain.reshape(batch.num_rows, -1)
                codes, size, fit = encode(plain, turn)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["asks"], pa.array([v.tobytes() for v in plain], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(size), pa.array(fit)],
                    names=["id", "asks", "plain", "code", "size", "fit"])

    coded = stored(vectors.mapInArrow(
        index, "id long, asks boolean, plain binary, code binary, size double, fit double"), "codes")
    total, asking = coded.agg(F.count("*"), F.count_if("asks")).first()
    data_blocks, query_blocks = max(1, -(-total // block_rows)), max(1, -(-asking // block_queries))
    salt = F.xxhash64("id")
    data = coded.select(F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q_block"),
                        F.pmod(salt, F.lit(data_blocks)).cast("int").alias("d_block"), F.lit(False).alias("asks"),
                        "id", "plain", "code", "size", "fit")
    asked = coded.filter("asks").select(
        F.pmod(salt, F.lit(query_blocks)).cast("int").alias("q_block"),
        F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1))).alias("d_block"), "asks",
        "id", "plain", "code", "size", "fit")

    def search(block: pd.DataFrame) -> pd.DataFrame:
        ask, have = block[block["asks"]], block[~block["asks"]]
        plain = [np.frombuffer(b"".join(x["plain"]), np.float64).reshape(len(x), length) for x in (ask, have)]
        codes = np.frombuffer(b"".join(have["code"]), np.uint8).reshape(len(have), width // 8)
        return search_block(plain[0], ask["id"].to_numpy(), plain[1], have["id"].to_numpy(), codes,
                            have["size"].to_numpy(), have["fit"].to_numpy(), turn, k, certainty)

    return data.unionAll(asked).groupBy("q_block", "d_block").applyInPandas(
        search, "query_id long, id long, score double")
