"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one kept row per group.

Every vector has a home cell, that of its nearest centre, and visits the other
cells that a near vector may live in.  Links of a vector are counted in its home
cell, against all visitors.  If a visitor's own cell isn't visited in return, the
link is counted for the visitor there too, so each counts once.  Crowded cells are
cut into blocks of bounded size, and equal vectors are folded into one weighted
row first, so neither copies nor a hot cell meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from rillet.llm.common import connected_groups, stored
from rillet.session import ship_package


def usable(vector: str) -> F.Column:
    """True for a vector without missing or non-finite components that isn't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_lengths(vectors: DataFrame, vector: str) -> list[int]:
    """All lengths that vectors have, few in any table of embeddings."""
    return sorted(row["n"] for row in vectors.select(F.size(vector).alias("n")).distinct().collect())


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; very large and very small components don't overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their members."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:cells]]
    for _ in range(rounds):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def near_groups(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
                reach: float = 0.501, cell_rows: int = 1024, max_cells: int = 1024, sample_rows: int = 16384,
                block_rows: int = 2048) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and keep one per connected group.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (the id is that smallest one).

    ``sample_rows`` vectors fit the centres; all are assigned and compared.  A
    vector visits a cell when the border to it is nearer than ``reach`` times
    the largest distance of linked vectors.  From 0.5 on, at least one of two
    linked vectors visits the other's cell, so no link is missed; what the default
    has beyond that covers rounding.  A visitor is sent to every block of a cell's
    residents, so ``cell_rows`` is half of ``block_rows``: most cells fit one block.

    Null, zero and non-finite vectors link with nothing, vectors of different
    lengths not with each other.  Rows with a null id link with nothing and are kept.
    Rows that share an id count as one node; equal vectors link with each other.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    good = vectors.filter(F.col("id").isNotNull() & usable("vector"))
    copies = stored(good.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("weight")), "vectors")
    found = [_compare(copies.filter(F.size("vector") == length), min_cosine, reach, cell_rows, max_cells, sample_rows,
                      block_rows) for length in vector_lengths(copies, "vector")]
    if found:
        links = stored(reduce(DataFrame.unionAll, found), "links")
        groups = connected_groups(links.select("id", "other"))
        links = links.groupBy("id").agg(F.sum("links").alias("links"))
        facts = (copies.join(links, copies["first"] == links["id"], "left").drop("id")
                 .join(groups, F.col("first") == groups["node"], "left")
                 .select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                         F.coalesce("component", "first").alias("component_id")))
    else:
        facts = copies.select("vector", F.col("weight").alias("n_links"), F.col("first").alias("component_id"))
    joined = good.join(facts, "vector").select("id", "n_links", "component_id")
    alone = vectors.filter(~(F.col("id").isNotNull() & usable("vector"))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionAll(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _compare(copies: DataFrame, min_cosine: float, reach: float, cell_rows: int, max_cells: int,
             sample_rows: int, block_rows: int) -> DataFrame:
    """Links among different vectors of one length, as ``link_block`` gives them."""
    distinct = copies.count()
    sample = (copies.orderBy(F.xxhash64("first")).limit(sample_rows).select("vector").toPandas()["vector"])
    sample = units(np.stack(sample.to_numpy()))
    kind = np.float32 if copies.schema["vector"].dataType.elementType == FloatType() else np.float64
    centres = fit_centres(sample, int(min(max_cells, len(sample), max(1, distinct // cell_rows))))
    gaps = np.linalg.norm(centres[:, None, :] - centres[None, :, :], axis=2)
    border = reach * np.sqrt(max(0.0, 2 - 2 * min_cosine)) * gaps

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(batch.num_rows, -1)
            unit = units(raw)
            near = unit @ centres.T
            home = np.argmax(near, axis=1)
            visits = near.max(axis=1, keepdims=True) - near <= border[home]
            visits[np.arange(len(home)), home] = True
            yield pa.RecordBatch.from_arrays(
                [batch["first"], batch["weight"], pa.array([v.tobytes() for v in raw], pa.binary()),
                 pa.array(home.astype(np.int32)), pa.array([np.flatnonzero(v).astype(np.int32) for v in visits],
                                                           pa.list_(pa.int32()))],
                names=["id", "weight", "vector", "home", "visits"])

    placed = stored(copies.mapInArrow(assign, "id long, weight long, vector binary, home int, visits array<int>"), "cells")
    homes = placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("n_home"))
    guests = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count("*").alias("n_guest"))
    # One row per cell, max_cells at most.
    blocks = F.broadcast(homes.join(guests, "cell").select(
        "cell", F.ceil(F.col("n_home") / block_rows).cast("int").alias("h"),
        F.ceil(F.col("n_guest") / (2 * block_rows)).cast("int").alias("g")))
    salt = F.xxhash64("id")
    own = placed.withColumn("cell", F.col("home")).join(blocks, "cell").select(
        "cell", F.pmod(salt, F.col("h")).cast("int").alias("h_block"),
        F.explode(F.sequence(F.lit(0), F.col("g") - 1)).alias("g_block"), F.lit(True).alias("own"), "id", "weight", "vector",
        "home", "visits")
    visiting = placed.withColumn("cell", F.explode("visits")).join(blocks, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("h") - 1)).alias("h_block"),
        F.pmod(salt, F.col("g")).cast("int").alias("g_block"), F.lit(False).alias("own"), "id", "weight", "vector",
        "home", F.array().cast("array<int>").alias("visits"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return link_block(block, min_cosine, kind)

    return (own.unionAll(visiting).groupBy("cell", "h_block", "g_block")
            .applyInPandas(link, "id long, links long, other long"))


def link_block(block: pd.DataFrame, min_cosine: float, kind: type = np.float64) -> pd.DataFrame:
    """Links between the residents and the visitors of one block.

    Each resident gets the weight of the visitors it links with, and a visitor that
    of the residents that don't visit its home.  Residents and visitors of a
    connected group all point at its smallest id, which keeps the output as short
    as the input.
    """
    own = block[block["own"]]
    guest = block[~block["own"]]
    if own.empty or guest.empty:
        return pd.DataFrame({"id": [], "links": [], "other": []}).astype("int64")
    a, b = (units(np.frombuffer(b"".join(x["vector"]), kind).reshape(len(x), -1)) for x in (own, guest))
    a_id, b_id = own["id"].to_numpy(), guest["id"].to_numpy()
    linked = a @ b.T >= min_cosine
    linked &= a_id[:, None] != b_id[None, :]
    some_a, some_b = linked.any(axis=1), linked.any(axis=0)
    linked, a_id, b_id = linked[np.ix_(some_a, some_b)], a_id[some_a], b_id[some_b]
    links = linked @ guest["weight"].to_numpy()[some_b]
    visits, guest_home = own["visits"].to_numpy()[some_a], guest["home"].to_numpy()[some_b]
    returned = np.zeros((len(a_id), int(guest["home"].max()) + 1), bool)
    for row, cells in zip(returned, visits):
        row[cells[cells < len(row)]] = True
    guest_links = own["weight"].to_numpy()[some_a] @ (linked & ~returned[:, guest_home])
    low_a, low_b = a_id.copy(), b_id.copy()
    top = np.iinfo(np.int64).max
    while len(a_id):
        new_a = np.minimum(low_a, np.where(linked, low_b[None, :], top).min(axis=1))
        new_b = np.minimum(low_b, np.where(linked, new_a[:, None], top).min(axis=0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    return pd.DataFrame({"id": np.concatenate([a_id, b_id]), "other": np.concatenate([low_a, low_b]),
                         "links": np.concatenate([links, guest_links])})[["id", "links", "other"]]
