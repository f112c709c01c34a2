"""Quality classifier: learned embeddings of hashed words and character n-grams.

A document is the mean of the vectors of its words and of the character n-grams
inside them; a softmax layer turns it into class probabilities.  Vectors and
layer are trained together by stochastic gradient descent.  Since both steps
before the softmax are linear, a trained model scores a text with one number
per bucket, however long its vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rillet.llm.common import slices
from rillet.llm.wordhash import MULTIPLIER, _byte_values, mix, span_hashes, text_buffer
from rillet.session import ship_package


@dataclass(frozen=True)
class Shape:
    """Size of the model: hash buckets, vector length, and the character n-grams of a word."""

    bucket_bits: int = 18
    length: int = 16
    grams: tuple[int, ...] = (2, 4)


SHAPE = Shape()
#: Text bytes whose features are looked for at once on the driver.
TRAIN_SLICE_BYTES = 1 << 19


def features(column: pa.Array, shape: Shape = SHAPE) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and character n-grams of each text, and each text's offset in them."""
    data, offsets = text_buffer(column)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = gap[1:] != gap[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    solid = ~gap[start] if len(start) else np.zeros(0, bool)
    start, end = start[solid], end[solid]
    shift = np.uint64(64 - shape.bucket_bits)
    word = span_hashes(data, start, end)
    # A word that repeats the one before it also counts as the feature "repeated", whatever the word.
    again = np.flatnonzero(word[1:] == word[:-1]) + 1 if len(word) else np.zeros(0, np.int64)
    places, buckets = [start, start[again]], [(word >> shift).astype(np.int32), np.zeros(len(again), np.int32)]
    left = np.zeros(len(data), np.int32)  # bytes from here to the end of the word
    if len(start):
        size = end - start
        where = np.repeat(end, size) - (inside := np.flatnonzero(~gap))
        left[inside] = where
    value = _byte_values()[data]
    for n in shape.grams:
        at = np.flatnonzero(left >= n)
        total = np.full(len(at), n, np.uint64)
        for i in range(n):
            total = (total + value[at + i]) * MULTIPLIER
        places.append(at)
        buckets.append((mix(total) >> shift).astype(np.int32))
    text = [np.searchsorted(p, offsets) for p in places]
    count = sum(np.diff(t) for t in text)
    stop = np.cumsum(count)
    out = np.empty(int(stop[-1]) if len(stop) else 0, np.int32)
    free = stop - count
    for t, found in zip(text, buckets):
        length = np.diff(t)
        out[np.repeat(free - t[:-1], length) + np.arange(len(found))] = found
        free = free + length
    return out, np.concatenate([[0], stop])


@dataclass
class Model:
    """Difference of the two classes' logits per bucket, averaged over a text, plus ``bias``."""

    weight: np.ndarray
    bias: float
    shape: Shape

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for every text; an empty text gets the bias alone."""
        buckets, offsets = features(column, self.shape)
        count = np.diff(offsets)
        total = np.zeros(len(count))
        some = np.flatnonzero(count)
        if len(some):
            total[some] = np.add.reduceat(self.weight[buckets], offsets[some])
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, shape: Shape = SHAPE, epochs: int = 5, rate: float = 0.2,
          pace: float = 20.0, seed: int = 3) -> Model:
    """Fit vectors and softmax layer on labelled texts; both classes weigh the same.

    ``pace`` speeds up the vectors, whose gradients are spread over many buckets.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << shape.bucket_bits, shape.length)) / shape.length
    layer, bias = np.zeros((2, shape.length)), np.zeros(2)
    docs = []
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", max_bytes=TRAIN_SLICE_BYTES):
        buckets, offsets = features(part["text"], shape)
        for a, b in zip(offsets, offsets[1:]):
            ids, count = np.unique(buckets[a:b], return_counts=True)
            docs.append((ids, (count / max(1, b - a)).astype(np.float32)))
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    weigh = 0.5 / np.maximum(share, 1e-9)
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            (ids, part), label = docs[i], labels[i]
            part = part[:, None]
            step = rate * (1 - done / steps) * min(weigh[label], 10)
            done += 1
            hidden = (vectors[ids] * part).sum(axis=0)
            logits = layer @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = error @ layer
            layer -= step * np.outer(error, hidden)
            bias -= step * 0.1 * error
            vectors[ids] -= step * back * part * pace
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]), shape)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 4000) -> Model:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    The sample is the only part of the corpus that the driver sees.  Labels that
    are null or contradict each other for one id are left out.  Without any
    usable label every text scores 0.5.
    """
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min(label).alias("_low"), F.max(label).alias("_high")).filter("_low = _high")
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
              .join(F.broadcast(known), "_id").dropDuplicates(["_id"]).select("_id", "_text", "_low").toArrow())
    sample = sample.sort_by("_id").combine_chunks()
    if not sample.num_rows:
        return Model(np.zeros(1 << SHAPE.bucket_bits, np.float32), 0.0, SHAPE)
    return train(sample["_text"].combine_chunks(), sample["_low"].to_numpy().astype(np.int64))


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is of class 1; a null text counts as empty.

    A column named ``score_col`` is replaced; repeated rows stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # 4 bytes per bucket
    rows = docs.drop(score_col)
    names = rows.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch[text_col]))],
                                             names=[*names, score_col])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(score_col, DoubleType())]))
