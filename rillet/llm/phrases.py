"""Collocations: the word sequences of each language whose words occur together most exclusively.

The score of a phrase compares its count with those of its two parts, at the cut
that favours it least.  Phrases grow word by word, best first: a phrase can't
score more than the share of its first word's occurrences that its first two
words make up, so only beginnings whose bound reaches the best scores found so
far are extended by a third word.  Each round counts the extensions of a set of
beginnings in one pass over the corpus.

Counting works on 64-bit word ids, made from a word and its language by array
arithmetic; the words of the result are looked up at the end, which also shows
whether two words share an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import slices, stored
from rillet.llm.wordhash import MULTIPLIER, mix, span_hashes, text_buffer
from rillet.session import ship_package

SCALE = 1_000_000
#: Characters that end a piece; no phrase crosses one.
BREAKS = ".,;:!?\n\x0b\x0c\r"
#: Text whose words are read at once.
SLICE_BYTES = 2 << 20
#: Word sequences that a task counts before it passes their counts on.
BUFFER = 1 << 20
#: Text whose counts one range of keys holds.
RANGE_BYTES = 4 << 20
#: A pair's bit in a filter is given by the lowest bits of its key.
FILTER_BITS = 26


class Words(NamedTuple):
    """The words of some texts: id, byte span in ``data``, row, and whether the next word follows in the same piece."""

    id: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    joined: np.ndarray


def read_words(batch: pa.RecordBatch) -> Words:
    """Words of the column ``text`` in order, A-Z in lower case, with ids that depend on the column ``lang``."""
    data, offsets = text_buffer(batch["text"])
    kinds = np.zeros(256, np.uint8)
    kinds[[32, 9]], kinds[[ord(c) for c in BREAKS]] = 1, 2
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    kind, data = kinds[data], lower[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    piece = np.cumsum((kind == 2) | border[:-1])[start]
    langs = batch["lang"].dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in langs.dictionary.to_pylist()], np.uint64)
    codes = langs.indices.to_numpy(zero_copy_only=False)
    return Words(mix(span_hashes(data, start, end) ^ salt[codes[row]]) if len(start) else np.zeros(0, np.uint64),
                 data, start, end, row, piece[:-1] == piece[1:])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * MULTIPLIER + second)


def _joined_pairs(words: Words) -> list[np.ndarray]:
    return [pair_keys(words.id[:-1], words.id[1:])[words.joined]]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def add_up(columns: list[np.ndarray], n: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Equal rows of ``columns`` once, with their counts, in the order of the keys that come first."""
    key = columns[0]
    for column in columns[1:]:
        key = pair_keys(key, column)
    if n is None and len(columns) == 1:
        key, n = np.unique(key, return_counts=True)
        return key, [key], n.astype(np.uint64)
    order = np.argsort(key)
    key, columns = key[order], [c[order] for c in columns]
    # Neighbours are compared by their words, so a key that two sequences share doesn't merge them.
    first = np.ones(len(order), bool)
    first[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    at = np.flatnonzero(first)
    n = np.diff(at, append=len(order)).astype(np.uint64) if n is None or not len(at) else np.add.reduceat(n[order], at)
    return key[at], [c[at] for c in columns], n


def count(docs: DataFrame, names: list[str], pick: Callable[[Words], list[np.ndarray]], min_count: int,
          by_lang: bool = False) -> DataFrame:
    """How often each row occurs among those that ``pick`` takes from the words of ``docs``.

    Returns a ``key`` of each row, ``names`` and the count ``a`` of rows with at least ``min_count``; with
    ``by_lang`` also ``lang``, and for each language rows with null names whose
    counts add up to the number of all its rows.

    Tasks count what they read and send the counts on in packed arrays, dealt out
    by ranges of their keys.  There are more ranges the more text there is, so
    that the counts of one fit in memory; frequent rows are few after the first count.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // RANGE_BYTES).bit_length())

    def pack(lang: str | None, parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        key, columns, n = add_up([np.concatenate(c) for c in zip(*parts)])
        cuts = np.searchsorted(key, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        arrays = zip(*(np.split(c, cuts) for c in [*columns, n]))
        rows = [(i, b"".join(map(bytes, part))) for i, part in enumerate(arrays) if len(part[0])]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int32()),
             pa.array([r[1] for r in rows], pa.binary())], names=["lang", "range", "data"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {}, 0
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
            words = read_words(batch)
            if by_lang:
                langs = np.array(batch["lang"].to_pylist(), object)
                found = [(lang, pick(words, (langs == lang)[words.row])) for lang in set(langs)]
            else:
                found = [(None, pick(words))]
            for lang, columns in found:
                parts.setdefault(lang, []).append(columns)
                held += len(columns[0])
            if held >= BUFFER:
                yield from (pack(*item) for item in parts.items())
                parts, held = {}, 0
        yield from (pack(*item) for item in parts.items())

    def total(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(data.as_buffer(), np.uint64).reshape(len(names) + 1, -1) for data in table["data"]]
        *columns, n = np.concatenate(parts, axis=1)
        key, columns, n = add_up(columns, n)
        enough = n >= min_count
        out = [pa.array(c[enough].view(np.int64)) for c in [key, *columns, n]]
        if by_lang:
            out = [pa.concat_arrays([c, pa.array([last], pa.int64())]) for c, last in zip(out, [None] * (len(names) + 1) + [int(n.sum())])]
            out.append(pa.array([table["lang"][0].as_py()] * len(out[0]), pa.string()))
        return pa.table(out, names=["key", *names, "a"] + ["lang"] * by_lang)

    packed = _texts(docs).mapInArrow(read, "lang string, range int, data binary")
    schema = ", ".join(f"{c} long" for c in ["key", *names, "a"]) + ", lang string" * by_lang
    return packed.groupBy("lang", "range").applyInArrow(total, schema)


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sequences(size: int, keep: Broadcast) -> Callable[[Words], list[np.ndarray]]:
    """Picks the sequences of ``size`` words that hold a pair of the filter ``keep`` (or one that shares such a pair's bit)."""

    def pick(words: Words) -> list[np.ndarray]:
        wide = max(len(words.id) - size + 1, 0)
        hit = has_bit(np.frombuffer(keep.value, np.uint8), pair_keys(words.id[:-1], words.id[1:]))
        usable = np.logical_and.reduce([words.joined[i:wide + i] for i in range(size - 1)])
        usable &= np.logical_or.reduce([hit[i:wide + i] for i in range(size - 1)])
        return [words.id[i:wide + i][usable] for i in range(size)]

    return pick


def spell(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, word`` for the word ids in ``ids`` (``key``), read from the texts."""
    keep = key_filter(ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES)):
            words = read_words(batch)
            wanted = np.flatnonzero(has_bit(np.frombuffer(keep.value, np.uint8), words.id))
            found, at = np.unique(words.id[wanted], return_index=True)
            at = wanted[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)),
                 pa.array([words.data[a:b].tobytes().decode() for a, b in zip(words.start[at], words.end[at])], pa.string())],
                names=["id", "word"])

    return _texts(docs).mapInArrow(read, "id long, word string").distinct().join(ids.withColumnRenamed("key", "id"), "id", "left_semi")


def key_filter(keys: DataFrame) -> Broadcast:
    """One bit for each ``key`` of ``keys``, in 8 MB whatever their number; many keys only make it let more through."""
    bit = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (keys.groupBy(F.shiftright(bit, 15).cast("int").alias("block"))
            .agg(F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits")).collect())
    whole = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in rows:
        whole[row.block] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(whole.tobytes())


def score(a: str, left: str, right: str) -> Column:
    """``SCALE * a * a / (left * right)``, rounded down; exact for counts up to 10 ** 15."""
    a, left, right = (f"CAST({c} AS DECIMAL(18, 0))" for c in (a, left, right))
    return F.expr(f"(CAST({SCALE} AS DECIMAL(7, 0)) * ({a} * {a})) DIV ({left} * {right})")


def settled(docs: DataFrame, pairs: DataFrame, chosen: DataFrame, min_count: int, absorb: float) -> DataFrame:
    """The phrases that are settled once the ``chosen`` of all ``pairs`` are extended.

    Returns ``lang``, the word ids ``w1, w2, w3`` (null for two words), ``a, l, r, score``.
    """
    longer = stored(count(docs, ["w1", "w2", "w3"], sequences(3, key_filter(chosen)), min_count), "phrase-extensions")
    around = (longer.select("w1", "w2", "a").unionAll(longer.select("w2", "w3", "a"))
              .groupBy("w1", "w2").agg(F.max("a").alias("most")))
    alone = chosen.join(around, ["w1", "w2"], "left").filter(
        F.col("most").isNull() | (100 * F.col("most") < round(100 * absorb) * F.col("a")))
    front = pairs.select("lang", "w1", "w2", F.col("a").alias("l2"), F.col("l").alias("l1"))
    back = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    cuts = (longer.join(front, ["w1", "w2"]).join(back, ["w2", "w3"])
            .withColumn("s1", score("a", "l1", "r1")).withColumn("s2", score("a", "l2", "r2")))
    first = F.col("s1") <= F.col("s2")
    return alone.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", "score").unionAll(
        cuts.select("lang", "w1", "w2", "w3", "a", F.when(first, F.col("l1")).otherwise(F.col("l2")),
                    F.when(first, F.col("r1")).otherwise(F.col("r2")), F.least("s1", "s2")))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, absorb: float = 0.5) -> DataFrame:
    """The ``top`` phrases of two or three words of every language in ``docs`` (``lang, text``).

    Phrases occur at least ``min_count`` times, within a piece of text without
    ``BREAKS``.  A phrase of two words is left out if a frequent longer one around
    it has at least the share ``absorb`` of its count.  Equal scores are ordered
    by count, then by the phrase's bytes.  Null texts are empty ones, a null
    language is ``und``, other columns are ignored, and repeated rows count again.
    A text is held whole, at about 40 times its size while its words are read.

    Returns ``lang, rank, phrase``; its count ``a``; the counts ``l`` and ``r`` of
    its parts at the cut with the lowest score; the language's words ``n``; ``score``.
    """
    ship_package(docs.sparkSession)
    words = stored(count(docs, ["id"], lambda words, own: [words.id[own]], min_count, by_lang=True), "phrase-words")
    frequent = words.filter("id is not null")
    common = stored(count(docs, ["pair"], _joined_pairs, min_count), "phrase-keys")
    counts = count(docs, ["w1", "w2"], sequences(2, key_filter(common)), min_count)
    pairs = stored(
        counts.join(frequent.select("lang", F.col("id").alias("w1"), F.col("a").alias("l")), "w1")
        .join(frequent.select(F.col("id").alias("w2"), F.col("a").alias("r")), "w2")
        .select("lang", "key", "w1", "w2", "a", "l", "r", score("a", "l", "r").alias("score"),
                F.floor(SCALE * F.col("a") / F.col("l") + 1).alias("bound")), "phrase-pairs")

    # Any ``top`` settled phrases of a language give a score that its last one can't fall below.
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "w1", "w2")
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    total = pairs.groupBy("lang").agg(F.count(F.lit(1)).alias("pairs"))
    width = 3 * top
    while True:
        chosen = pairs.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= width).drop("place")
        known = settled(docs, pairs, stored(chosen, "phrase-chosen"), min_count, absorb)
        least = (known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
                 .groupBy("lang").agg(F.count(F.lit(1)).alias("known"), F.min("score").alias("least")))
        floors = stored(total.join(least, "lang", "left").select(
            "lang", "pairs", F.when(F.col("known") >= top, F.col("least")).alias("floor")), "phrase-floors")
        if floors.filter(F.col("floor").isNull() & (F.col("pairs") > width)).isEmpty():
            break
        width *= 8
    floors = floors.select("lang", F.coalesce("floor", F.lit(0)).alias("floor"))
    chosen = stored(pairs.join(floors, "lang").filter("bound >= floor").drop("floor"), "phrase-frontier")
    found = settled(docs, pairs, chosen, min_count, absorb).join(floors, "lang").filter("score >= floor")
    found = stored(found, "phrase-found")
    spelled = stored(spell(docs, found.select(F.explode(F.array("w1", "w2", "w3")).alias("key")).filter("key is not null").distinct()),
                     "phrase-spelling")
    if not spelled.groupBy("id").count().filter("count > 1").isEmpty():
        raise RuntimeError("two words share an id; their phrases can't be told apart")
    for i in (1, 2, 3):
        found = found.join(spelled.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}")), f"w{i}", "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
            .join(words.filter("id is null").groupBy("lang").agg(F.sum("a").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
