"""Near-duplicate documents: prefix-tree join of their word n-gram sets by Jaccard similarity.

A document's set is stored as a path of a prefix tree whose n-grams all follow
one global order, so sets with a common beginning share its nodes.  All searches
of a tree go down it together and count their overlap with a node at once; each
leaves a subtree as soon as its remaining lengths can't reach the needed overlap.

To spread the tree over a cluster, sets are first ordered in several ways.  In
each order the first few n-grams of a set are its root path; sets with a root
path in common are candidates.  All candidates of one smallest document form a
tree of their own.  Very large ones are cut into parts: first every part is
searched beside that document, then only what didn't link to it is compared
across parts of similar set sizes, so copies by the thousand need few comparisons
and none is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import connected_groups, possible_rows, slices, stored
from rillet.llm.wordhash import mix, words
from rillet.session import ship_package

STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bits of an n-gram's hash; the others number the text inside a batch while it is sorted.
GRAM_BITS = 48
#: Root paths per document: orders drawn, n-grams on a path, and paths made of them.
ORDERS, DEPTH, PATHS = 72, 4, 48
#: N-grams of probes that one step of a tree search looks at.
COMPARED = 1 << 20


def gram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, as 48-bit hashes, and each text's offset in them.

    A text of fewer words than ``size`` has one n-gram, all its words; one
    without words has none.
    """
    spans = words(column)
    count = np.bincount(spans.text, minlength=len(column))
    first = np.cumsum(count) - count
    grams = np.maximum(count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(column)), grams)
    at = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams)
    short = count[text] < size
    hashes = np.append(spans.hash, np.zeros(size, np.uint64))
    value = np.zeros(len(text), np.uint64)
    for i in range(size):
        word = hashes[at + i]
        if short.any():
            word = np.where(short & (i >= count[text]), np.uint64(0), word)
        value = (value + word) * STEP
    value = mix(value)
    keys = (text.astype(np.uint64) << np.uint64(GRAM_BITS)) | (value >> np.uint64(64 - GRAM_BITS))
    keys.sort()
    keys = keys[np.insert(keys[1:] != keys[:-1], 0, True)] if len(keys) else keys
    size_of = np.bincount((keys >> np.uint64(GRAM_BITS)).astype(np.int64), minlength=len(column))
    return keys & np.uint64((1 << GRAM_BITS) - 1), np.concatenate([[0], np.cumsum(size_of)])


def root_paths(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``PATHS`` root path hashes for each non-empty set.

    The first n-gram of a set in a random order is a random member, the same
    one for two sets with a probability equal to their Jaccard similarity.
    """
    rng = np.random.default_rng(5)
    factors = rng.integers(1 << 62, size=ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = offsets[:-1][np.diff(offsets) > 0]
    least = np.empty((ORDERS, len(starts)), np.uint64)
    if len(starts):
        spread = mix(grams)
        for i, factor in enumerate(factors):
            least[i] = np.minimum.reduceat(spread * factor, starts)
    used = np.stack([rng.permutation(ORDERS)[:DEPTH] for _ in range(PATHS)])
    out = np.zeros((PATHS, len(starts)), np.uint64)
    for level in range(DEPTH):
        out = mix((out + least[used[:, level]]) * STEP)
    return (out + np.arange(PATHS, dtype=np.uint64)[:, None]).T


def _values(sets: list) -> np.ndarray:
    return np.fromiter(chain.from_iterable(sets), np.uint64)


class PrefixTree:
    """Sets as paths from the root; a node holds a run of n-grams that no set below it lacks."""

    def __init__(self, sets: list, similarity: float):
        self.similarity = similarity
        self.grams, number, common = np.unique(_values(sets), return_inverse=True, return_counts=True)
        # Frequent n-grams first: near copies then share most of their path.
        self.order = np.empty(len(self.grams), np.int64)
        self.order[np.lexsort((self.grams, -common))] = np.arange(len(self.grams))
        stop = np.cumsum([len(s) for s in sets])
        paths = sorted((np.sort(path).tolist(), i) for i, path in enumerate(np.split(self.order[number], stop[:-1])))
        # A node: its run, the shortest and longest set length below it, the sets that end here, its children.
        self.root = (np.zeros(0, np.int64), 0, 0, [], [])
        todo = [(self.root, 0, len(paths), 0)]
        while todo:
            parent, low, high, depth = todo.pop()
            while low < high and len(paths[low][0]) == depth:
                parent[3].append(paths[low][1])
                low += 1
            while low < high:
                first, end = paths[low][0][depth], low + 1
                while end < high and paths[end][0][depth] == first:
                    end += 1
                if end - low == 1:
                    run = paths[low][0][depth:]
                else:
                    run = commonprefix([paths[low][0][depth:], paths[end - 1][0][depth:]])
                sizes = [len(p) for p, _ in paths[low:end]]
                node = (np.array(run), min(sizes), max(sizes), [], [])
                parent[4].append(node)
                todo.append((node, low, end, depth + len(run)))
                low = end

    def matches(self, probes: list) -> Iterator[tuple[list[int], np.ndarray]]:
        """Equal stored sets, by number, beside the numbers of all probes similar enough to them.

        All probes walk down the tree together, each as far as it can still reach
        the needed overlap, so a node's run is compared once and not once per probe.
        """
        size, share = np.array([len(p) for p in probes]), self.similarity
        grams, owner = _values(probes), np.repeat(np.arange(len(probes)), size)
        at = np.searchsorted(self.grams, grams)
        known = np.append(self.grams, np.uint64(0))[at] == grams
        known &= at < len(self.grams)
        place = self.order[at[known]]
        # The probes that hold an n-gram stand side by side in ``holders``.
        holders = owner[known][np.argsort(place)]
        starts = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(self.grams)))])
        step = max(1, COMPARED // max(1, len(probes)))

        def overlaps(run: np.ndarray) -> np.ndarray:
            total = np.zeros(len(probes), np.int64)
            for part in (run[i:i + step] for i in range(0, len(run), step)):
                count = starts[part + 1] - starts[part]
                found = np.repeat(starts[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
                total += np.bincount(holders[found], minlength=len(probes))
            return total

        todo = [(self.root, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while todo:
            (_, _, _, ends, children), depth, who, shared = todo.pop()
            if ends:
                near = who[shared >= share * (size[who] + depth - shared) - 1e-9]
                if len(near):
                    yield ends, near
            for child in children:
                run, shortest, longest = child[:3]
                below, overlap = depth + len(run), shared + overlaps(run)[who]
                # The overlap of sets with sizes a and b must reach share / (1 + share) * (a + b).
                most = overlap + np.minimum(longest - below, size[who] - overlap)
                hopeful = most * (1 + share) >= share * (size[who] + shortest) - 1e-9
                if hopeful.any():
                    todo.append((child, below, who[hopeful], overlap[hopeful]))

    def similar(self, probe: frozenset) -> Iterator[int]:
        """Numbers of the stored sets whose Jaccard similarity to ``probe`` is high enough."""
        for ends, _ in self.matches([probe]):
            yield from ends


def link_sets(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links inside one group of candidates: each document beside the smallest one it is connected with.

    Only documents marked ``probe`` search the tree of all others.
    """
    block = block.sort_values(["doc", "probe"], ascending=[True, False]).drop_duplicates("doc")
    docs, probes = block["doc"].to_numpy(), np.flatnonzero(block["probe"])
    sets = [np.frombuffer(g, np.uint64) for g in block["grams"]]
    head = np.arange(len(docs))
    for ends, near in PrefixTree(sets, similarity).matches([sets[i] for i in probes]):
        joined = np.unique(head[np.concatenate([ends, probes[near]])])
        if len(joined) > 1:
            head[np.isin(head, joined)] = joined[0]
    linked = head != np.arange(len(docs))
    return pd.DataFrame({"doc": docs[linked], "other": docs[head[linked]]})


def size_band(similarity: float) -> Column:
    """Numbers sets by size so that similar ones have equal or neighbouring numbers."""
    return F.floor(F.log("n_shingles") / (-1.0001 * math.log(similarity))).cast("int")


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A document's identity: a hash of its id and its text, as merged corpora may use an id twice."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def near_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   similarity: float = 0.75, tree_rows: int = 1000, first_col: str | None = None) -> DataFrame:
    """Connect documents whose word n-gram sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id it reaches through links, itself included).
    ``first_col`` adds the ``document_key`` of the one document with that id that
    stands for the group.
    Words are separated by white space; ASCII capitals count as small letters.

    A pair of exactly the default similarity has no root path in common, and may be
    missed, about once in 40,000 times; a pair at 0.8 less than once in a million.  All found candidates are compared by their whole sets.

    A null or empty text has an empty set and links with nothing, and so does a
    row with a null id.  Rows that share id and text count as one node.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       document_key(id_col, text_col).alias("doc"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            grams, offsets = gram_sets(batch["text"], size)
            count = np.diff(offsets)
            some = np.flatnonzero(count)
            paths = root_paths(grams, offsets)
            # Two sums over the whole set tell equal sets without comparing them.
            marks = np.zeros((2, len(count)), np.uint64)
            if len(some):
                marks[0, some] = np.add.reduceat(mix(grams), offsets[some])
                marks[1, some] = np.add.reduceat(mix(grams + STEP), offsets[some])
            where = np.zeros(len(count) + 1, np.int32)
            where[1:] = np.cumsum((count > 0) * PATHS)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["doc"], pa.array(count.astype(np.int64)), *(pa.array(m.view(np.int64)) for m in marks),
                 pa.ListArray.from_arrays(pa.array(where), pa.array(paths.reshape(-1).view(np.int64)))],
                names=["id", "doc", "n_shingles", "mark_a", "mark_b", "paths"])

    facts = stored(rows.mapInArrow(
        describe, "id long, doc long, n_shingles long, mark_a long, mark_b long, paths array<long>"), "sets")
    same = ["n_shingles", "mark_a", "mark_b"]
    usable = facts.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    equal = usable.groupBy(*same).agg(F.min("doc").alias("first"))

    path = usable.join(equal.select(F.col("first").alias("doc"), *same), ["doc", *same], "left_semi").select(
        "doc", size_band(similarity).alias("band"), F.explode(F.array_distinct("paths")).alias("path"))
    shared = path.groupBy("path").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    member = stored(path.join(shared, "path").select("leader", "doc", "band").distinct(), "candidates")
    sizes = member.groupBy("leader").agg(F.ceil(F.count("*") / tree_rows).cast("int").alias("parts"))
    member = member.join(sizes, "leader")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            grams, offsets = gram_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([grams[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                names=["doc", "grams"])

    wanted = member.select("doc").distinct()
    sets = stored(possible_rows(rows.select("doc", "text"), wanted, "doc").mapInArrow(collect, "doc long, grams binary")
                  .join(wanted, "doc", "left_semi").dropDuplicates(["doc"]), "grams")

    def link(block: pd.DataFrame) -> pd.DataFrame:
        return link_sets(block, similarity)

    def search(groups: DataFrame) -> DataFrame:
        """Groups: leader, part, other part, doc, probe."""
        return (groups.join(sets, "doc").groupBy("leader", "part", "beside")
                .applyInPandas(link, "doc long, other long"))

    heads = member.filter("doc = leader").select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(-1).alias("beside"),
        "doc", F.lit(True).alias("probe"))
    others = member.filter("doc <> leader").select(
        "leader", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part"), F.lit(-1).alias("beside"),
        "doc", F.lit(True).alias("probe"))
    found = stored(search(heads.unionAll(others)), "links")
    crowded = member.filter("parts > 1")
    if not crowded.isEmpty():
        found = found.unionAll(stored(search(_across(crowded, found, tree_rows)), "links"))
    groups = connected_groups(found.unionAll(_equal_links(usable, equal, same)))
    named = facts.select("id", "doc", "n_shingles").join(groups, F.col("doc") == F.col("node"), "left").select(
        "id", "doc", "n_shingles", F.coalesce("component", "doc").alias("of"))
    first = named.groupBy("of").agg(F.min(F.struct("id", "doc")).alias("first"))
    out = [F.col("id").alias(id_col), F.col("n_shingles"), F.col("first.id").alias("component_id")]
    return named.join(first, "of").select(*out, *([F.col("first.doc").alias(first_col)] if first_col else []))


def _equal_links(usable: DataFrame, equal: DataFrame, same: list[str]) -> DataFrame:
    """Documents with equal sets, each beside the smallest of them."""
    return usable.join(equal, same).filter("doc <> first").select("doc", F.col("first").alias("other"))


def _across(crowded: DataFrame, found: DataFrame, tree_rows: int) -> DataFrame:
    """Candidates of crowded leaders that aren't connected to the leader yet, beside every part of its members.

    Only members whose set sizes can be similar meet.
    """
    group = connected_groups(found)
    of_doc = group.select(F.col("node").alias("doc"), F.col("component").alias("doc_group"))
    of_leader = group.select(F.col("node").alias("leader"), F.col("component").alias("leader_group"))
    apart = (crowded.join(of_doc, "doc", "left").join(of_leader, "leader", "left")
             .filter(F.coalesce("doc_group", "doc") != F.coalesce("leader_group", "leader")))
    def cut(rows: DataFrame, parts: str) -> DataFrame:
        return rows.groupBy("leader", "band").agg(F.ceil(F.count("*") / tree_rows).cast("int").alias(parts))

    meeting = (cut(apart, "blocks").withColumnRenamed("band", "probe_band")
               .withColumn("band", F.explode(F.array(*[F.col("probe_band") + i for i in (-1, 0, 1)])))
               .join(cut(crowded, "parts"), ["leader", "band"]))

    def number(band: str, part: Column) -> Column:
        return F.shiftleft(F.col(band).cast("long"), 32) + part

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.col(parts))

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    probes = (apart.select("leader", "doc", F.col("band").alias("probe_band")).join(meeting, ["leader", "probe_band"])
              .withColumn("n", each("parts"))
              .select("leader", number("band", F.col("n")).alias("part"), number("probe_band", own("blocks")).alias("beside"),
                      "doc", F.lit(True).alias("probe")))
    members = (crowded.select("leader", "doc", "band").join(meeting, ["leader", "band"]).withColumn("n", each("blocks"))
               .select("leader", number("band", own("parts")).alias("part"), number("probe_band", F.col("n")).alias("beside"),
                       "doc", F.lit(False).alias("probe")))
    return probes.unionAll(members)
