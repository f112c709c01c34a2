"""Byte-level byte-pair encoding by rank file, run as recursive queries of an in-process DuckDB.

Every task keeps the merge table in its own DuckDB.  A word is a set of rows,
one per token and position.  Each step of a recursive query joins neighbouring
tokens with the merge table and contracts every word's leftmost pair of lowest
rank, until no word has a pair left.  Decoding joins token ids with their bytes
and aggregates them in order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import slices
from rillet.llm.piececache import PieceCache
from rillet.session import ship_package

#: Splits a text into words that are encoded apart from each other.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Each step takes one pair of a word, so words over this many bytes go through a queue of pairs instead.
LONG_WORD = 500
WORDS_PER_QUERY = 20_000
TOKENS_PER_QUERY = 200_000
#: Text that is encoded at once.
TEXT_PER_STEP = 1 << 20
#: Pieces whose ids a task remembers; they take about 100 bytes each.
REMEMBERED = 400_000

# A token's place is its word's number times 65,536 plus its position in the word.
CONTRACT = """
with recursive step as (
  select (word::bigint << 16) | pos as place, token, true as live from symbols
  union all
  (with pair as materialized (
     select place, token, lag(place) over w as before, lead(token) over w as next, lead(place) over w as after
     from step where live window w as (order by place)),
   best as materialized (
     select pair.place >> 16 as word, min((merges.merged::bigint << 16) | (pair.place & 65535)) as lowest,
            (word << 16) | (lowest & 65535) as place, (lowest >> 16)::int as token
     from pair join merges on pair.token = merges.first and pair.next = merges.second
     where pair.place >> 16 = pair.after >> 16 group by 1)
   select pair.place, case when pair.place = best.place then best.token else pair.token end, best.word is not null
   from pair left join best on pair.place >> 16 = best.word
   where best.word is null or pair.before is null or pair.before <> best.place)
)
select (place >> 16)::int as word, token from step where not live order by place
"""

# DuckDB runs on one thread here, which aggregates rows in the order they come.
DECODE = """
select text, string_agg(hex, '') as hex
from (select text, pos, hex from ids join vocabulary using (token) order by pos) group by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every way to make a token out of two others."""
    rows = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks]
    return pa.table({name: pa.array(column, pa.int32())
                     for name, column in zip(("first", "second", "merged"), zip(*rows) if rows else [[]] * 3)})


class ByteTokenizer:
    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import duckdb
        import regex

        self.ranks = read_ranks(path)
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = merge_table(self.ranks)
        names = pa.table({"token": pa.array(self.ranks.values(), pa.int32()),
                          "hex": pa.array([t.hex() for t in self.ranks])})
        for name, table in (("merges", merges), ("vocabulary", names)):
            self.db.register("given", table)
            self.db.execute(f"create table {name} as select * from given")
            self.db.unregister("given")
        self.texts = PieceCache(self.encode_pieces, keep_space=True, limit=REMEMBERED)

    def encode_pieces(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces of text, each split into words first."""
        words, owner = [], []
        for i, piece in enumerate(found):
            parts = self.split(piece.decode("utf-8", "replace"))
            words.extend(part.encode() for part in parts)
            owner.extend([i] * len(parts))
        length, ids = self.encode_words(words)
        return np.bincount(np.array(owner, np.int64), weights=length, minlength=len(found)).astype(np.int64), ids

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        out: list = [None] * len(words)
        contract = []
        for i, word in enumerate(words):
            if (whole := self.ranks.get(word)) is not None:
                out[i] = [whole]
            elif len(word) > LONG_WORD:
                out[i] = merge_long(word, self.ranks)
            else:
                contract.append(i)
        for low in range(0, len(contract), WORDS_PER_QUERY):
            part = contract[low:low + WORDS_PER_QUERY]
            size = np.array([len(words[i]) for i in part])
            data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
            at = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
            self.db.register("symbols", pa.table({
                "word": pa.array(np.repeat(np.arange(len(part), dtype=np.int32), size)),
                "pos": pa.array(at.astype(np.int32)), "token": pa.array(self.byte_ids[data])}))
            rows = self.db.sql(CONTRACT).to_arrow_table()
            self.db.unregister("symbols")
            count = np.bincount(rows["word"].to_numpy(), minlength=len(part))
            for i, ids in zip(part, np.split(rows["token"].to_numpy(), np.cumsum(count)[:-1])):
                out[i] = ids
        length = np.fromiter(map(len, out), np.int64, len(out))
        return length, np.concatenate(out).astype(np.int32) if out else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each text, whose ids lie between two offsets; a long text is decoded in parts."""
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        out: list[list[bytes]] = [[] for _ in range(len(offsets) - 1)]
        for low in range(0, len(ids), TOKENS_PER_QUERY):
            part = slice(low, low + TOKENS_PER_QUERY)
            self.db.register("ids", pa.table({"text": pa.array(text[part]), "pos": pa.array(np.arange(len(ids[part]))),
                                              "token": pa.array(ids[part])}))
            rows = self.db.sql(DECODE).to_arrow_table()
            self.db.unregister("ids")
            for i, data in zip(rows["text"].to_pylist(), rows["hex"].to_pylist()):
                out[i].append(bytes.fromhex(data))
        return [b"".join(parts) for parts in out]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same contraction for one very long word, with its pairs in a heap."""
    end = len(word)
    stop = list(range(1, end + 1))          # where the token that starts here ends
    before = list(range(-1, end - 1))       # start of the token before
    alive = [True] * end

    def pair(start: int) -> tuple[int, int, int] | None:
        middle = stop[start]
        if middle >= end or (rank := ranks.get(word[start:stop[middle]])) is None:
            return None
        return rank, start, stop[middle]

    queue = [p for p in map(pair, range(end)) if p]
    heapq.heapify(queue)
    while queue:
        found = heapq.heappop(queue)
        start = found[1]
        if not alive[start] or pair(start) != found:
            continue
        middle = stop[start]
        alive[middle] = False
        stop[start] = stop[middle]
        if stop[start] < end:
            before[stop[start]] = start
        for at in (before[start], start):
            if at >= 0 and (p := pair(at)):
                heapq.heappush(queue, p)
    return [ranks[word[i:stop[i]]] for i in range(end) if alive[i]]


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id, ids``.  A null or empty text has none; repeated rows stay."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", TEXT_PER_STEP)):
            ids, offsets = byte_tokenizer(ranks).texts.encode(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
                names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids count as none."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = part["ids"].fill_null([]) if part["ids"].null_count else part["ids"]
                length = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                data = byte_tokenizer(ranks).decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(length)]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, pa.array(data, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every text; returns ids and bytes as digests.

    ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes).
    """
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
