"""Web archives: writing WARC files and reading them back in splits.

Every record is a gzip member of its own, so a file can be read from any member.
The reader deals out byte ranges.  A task looks for the first bytes of a gzip
member in its range, accepts a candidate if it decodes to a WARC header, and owns
the records that begin in its range, wherever they end.

Tasks open files through ``pyarrow.fs``, which knows local paths and the URIs of
the common stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.operators.sizing import broadcast_if_small
from rillet.session import fresh_subdir, ship_package

MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_SCHEMA = "path string, length long, records long"
RECORD_SCHEMA = ("path string, start long, headers map<string,string>, http string, payload binary, sha1 string, "
                 "complete boolean")
FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in path:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), path.removeprefix("file:")


def record(fields: dict[str, str], block: bytes) -> bytes:
    """One compressed record; line ends and other control characters of header values are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": str(len(block))}.items():
        lines.append(f"{name}: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value))
    return gzip.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of another record, without it but with its length and digest."""
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = url
    fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if refers_to:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    fields["Content-Type"] = "application/http;msgtype=response"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record(fields, head.encode() + (b"" if refers_to else payload))


def link_copies(pages: DataFrame, key: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: for a copy of another row's payload, the largest ``key`` among its copies, else null.

    The rows with that largest key, and payloads under ``min_bytes``, refer to nothing.
    Copies are found by their SHA-256 and counted before any row is moved.
    """
    size = F.octet_length(payload) >= min_bytes
    marked = pages.withColumn("_digest", F.when(size, F.sha2(payload, 256)))
    groups = (marked.filter("_digest is not null").groupBy("_digest")
              .agg(F.max(key).alias("_latest"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1").drop("_copies"))
    other = F.when(~F.col(key).eqNullSafe(F.col("_latest")), F.col("_latest"))
    return (marked.join(broadcast_if_small(groups), "_digest", "left")
            .withColumn("refers_to", other).drop("_digest", "_latest"))


def write_archives(records: DataFrame, path: str, date: str | None = None) -> DataFrame:
    """Write ``record_id, url, payload, refers_to`` as WARC files under ``path``; returns ``path, length, records``.

    A null payload is an empty one, a null url is left out, and a null
    ``refers_to`` makes a response.  Only files of the returned table count: a
    task that is run again writes new ones, and those of its lost run stay unused.
    """
    ship_package(records.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        out, name, length, count = None, "", 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{path}/{name}"]), pa.array([length]), pa.array([count])], names=["path", "length", "records"])

        for batch in batches:
            for row in zip(*(batch[c] for c in ("record_id", "url", "payload", "refers_to"))):
                key, url, payload, refers_to = (v.as_py() for v in row)
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, count = store.open_output_stream(f"{folder}/{name}", compression=None), 0
                    length = out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                               "WARC-Date": date, "WARC-Filename": name,
                                               "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                length += out.write(page_record(key, url, payload or b"", refers_to, date))
                count += 1
                if length >= FILE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    rows = records.select("record_id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return stored(rows.mapInArrow(write, FILE_SCHEMA), "archive-files")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """``path, length`` of the archives in a folder, without reading them."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option(
        "recursiveFileLookup", "true").load(path).select("path", "length")


def members(file, start: int, end: int, chunk: int = READ_BYTES) -> Iterator[tuple[int, bytes, bool]]:
    """Offset, decoded bytes and completeness of every archive member that begins in ``start`` to ``end``."""
    file.seek(start)
    at, raw = start, b""
    while True:
        found = raw.find(MAGIC)
        if found < 0:
            # The last two bytes may begin the next member.
            skipped = max(len(raw) - len(MAGIC) + 1, 0)
            at, raw = at + skipped, raw[skipped:]
            more = file.read(chunk) if at < end else b""
            if not more:
                return
            raw += more
            continue
        at, raw = at + found, raw[found:]
        if at >= end:
            return
        data, rest, complete = inflate(file, raw, chunk)
        if data is not None:
            yield at, data, complete
        if complete:
            at, raw = file.tell() - len(rest), rest
        else:
            at, raw = at + 1, b""
            file.seek(at)


def inflate(file, raw: bytes, chunk: int) -> tuple[bytes | None, bytes, bool]:
    """Decode the member at the start of ``raw``, reading on as needed: data, the bytes behind it, and whether it is whole.

    The data is None if it doesn't begin with a WARC header.
    """
    unzip, parts, head = zlib.decompressobj(31), [], b""
    while True:
        try:
            # Little at first, as most false candidates show at once.
            part = unzip.decompress(raw, 0 if parts else 1024)
        except zlib.error:
            return b"".join(parts) if parts else None, b"", False
        if not parts:
            head += part
            if not b"WARC/".startswith(head[:5]):
                return None, b"", False
            part = head if len(head) >= 5 else b""
        if part:
            parts.append(part)
        if unzip.eof:
            return b"".join(parts) if parts else None, unzip.unused_data, bool(parts)
        raw = unzip.unconsumed_tail or file.read(chunk)
        if not raw:
            return b"".join(parts) if parts else None, b"", False


def parse_record(data: bytes) -> tuple[dict[str, str], str | None, bytes, bool]:
    """Header fields, HTTP head if there is one, payload, and whether the block has its full length."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip()] = value.strip()
    length = fields.get("Content-Length", "")
    size = int(length) if re.fullmatch("[0-9]+", length) else len(block) + 1
    complete, block = len(block) >= size, block[:size]
    if not fields.get("Content-Type", "").startswith("application/http"):
        return fields, None, block, complete
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, http.decode("utf-8", "replace"), payload, complete


def stated_sha1(fields: dict[str, str]) -> str | None:
    """The payload's SHA-1 in lower-case hex, as the header states it in Base32 or hex."""
    kind, _, digest = fields.get("WARC-Payload-Digest", "").partition(":")
    if kind.lower() != "sha1" or not re.fullmatch("[A-Za-z2-7]{32}|[0-9A-Fa-f]{40}", digest):
        return None
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives in ``files`` (``path, length``), read in ranges of ``split_bytes``.

    Returns ``path, start`` (the record's offset), ``headers``, the ``http`` head,
    the ``payload`` behind it (for records without one, the whole block), the
    payload's ``sha1`` by the header, and ``complete``, which is false for a record
    that breaks off.  Files with no record give no rows.  A record is held whole, so a task needs a few times the
    memory of its largest one.
    """
    ship_package(files.sparkSession)
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    ranges = files.filter("length > 0").select("path", F.explode(starts).alias("start"))
    tasks = max(ranges.count(), 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, name = open_store(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for at, data, whole in members(file, start, start + split_bytes):
                        fields, http, payload, complete = parse_record(data)
                        rows.append((path, at, list(fields.items()), http, payload, stated_sha1(fields), whole and complete))
                        size += len(data)
                        if size >= BATCH_BYTES:
                            yield _records(rows)
                            rows, size = [], 0
                yield _records(rows)

    return ranges.repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.string(), pa.binary(), pa.string(),
             pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["path", "start", "headers", "http", "payload", "sha1", "complete"])


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``page_id, url, html`` to archives, read them back, and describe every page's record.

    Of pages with an equal payload of at least 1,000 bytes, only that with the
    largest id keeps it; the others refer to it.  A null html is an empty payload.
    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the
    full payload, ``record_type``, ``refers_to`` and the record's ``url``.
    """
    prefix = "urn:page:"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    linked = link_copies(pages.select("page_id", "url", payload.alias("payload")), "page_id", "payload")
    name = F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    files = write_archives(
        linked.select(name.alias("record_id"), "url", "payload", F.concat(F.lit(prefix), "refers_to").alias("refers_to")),
        path or fresh_subdir(pages.sparkSession, "archives"))
    found = read_archives(files).filter(F.col("headers")["WARC-Type"] != "warcinfo")

    def page(field: str):
        return F.nullif(F.regexp_extract(F.col("headers")[field], f"<{prefix}(.*)>", 1), F.lit("")).cast("long")

    kept = F.col("headers")["WARC-Type"] == "response"
    length = F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long")
    return found.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(kept, F.octet_length("payload").cast("long")).otherwise(length).alias("payload_bytes"),
        F.when(kept, F.sha1("payload")).otherwise(F.col("sha1")).alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.col("headers")["WARC-Target-URI"].alias("url"))
