"""Key-value hash sink: one client per task, absolute values, safe to replay.

``client_factory`` is a picklable callable returning an object with
``hset(name, mapping)`` (a Redis client fits) and optionally ``close()``.
Each task opens one client and sends its rows in pipelined chunks.  Values are
absolute, so delivering a micro-batch again leaves the hash unchanged.
"""

from __future__ import annotations

import importlib.util
import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import ship_package


def hash_field(*parts: Column | str, sep: str = "_", null_text: str = "null") -> Column:
    """Composite hash field: the parts as text joined by ``sep``, a null part written as ``null_text``."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(null_text)) for p in parts]
    return F.concat_ws(sep, *cols)


def write_hash(df: DataFrame, hash_name: str, field: Column, value: Column,
               client_factory: Callable[[], object], chunk: int = 500) -> None:
    """Set ``field -> value`` in hash ``hash_name`` for every row; the last value wins."""
    ship_package(df.sparkSession)
    pairs = df.select(field.cast("string").alias("f"), value.cast("string").alias("v"))

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = {}
            for row in rows:
                batch[row["f"]] = row["v"]
                if len(batch) >= chunk:
                    client.hset(hash_name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(hash_name, mapping=batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    pairs.foreachPartition(send)


class _PipelinedRedis:
    """Sends each ``hset`` of a task through one pipeline; flushed on close."""

    def __init__(self, client):
        self._client = client
        self._pipe = client.pipeline(transaction=False)

    def hset(self, name: str, mapping: dict) -> None:
        self._pipe.hset(name, mapping=mapping)

    def close(self) -> None:
        try:
            self._pipe.execute()
        finally:
            self._client.close()


def redis_client_factory(host: str, port: int = 6379, db: int = 0, password: str | None = None,
                         **options) -> Callable[[], _PipelinedRedis]:
    """Factory of pipelined Redis clients, one per task; host and credentials are parameters.

    Needs the ``redis`` package on the executors (checked when the factory is made).
    """
    if importlib.util.find_spec("redis") is None:
        raise RuntimeError("the redis package is not installed")

    def make() -> _PipelinedRedis:
        import redis as client_module
        return _PipelinedRedis(client_module.Redis(host=host, port=port, db=db, password=password, **options))

    return make


class FolderHashClient:
    """A hash client that appends ``hset`` calls as JSON lines under a shared folder.

    Stands in for a key-value store where none is reachable; ``read_folder_hash``
    folds the calls back into the hash, the latest write of a field winning.
    """

    def __init__(self, folder: str):
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self._out = store.open_output_stream(f"{path}/{uuid.uuid4().hex}.jsonl")

    def hset(self, name: str, mapping: dict) -> None:
        stamp = time.time_ns()
        for field, value in mapping.items():
            line = json.dumps({"hash": name, "field": field, "value": value, "stamp": stamp}) + "\n"
            self._out.write(line.encode())

    def close(self) -> None:
        self._out.close()


def folder_client_factory(folder: str) -> Callable[[], FolderHashClient]:
    """Factory of folder clients; ``folder`` is an absolute path or the URI of a store that all tasks reach.

    A kind of URI that can't be written to is an error here, before any task starts.
    """
    uri = "file://" + folder.removeprefix("file:") if folder.startswith("file:/") and not folder.startswith("file://") else folder
    FileSystem.from_uri(uri)
    return lambda: FolderHashClient(uri)


def read_folder_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The hash contents held by a ``FolderHashClient`` folder: one row per (hash, field).

    A task that died mid-write can leave a cut-off last line; such lines are
    skipped (the retried task wrote the same absolute values again).
    """
    calls = (spark.read.schema("hash string, field string, value string, stamp bigint").json(folder)
             .filter(F.col("hash").isNotNull() & F.col("field").isNotNull() & F.col("stamp").isNotNull()))
    latest = calls.groupBy("hash", "field").agg(F.max_by("value", "stamp").alias("value"))
    return latest.select("hash", "field", "value")
