"""Restartable streaming jobs over landed or live Kafka records.

Each job runs the batch job's parsing and counting functions and delivers
absolute totals, micro-batch by micro-batch.  Absolute values make redelivery of
a micro-batch harmless; the checkpoint (under the shared folder) makes a stop or
crash resume exactly where it was, without double counting.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.access import parse_access
from rillet.functions.timefmt import day_hour, millis_to_ts
from rillet.operators.cdc import changelog, envelope_digest, latest_per_key
from rillet.operators.ranges import ip_range_enrich
from rillet.plans.access_reports import WAREHOUSE_COLUMNS, product_events, top_products
from rillet.plans.words import marker_free_totals, token_totals
from rillet.sinks.batches import write_batch
from rillet.sinks.jdbc import append, upsert, upsert_existing
from rillet.sinks.keyvalue import hash_field, write_hash
from rillet.sources.kafka import RECORD_KEY, record_id, utf8_text
from rillet.streaming.carried import SeenOffsets, run_batches, run_record_counts


def distinct_stream_records(records: DataFrame, topic: str, landed_copies: bool = True) -> DataFrame:
    """Records of one topic, each (topic, partition, offset) once.

    Landed files may hold a record again at any distance from the first copy, so
    the key of every record stays in the stream's state; use the RocksDB state
    store for long topics.  A live topic delivers each offset once: pass
    ``landed_copies=False`` there, which keeps no state.
    """
    picked = records.filter(F.col("topic") == topic).select(*RECORD_KEY, "timestamp", "value")
    return picked.dropDuplicates(RECORD_KEY) if landed_copies else picked


def marker_lines_stream(records: DataFrame, marker: str = "pk", landed_copies: bool = True) -> DataFrame:
    """The quarantined lines (holding ``marker``) with their record ids."""
    recs = distinct_stream_records(records, "word_lines", landed_copies)
    return recs.select(record_id().alias("id"), utf8_text("value").alias("line")).filter(
        F.col("line").contains(marker))


def start(totals: DataFrame, deliver: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, trigger_seconds: int = 5, name: str | None = None,
          output_mode: str = "update") -> StreamingQuery:
    """Run a stream, by default an aggregating one in ``update`` mode, handing each micro-batch to ``deliver``."""
    writer = totals.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(deliver)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def drain(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait until the query has read all its available input; raise if that takes longer than ``timeout_s``."""
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"input was left after {timeout_s} seconds; run again to resume from the checkpoint")
    finally:
        query.stop()


def hash_delivery(hash_name: str, field: Callable[[], object], value: Callable[[], object],
                  client_factory) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing absolute values into a key-value hash."""

    def deliver(batch: DataFrame, _epoch: int) -> None:
        write_hash(batch, hash_name, field(), value(), client_factory)

    return deliver


def text_lines(records: DataFrame) -> DataFrame:
    """The text topic's lines."""
    return records.filter(F.col("topic") == "word_lines").select(utf8_text("value").alias("line"))


def run_word_totals(spark: SparkSession, records: DataFrame, checkpoint: str, client_factory,
                    hash_name: str = "word_totals", marker: str = "pk", timeout_s: int | None = None) -> None:
    """Drain the available input into hash ``hash_name`` (word -> total) and stop; resumable.

    Tokens are lower-cased; lines that hold ``marker`` are left out.
    """
    deliver = hash_delivery(hash_name, lambda: F.col("word"), lambda: F.col("n"), client_factory)
    run_record_counts(records.filter("topic = 'word_lines'"), lambda new: marker_free_totals(text_lines(new), marker, count="n"),
                      "word string", ["word"], deliver, checkpoint, timeout_s)


def run_marker_quarantine(records: DataFrame, path: str, checkpoint: str, marker: str = "pk",
                          timeout_s: int | None = None) -> None:
    """Drain the text topic's lines holding ``marker`` into a quarantine folder, instead of failing.

    A file sink with its own checkpoint: a restart resumes without writing a
    line twice (Spark's file sink commits each micro-batch once).
    """
    query = (marker_lines_stream(records, marker).writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    drain(query, timeout_s)


def run_startup_counts(spark: SparkSession, records: DataFrame, checkpoint: str, client_factory,
                       hash_name: str = "os_nu_counts", timeout_s: int | None = None) -> None:
    """Drain the available input into hash fields ``<os>_<nu>`` and stop; resumable."""

    def count(new: DataFrame) -> DataFrame:
        parsed = parse_access(new, ["event", "os", "nu"], keep=[]).filter("ok AND event = 'startup'")
        return parsed.groupBy("os", "nu").agg(F.count(F.lit(1)).alias("n"))

    deliver = hash_delivery(hash_name, lambda: hash_field("os", "nu"), lambda: F.col("n"), client_factory)
    run_record_counts(records.filter("topic = 'app_access'"), count, "os string, nu int", ["os", "nu"], deliver, checkpoint, timeout_s)


# ---------------------------------------------------------------- delivery of whole jobs


def upsert_delivery(options: dict, table: str, keys: list[str], delete_flag: str | None = None
                    ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging absolute values into a keyed database table."""

    def deliver(batch: DataFrame, _epoch: int) -> None:
        upsert(batch, options, table, keys, delete_flag=delete_flag)

    return deliver


def existing_table_delivery(options: dict, table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging absolute values into a table made elsewhere, by its own key."""

    def deliver(batch: DataFrame, _epoch: int) -> None:
        upsert_existing(batch, options, table, keys)

    return deliver


def append_delivery(options: dict, table: str, batch_size: int = 50) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch to a table in JDBC batches.

    The stream's trigger interval is the flush interval; ``batch_size`` rows go
    per round trip and the last partial batch is flushed with the micro-batch.
    """
    def deliver(batch: DataFrame, _epoch: int) -> None:
        append(batch, options, table, batch_size)

    return deliver


def run_token_totals(records: DataFrame, checkpoint: str, deliver: Callable[[DataFrame, int], None],
                     timeout_s: int | None = None) -> None:
    """Drain the text topic's available input, delivering absolute totals (``word, count``) per word; resumable."""
    run_record_counts(records.filter("topic = 'word_lines'"), lambda new: token_totals(text_lines(new), count="n"),
                      "word string", ["word"], lambda batch, epoch: deliver(batch.withColumnRenamed("n", "count"), epoch),
                      checkpoint, timeout_s)


def current_rows_stream(envelopes: DataFrame, id_field: str = "id") -> DataFrame:
    """Per (db, table, id), the latest change seen so far (streaming ``max_by``; replayed copies change nothing)."""
    return latest_per_key(envelopes, id_field)


def mirror_delivery(options: dict, table: str, columns: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging the latest change per key into a mirror table (deletes included)."""

    def deliver(batch: DataFrame, _epoch: int) -> None:
        image = F.col("image")
        rows = batch.select("id", *[image[c].alias(c) for c in columns],
                            F.when(F.col("op") == "d", 1).otherwise(0).alias("deleted"))
        upsert(rows, options, table, ["id"], delete_flag="deleted")

    return deliver


def run_mirror(envelopes: DataFrame, checkpoint: str, deliver: Callable[[DataFrame, int], None],
               timeout_s: int | None = None) -> None:
    """Drain available change envelopes into a mirror table; resumable."""
    query = start(current_rows_stream(envelopes), deliver, checkpoint)
    drain(query, timeout_s)


def warehouse_delivery(ranges: DataFrame, warehouse: str, quarantine: str, zone: str = "UTC"
                       ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function loading startup rows and quarantining unparsable records.

    Each micro-batch lands in its own batch-id folder, so a replayed batch
    replaces its earlier attempt and no record id is loaded twice.
    """

    fields = ["device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "ip", "time", "version"]

    def deliver(batch: DataFrame, epoch: int) -> None:
        parsed = parse_access(batch, fields, keep=["topic", "partition", "offset", "value"]).persist()
        try:
            bad = parsed.filter(~F.col("ok")).select(record_id().alias("id"), "value")
            write_batch(bad, quarantine, epoch)
            good = parsed.filter(F.col("ok") & (F.col("event") == "startup"))
            day, hour = day_hour("time", zone)
            dated = good.select(record_id().alias("id"), *fields, day.alias("day"), hour.alias("hour"))
            placed = ip_range_enrich(dated, ranges.select("start_ip", "end_ip", "province", "city"))
            rows = placed.withColumn("written_ms", F.unix_millis(F.current_timestamp())).select(*WAREHOUSE_COLUMNS)
            write_batch(rows, warehouse, epoch)
        finally:
            parsed.unpersist()

    return deliver


def run_warehouse_load(records: DataFrame, ranges: DataFrame, warehouse: str, quarantine: str,
                       checkpoint: str, zone: str = "UTC", timeout_s: int | None = None) -> None:
    """Drain the access topic's available input into the warehouse and quarantine folders; resumable."""
    seen = SeenOffsets(records.sparkSession, os.path.join(checkpoint, "seen"))
    deliver = warehouse_delivery(ranges, warehouse, quarantine, zone)

    def step(batch: DataFrame, epoch: int) -> None:
        deliver(seen.fresh(batch, epoch), epoch)
        seen.put(batch, epoch)

    run_batches(records.filter("topic = 'app_access'").select(*RECORD_KEY, "timestamp", "value"), step, checkpoint, timeout_s)


def window_join_stream(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                       size: str, delay: str, how: str = "leftOuter") -> DataFrame:
    """Stream-stream join of rows with equal key in the same tumbling event-time window.

    Both sides carry watermarks and the window is part of the join key, so
    Spark drops join state once both watermarks pass a window; unmatched left
    rows of an outer join are emitted then.
    """
    lw = left.withWatermark(left_ts, delay).withColumn("_lw", F.window(left_ts, size))
    rw = (right.withWatermark(right_ts, delay).withColumn("_rw", F.window(right_ts, size))
          .withColumnRenamed(key, "_rkey"))
    joined = lw.join(rw, (lw[key] == rw["_rkey"]) & (lw["_lw"] == rw["_rw"]), how)
    return joined.withColumn("window_start", F.col("_lw.start")).drop("_lw", "_rw", "_rkey")


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                         lower: str, upper: str, delay: str) -> DataFrame:
    """Stream-stream join of rows with equal non-null ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Repeated whole rows count once.  Rows come up to ``delay`` after newer ones;
    Spark forgets a row once no later partner can fall in its interval.
    """
    lw = left.withWatermark(left_ts, delay).dropDuplicates(left.columns)
    rw = right.withWatermark(right_ts, delay).dropDuplicates(right.columns).withColumnRenamed(key, "_rkey")
    near = (rw[right_ts] >= lw[left_ts] + F.expr(f"INTERVAL {lower}")) & (rw[right_ts] <= lw[left_ts] + F.expr(f"INTERVAL {upper}"))
    return lw.join(rw, (lw[key] == rw["_rkey"]) & near, "inner").drop("_rkey")


def changelog_stream(envelopes: DataFrame) -> DataFrame:
    """Additions and retractions of whole rows from a stream of change envelopes, repeated envelopes once.

    A checksum of every envelope stays in the stream's state, as a copy may come at any time.
    """
    return changelog(envelopes.withColumn("_digest", envelope_digest()).dropDuplicates(["_digest"]))


def run_cdc_changelog(envelopes: DataFrame, path: str, checkpoint: str, timeout_s: int | None = None) -> None:
    """Store the changes of all available envelopes under ``path``; resumable, and safe to replay."""
    drain(start(changelog_stream(envelopes), lambda batch, epoch: write_batch(batch, path, epoch), checkpoint,
                output_mode="append"), timeout_s)


def run_top_products(records: DataFrame, path: str, checkpoint: str, n: int = 3, size: str = "5 minutes",
                     slide: str = "1 minute", delay: str = "1 hour", timeout_s: int | None = None) -> None:
    """Store the top ``n`` products of every sliding window under ``path``, once the watermark has closed it.

    Events that come more than ``delay`` after newer ones are left out.  The rows are
    those of the batch job ``window_top_n``; windows still open wait for the next run.
    """
    events = product_events(records.filter("topic = 'app_access'"), RECORD_KEY)
    timed = (events.withColumn("ts", millis_to_ts("time")).withWatermark("ts", delay)
             # With the time among the columns, Spark forgets records that the watermark has passed.
             .dropDuplicates([*RECORD_KEY, "ts"]))
    counts = timed.groupBy(F.window("ts", size, slide).alias("w"), "event", "category", "product_name").agg(
        F.count(F.lit(1)).alias("n"))
    closed = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "event", "category", "product_name", "n")
    # All counts of a window come in the micro-batch that closes it, so they can be ranked there.
    drain(start(closed, lambda batch, epoch: write_batch(top_products(batch, n), path, epoch), checkpoint,
                output_mode="append"), timeout_s)
