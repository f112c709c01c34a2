"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text(df: DataFrame, path: str, writers: int = 2, column: str = "value", replace: bool = True) -> None:
    """Write one line per row into ``path`` with ``writers`` tasks.

    This sink's job is to replace the folder's contents (``replace=True``, the
    caller's request); with ``replace=False`` an existing folder is an error.
    Round-robin repartitioning gives every writer rows whenever there are at
    least ``writers`` lines, so the folder ends with exactly that many data files.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.select(column).repartition(writers).write.mode(mode).text(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], replace_partitions: bool = True,
                      fmt: str = "parquet") -> None:
    """Write a table partitioned by ``by``; re-running replaces only the partitions it writes."""
    writer = df.write.partitionBy(*by).format(fmt)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def land_stream(records: DataFrame, path: str, checkpoint: str, by: list[str] | None = None,
                available_now: bool = False, trigger_seconds: int = 60):
    """Land a streaming DataFrame (for example raw topic records) as a partitioned parquet table.

    Spark's file sink commits each micro-batch once through its checkpoint, so
    a restart neither loses nor repeats rows.  Returns the started query.
    """
    writer = (records.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if by:
        writer = writer.partitionBy(*by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()
