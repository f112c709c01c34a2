"""Parquet tables in one folder, one file or directory per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: new files in the folder become new micro-batches."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
