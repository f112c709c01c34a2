"""Text, CSV and inline sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line (``value``) of every text file under ``path``; no header handling."""
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)


def line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files landing in ``path`` as an unbounded stream of lines (replayable, partitioned)."""
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def csv_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Register headerless CSV files as view ``name`` under a declared DDL schema.

    Empty fields read as null; other fields as written, without trimming.
    """
    df = (spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def csv_table_sql(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """The same table declared with SQL DDL (``CREATE TEMPORARY VIEW ... USING csv``)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema}) USING csv "
              f"OPTIONS (path '{path}', header 'false', mode 'FAILFAST', "
              f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')")
    return spark.table(name)


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from literal rows, for dimensions and samples written into a job."""
    return spark.createDataFrame(rows, schema)
