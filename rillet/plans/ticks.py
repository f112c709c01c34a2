"""Jobs over the price ticker (``price_ticks``): time parsing, V-shaped moves, lateral splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import parse_month_name_time as month_name_ts
from rillet.operators import patterns
from rillet.operators.windows import moving_mean
from rillet.session import ship_package
from rillet.sources.tables import read_table


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_ticks")


def parse_month_name_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote times like ``04-Mar-26 09:17:00`` as UTC timestamps (null when malformed)."""
    return ticks(spark, tables_dir).select("tick_id", "symbol", month_name_ts("time_text").alias("ts"))


def readable_quotes(rows: DataFrame) -> DataFrame:
    """Quotes with a readable time and a price."""
    timed = rows.select("tick_id", "symbol", month_name_ts("time_text").alias("ts"), "price")
    return timed.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())


def v_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, falls of at least two strictly lower quotes followed by a rebound.

    Repeated quotes (same symbol, time and price) count once.
    """
    quotes = readable_quotes(ticks(spark, tables_dir))
    return patterns.v_shapes(quotes, ["symbol"], "ts", "tick_id", "price", fold_repeats=True)


def moving_avg_price(spark: SparkSession, tables_dir: str, span_seconds: int = 60) -> DataFrame:
    """Each quote with the mean price of its symbol over the last ``span_seconds``, both ends included.

    Repeated quotes (same symbol, time and price) count once, under their lowest id.
    """
    quotes = readable_quotes(ticks(spark, tables_dir)).groupBy("symbol", "ts", "price").agg(F.min("tick_id").alias("tick_id"))
    return moving_mean(quotes, ["symbol"], "ts", "price", span_seconds, "avg_price").select(
        "tick_id", "symbol", "ts", "price", "avg_price")


def split_time(rows: DataFrame, text: str = "time_text") -> DataFrame:
    """Lateral split of a time text at its first space into ``days`` and ``hours``.

    A null text or one without a space yields no row, as in an inner lateral join;
    text after a second space is ignored.
    """
    parts = F.split(F.col(text), " ", -1)
    has_space = F.col(text).contains(" ")
    one = F.array(F.struct(F.element_at(parts, 1).alias("days"), F.element_at(parts, 2).alias("hours")))
    return rows.select("*", F.inline(F.when(has_space, one).otherwise(F.array().cast(
        "array<struct<days:string,hours:string>>"))))


def udtf_split_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick joined laterally with the day and clock parts of its time text."""
    return split_time(ticks(spark, tables_dir)).select("tick_id", "days", "hours")


class SplitTime:
    """Table function ``split_time(text)``: one ``(days, hours)`` row per text with a space.

    Registered for SQL with ``register_split_time``; used as
    ``SELECT ... FROM t, LATERAL split_time(t.time_text)``.  The built-in
    ``split_time`` DataFrame form above does the same without Python.
    """

    def eval(self, text: str | None):
        if text is not None and " " in text:
            parts = text.split(" ")
            yield parts[0], parts[1]


def register_split_time(spark: SparkSession, name: str = "split_time") -> None:
    """Register the lateral table function for SQL."""
    ship_package(spark)
    spark.udtf.register(name, F.udtf(SplitTime, returnType="days: string, hours: string"))
