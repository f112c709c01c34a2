"""Jobs over the address-range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.ipv4 import ipv4_to_number, number_to_ipv4, to_signed32
from rillet.sources.tables import read_table


def ipv4_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range bounds as unsigned numbers, the start as a signed int, and the start rebuilt as text."""
    ranges = read_table(spark, tables_dir, "ip_ranges")
    out = ranges.select("range_id", ipv4_to_number("start_ip", trim=False).alias("start_num"),
                        ipv4_to_number("end_ip", trim=False).alias("end_num"))
    out = out.withColumn("start_signed", to_signed32(F.col("start_num")))
    return out.withColumn("back", number_to_ipv4(F.col("start_signed")))
