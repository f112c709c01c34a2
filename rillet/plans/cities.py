"""Jobs enriching city visits from a city dimension: static, changing, file-shipped and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import joins
from rillet.sources.tables import read_table


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_visits").select("seq", "user", "city_id")


def static_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with the city name from the preloaded dimension; a miss gives null."""
    cities = read_table(spark, tables_dir, "cities").select("city_id", "city_name")
    return joins.static_lookup(visits(spark, tables_dir), cities, "city_id").select(
        "seq", "user", "city_id", "city_name")


def changing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with the city name most recently announced before them on the update stream."""
    updates = read_table(spark, tables_dir, "city_updates").select("seq", "city_id", "city_name")
    return joins.as_of_lookup(visits(spark, tables_dir), updates, "city_id", "seq", "city_name").select(
        "seq", "user", "city_id", "city_name")
