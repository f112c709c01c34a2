"""Jobs showing user extensions and delivery: SQL functions, per-task clients, routing, sinks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import udfs
from rillet.operators.aggregates import exact_sum_sql
from rillet.plans import access_reports, shop, words
from rillet.session import fresh_subdir
from rillet.sinks.keyvalue import folder_client_factory, hash_field, read_folder_hash, write_hash
from rillet.sources.tables import read_table

ROUTES = {"guest": 0, " Guest ": 1}


def udf_ip_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access records with ``location = ip_parser(ip)`` called by name from SQL."""
    ranges = read_table(spark, tables_dir, "ip_ranges")
    udfs.register_ip_parser(spark, udfs.range_resolver_factory(spark, ranges))
    events = access_reports.access_events(read_table(spark, tables_dir, "kafka_records"), ["ip"], with_id=True)
    events.select("id", "ip").createOrReplaceTempView("access_ips")
    return spark.sql("SELECT id, ip, ip_parser(ip) AS location FROM access_ips")


def udaf_avg_price(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Mean money per tumbling event-time window with the ``avg_price`` SQL aggregate.

    Each input partition makes a partial mean per window, so no task holds a whole busy window.
    """
    udfs.register_avg_price(spark)
    read_table(spark, tables_dir, "spend_events").createOrReplaceTempView("spend_rows")
    return spark.sql(f"""
        WITH placed AS (
            SELECT window(timestamp_millis(event_ms), '{size}') AS win, spark_partition_id() AS source, money
            FROM spend_rows
            WHERE event_ms IS NOT NULL),
        parts AS (SELECT win.start AS win_start, win.end AS win_end, avg_price_part(money) AS part
                  FROM placed GROUP BY win.start, win.end, source)
        SELECT win_start, win_end, avg_price_merge(part) AS avgs FROM parts GROUP BY win_start, win_end""")


def _place(resolver, batch: pd.DataFrame) -> pd.DataFrame:
    found = resolver.locate(batch["ip"])
    return pd.DataFrame({"id": batch["id"], "ip": batch["ip"],
                         "province": found["province"], "city": found["city"]})


def map_with_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access record placed by a resolver client opened once per task."""
    ranges = read_table(spark, tables_dir, "ip_ranges")
    factory = udfs.range_resolver_factory(spark, ranges)
    events = access_reports.access_events(read_table(spark, tables_dir, "kafka_records"), ["ip"],
                                          with_id=True).select("id", "ip")
    return udfs.map_with_resource(events, factory, _place,
                                  "id string, ip string, province string, city string")


def _lookup(resolver, ips: pd.Series) -> pd.DataFrame:
    found = resolver.locate(ips)
    return pd.DataFrame({"ip": ips.to_numpy(), "province": found["province"], "city": found["city"]})


def service_enrich(spark: SparkSession, tables_dir: str, client_factory=None) -> DataFrame:
    """Access events with province and city from a location service, called once per distinct address.

    ``client_factory`` builds the service client on each task; by default a
    resolver over the address-range table stands in for the service.
    """
    kafka = read_table(spark, tables_dir, "kafka_records")
    factory = client_factory or udfs.range_resolver_factory(spark, read_table(spark, tables_dir, "ip_ranges"))
    events = access_reports.access_events(kafka, ["ip"], with_id=True).select("id", "ip")
    return udfs.enrich_distinct(events, "ip", factory, _lookup, "ip string, province string, city string") \
        .select("id", "ip", "province", "city")


def route_rows(df: DataFrame, key: str, routes: dict, default: int, partitions: int) -> DataFrame:
    """Physically place each row in the partition its key maps to (others to ``default``)."""
    target = F.lit(default)
    for value, part in routes.items():
        target = F.when(F.col(key).eqNullSafe(F.lit(value)), F.lit(part)).otherwise(target)
    return df.repartitionById(partitions, target.cast("int"))


def route_by_key(spark: SparkSession, tables_dir: str, routes: dict | None = None,
                 default: int = 2, partitions: int = 3) -> DataFrame:
    """Spend rows with the partition they were routed to."""
    rows = read_table(spark, tables_dir, "spend_events").select("seq", "name")
    routed = route_rows(rows, "name", routes or ROUTES, default, partitions)
    return routed.withColumn("partition_id", F.spark_partition_id())


def hash_sink(spark: SparkSession, tables_dir: str, hash_name: str = "os_nu_counts",
              client_factory=None) -> DataFrame:
    """Write startup counts per (os, nu) as hash fields ``<os>_<nu>`` and return the hash contents.

    Without ``client_factory`` the hash lives in a fresh folder under the shared folder.
    """
    counts = access_reports.startups_by_os(spark, tables_dir)
    folder = None
    if client_factory is None:
        folder = fresh_subdir(spark, "hash")
        client_factory = folder_client_factory(folder)
    write_hash(counts, hash_name, hash_field("os", "nu"), F.col("n").cast("string"), client_factory)
    if folder is None:
        return counts.select(F.lit(hash_name).alias("hash"), hash_field("os", "nu").alias("field"),
                             F.col("n").cast("string").alias("value"))
    return read_folder_hash(spark, folder)


def insert_select(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """``INSERT INTO target SELECT name, sum(money) ... GROUP BY name``; returns the stored table."""
    location = fresh_subdir(spark, "totals")
    target = target or "name_totals_" + location.rsplit("-", 1)[-1]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} (name STRING, total DOUBLE) USING parquet "
              f"LOCATION '{location}'")
    read_table(spark, tables_dir, "spend_events").createOrReplaceTempView("spend_rows")
    spark.sql(f"""INSERT INTO {target}
                  SELECT name, {exact_sum_sql('money')} AS total
                  FROM spend_rows GROUP BY name""")
    return spark.table(target)


def co_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two differently typed inputs mapped to one text stream: upper-cased lines and amounts times ten."""
    left = words.word_lines(spark, tables_dir).select(F.lit("left").alias("side"), F.upper("line").alias("value"))
    right = shop.item_amount_text(spark, tables_dir).select(F.lit("right").alias("side"), "value")
    return left.unionByName(right)
