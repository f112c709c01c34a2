"""Delivery steps: quarantine, partitioned writes, keyed upserts, SQL forms, fail mode, writers, replays.

Databases here are Apache Derby embedded in the Spark JVM (in-memory, no server).
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from rillet.plans import access_reports, spend
from rillet.session import fresh_subdir, shared_dir
from rillet.sinks.files import write_text
from rillet.sinks.keyvalue import folder_client_factory, hash_field, read_folder_hash, write_hash
from rillet.sources import files
from rillet.sources.tables import read_table


def _local(path):
    return path.removeprefix("file:")


def test_quarantine_with_metric(spark, sf001):
    path = fresh_subdir(spark, "quarantine")
    bad = access_reports.write_quarantine(read_table(spark, sf001, "kafka_records"), path)
    stored = spark.read.parquet(path)
    assert bad == stored.count() > 0
    assert bad == access_reports.access_parse_quarantine(spark, sf001).filter("status = 'bad'").count()
    assert stored.columns == ["id", "value"]


def test_hourly_rewrite_replaces_only_that_hour(spark, sf001):
    path = fresh_subdir(spark, "hourly")
    counts = access_reports.province_hourly_startups(spark, sf001)
    access_reports.write_day_hour(counts, path)
    access_reports.write_day_hour(counts, path)
    first = counts.select("day", "hour").orderBy("day", "hour").first()
    one_hour = counts.filter((F.col("day") == first.day) & (F.col("hour") == first.hour)).withColumn("n", F.lit(0).cast("bigint"))
    access_reports.write_day_hour(one_hour, path)
    stored = spark.read.parquet(path)
    assert stored.count() == counts.count()
    that_hour = (F.col("day") == first.day) & (F.col("hour") == first.hour)
    assert stored.filter(that_hour).agg(F.sum("n")).first()[0] == 0
    others = stored.filter(~that_hour).agg(F.sum("n")).first()[0]
    assert others == counts.filter(~that_hour).agg(F.sum("n")).first()[0]


def test_sql_text_equals_table_expressions(spark, sf001):
    rows = read_table(spark, sf001, "spend_events")

    def bag(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert bag(spend.sql_group_sum(spark, sf001)) == bag(spend.group_sum_expressions(rows))
    assert bag(spend.sql_tumble(spark, sf001)) == bag(spend.tumble_expressions(rows))


def test_csv_builder_equals_ddl(spark, tmp_path):
    # Made-up rows for the test, including empty fields and padded names.
    (tmp_path / "a.csv").write_text("1,1000, Guest ,1.5\n2,,guest,\n3,3000,,-2.25\n")
    schema = "seq BIGINT, event_ms BIGINT, name STRING, money DOUBLE"
    built = files.csv_table(spark, "csv_built", str(tmp_path), schema)
    ddl = files.csv_table_sql(spark, "csv_ddl", str(tmp_path), schema)
    assert sorted(built.collect(), key=repr) == sorted(ddl.collect(), key=repr)
    assert sorted((tuple(r) for r in built.collect()), key=repr) == sorted([(1, 1000, " Guest ", 1.5), (2, None, "guest", None),
                                                                (3, 3000, None, -2.25)], key=repr)


def test_hash_replay_unchanged(spark, sf001):
    folder = os.path.join(shared_dir(spark), f"hash-{uuid.uuid4().hex[:8]}")
    counts = access_reports.startups_by_os(spark, sf001)
    for _ in range(2):
        write_hash(counts, "os_nu_counts", hash_field("os", "nu"), F.col("n"), folder_client_factory(folder))
    stored = read_folder_hash(spark, folder)
    assert stored.count() == counts.count()
    assert sorted(r.value for r in stored.collect()) == sorted(str(r.n) for r in counts.collect())


def test_redis_factory_reports_missing_package():
    import importlib.util

    from rillet.sinks.keyvalue import redis_client_factory
    if importlib.util.find_spec("redis") is None:
        with pytest.raises(RuntimeError, match="redis"):
            redis_client_factory("localhost")
    else:
        assert callable(redis_client_factory("localhost"))


def test_http_location_client_with_fake_service(spark):
    import io
    import json

    import pandas as pd

    from rillet.functions.udfs import HttpLocationClient, enrich_distinct

    class Reply(io.BytesIO):
        status = 200

    def fake_open(url, timeout):
        # Made-up service replies for the test; one address fails.
        if url.endswith("10.0.0.9"):
            raise TimeoutError("no reply")
        return Reply(json.dumps({"province": "P-" + url.rsplit("=", 1)[1], "city": None}).encode())

    def factory():
        return HttpLocationClient("http://geo.invalid/lookup?ip={ip}", opener=fake_open)

    def lookup(client, ips):
        found = client.locate(ips)
        return pd.DataFrame({"ip": ips.to_numpy(), "province": found["province"], "city": found["city"]})

    facts = spark.createDataFrame([(1, "10.0.0.1"), (2, "10.0.0.1"), (3, "10.0.0.9"), (4, None)], "id long, ip string")
    got = enrich_distinct(facts, "ip", factory, lookup, "ip string, province string, city string")
    assert sorted((r.id, r.province) for r in got.collect()) == [(1, "P-10.0.0.1"), (2, "P-10.0.0.1"), (3, None), (4, None)]


def test_folder_hash_skips_cut_off_lines(spark):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), f"cut-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.jsonl"), "w") as out:
        out.write('{"hash": "h", "field": "f", "value": "1", "stamp": 1}\n{"hash": "h", "fie')
    with open(os.path.join(folder, "b.jsonl"), "w") as out:
        out.write('{"hash": "h", "field": "f", "value": "1", "stamp": 2}\n{"hash": "h", "field": "g", "value": "7", "stamp": 2}\n')
    stored = sorted(tuple(r) for r in read_folder_hash(spark, folder).collect())
    assert stored == [("h", "f", "1"), ("h", "g", "7")]
