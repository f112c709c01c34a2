"""Very small amounts, impossible times and unusual forms of numbers; the rows are made up for these tests."""

from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from rillet.functions.access import parse_access
from rillet.functions.udfs import register_avg_price
from rillet.operators.lateness import tag_lateness
from rillet.plans import access_reports, extensions, spend

ROWS = [(1, "a", "b", 10_000, 4e-11), (2, "a", "b", 10_001, 4e-11), (3, "c", "d", 2 ** 63 - 1, 1.5e-10), (4, "c", "d", 10_000, 1.5e-10),
        (5, "c", "d", 10_000, 1.5e-10)]


def test_sums_as_text_and_as_expressions_keep_small_amounts(spark):
    rows = spark.createDataFrame(ROWS, "seq long, name string, book string, event_ms long, money double")
    rows.createOrReplaceTempView("odd_amounts")
    books = {r.book: r.total for r in spark.sql(spend.GROUP_SUM_SQL.format(view="odd_amounts")).collect()}
    assert books == {r.book: r.total for r in spend.group_sum_expressions(rows).collect()} == {"b": 8e-11, "d": 4.5e-10}
    windows = {r.name: r.moneys for r in spark.sql(spend.TUMBLE_SQL.format(view="odd_amounts", size="5 seconds")).collect()}
    assert windows == {r.name: r.moneys for r in spend.tumble_expressions(rows).collect()} == {"a": 8e-11, "c": 3e-10}
    assert {r.seq for r in tag_lateness(rows, "seq", "event_ms", 5000, 0).collect()} == {1, 2, 4, 5}


def test_numbers_in_any_form(spark):
    texts = ['{"nu":1e0,"time":1.7e12}', '{"nu":"1","time":17}', '{"nu":"x","time":"17"}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string").select("id", F.encode("t", "UTF-8").alias("value"))
    got = {r.id: (r.nu, r.time) for r in parse_access(rows, ["nu", "time"], keep=["id"]).collect()}
    assert got == {0: (1, 1_700_000_000_000), 1: (1, 17), 2: (0, None)}


def test_a_filtered_time_is_converted_once(spark, tmp_path):
    # Made-up app events: one landed twice, others without a user or a usable time.
    texts = ['{"uid":"a","event":"x","time":0}', '{"uid":"a","event":"x","time":0}', '{"uid":"a","event":null,"time":1.8e6}',
             '{"uid":"a","event":"y","time":9000000}', '{"uid":null,"time":5}', '{"uid":"a","time":"5"}', '{"uid":"a","time":1.5}',
             '{"uid":"a","time":9223372036854775807}', '{"uid":"","event":"x","time":-1}', "{broken"]
    rows = spark.createDataFrame([("app_access", 0, max(i, 1), t) for i, t in enumerate(texts)],
                                 "topic string, partition int, offset bigint, t string")
    rows.select("topic", "partition", "offset", F.encode("t", "UTF-8").alias("value")).write.parquet(f"{tmp_path}/kafka_records.parquet")
    sessions = access_reports.session_gap_by_user(spark, str(tmp_path))
    got = sessions.select("uid", F.unix_millis("session_start"), F.unix_millis("session_end"), "events", "event_types").collect()
    assert sorted(map(tuple, got)) == [("", -1, 1_799_999, 1, 1), ("a", 0, 3_600_000, 2, 1), ("a", 9_000_000, 10_800_000, 1, 1)]
    plan = sessions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FLOOR(try_cast(") == 1


def test_mean_price_takes_odd_amounts_without_pandas(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    groups = {0: [None, None], 1: [nan, None, 2.0, 4.0], 2: [inf, 1.0], 3: [inf, -inf], 4: [1e16, 1.0, -1e16, 1.0], 5: [0.1] * 10, 6: [nan]}
    want = {0: "None", 1: "3.0", 2: "inf", 3: "None", 4: "0.5", 5: "0.1", 6: "None"}
    rows = spark.createDataFrame([(5000 * g, m) for g, values in groups.items() for m in values] + [(None, 1.0)], "event_ms long, money double")
    rows.repartition(3).write.parquet(f"{tmp_path}/spend_events.parquet")
    means = extensions.udaf_avg_price(spark, str(tmp_path))
    assert {r[0] // 5000: str(r[1]) for r in means.select(F.unix_millis("win_start"), "avgs").collect()} == want
    register_avg_price(spark)
    rows.createOrReplaceTempView("odd_prices")
    once = spark.sql("SELECT event_ms, avg_price(money), avg_price(CAST(event_ms AS DECIMAL(20,2))) FROM odd_prices WHERE event_ms >= 0 GROUP BY event_ms")
    assert {r[0] // 5000: (str(r[1]), r[2]) for r in once.collect()} == {g: (text, 5000.0 * g) for g, text in want.items()}
    # Groups are small, so making a pandas Series of each would cost more than its mean.
    plan = means._jdf.queryExecution().optimizedPlan().toJSON()
    assert plan.count(f'"evalType":{PythonEvalType.SQL_GROUPED_AGG_ARROW_UDF}') == 2
