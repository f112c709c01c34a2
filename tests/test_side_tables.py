"""Late rows and unparsable records are stored in tables of their own, each once."""

from rillet.plans import access_reports, spend
from rillet.session import fresh_subdir


def test_late_rows_are_stored_beside_the_main_output(spark, sf001):
    path = fresh_subdir(spark, "late")
    main = spend.late_rows_main_output(spark, sf001, path=path)
    side = spark.read.parquet(path)
    want = {r.seq for r in spend.late_rows(spark, sf001).collect() if r.status == "late"}
    got = [r.seq for r in side.collect()]
    assert want and set(got) == want and len(got) == len(want)
    assert main.count() > 0


def test_too_late_rows_are_stored(spark, sf001):
    path = fresh_subdir(spark, "too-late")
    rows = spend.allowed_lateness(spark, sf001, path=path)
    want = sorted(r.seq for r in rows.collect() if r.status == "too_late")
    assert want and sorted(r.seq for r in spark.read.parquet(path).collect()) == want


def test_a_replayed_quarantine_adds_no_row(spark, sf001):
    path = fresh_subdir(spark, "bad-records")
    once = sorted(access_reports.access_quarantine_table(spark, sf001, path).collect())
    assert once and sorted(access_reports.access_quarantine_table(spark, sf001, path).collect()) == once
