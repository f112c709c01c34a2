"""Jobs over timed amounts (``spend_events``): keyed, windowed, ordered and lateness reports.

``seq`` is arrival order, ``event_ms`` event time and ``ingest_ts`` stored
processing time (so replays agree).  Names are grouped exactly as written; a
null name is one group.  Money is summed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import YEARS_1_TO_9999_MS, format_instant, millis_to_ts
from rillet.functions.timefmt import shift_hours as shift_hours_expr
from rillet.operators import aggregates as agg
from rillet.operators.aggregates import exact, exact_mean, exact_sum, exact_sum_sql
from rillet.operators.lateness import emitted_totals, on_time_window_sums, store_late, tag_lateness
from rillet.operators.sessions import gap_sessions
from rillet.operators.windows import sliding_pane_aggregate, window_aggregate
from rillet.session import fresh_subdir
from rillet.sources.tables import read_table


def spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spend_events")


def timed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend rows with an event time ``ts``; rows without one that a timestamp can show are dropped."""
    return with_time(spend(spark, tables_dir))


def with_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ts", millis_to_ts("event_ms")).filter("ts IS NOT NULL")


# ---------------------------------------------------------------- keyed


def keyed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per name, with book and event time of the name's first row."""
    return agg.keyed_sum(spend(spark, tables_dir), ["name"], "money", "seq", ["book", "event_ms"])


GROUP_SUM_SQL = f"SELECT book, {exact_sum_sql('money')} AS total, COUNT(*) AS rows FROM {{view}} GROUP BY book"


def sql_group_sum(spark: SparkSession, tables_dir: str, view: str = "spend_rows") -> DataFrame:
    """Money per book, written as SQL over a registered view."""
    spend(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(GROUP_SUM_SQL.format(view=view))


def group_sum_expressions(rows: DataFrame) -> DataFrame:
    """The same per-book totals written with table expressions."""
    return rows.groupBy("book").agg(exact_sum("money").alias("total"), F.count(F.lit(1)).alias("rows"))


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's running total of its name, in arrival order."""
    rows = spend(spark, tables_dir).select("seq", "name", "money")
    return agg.running_total(rows, ["name"], "money", "seq").select("seq", "name", "total")


def aggregate_changelog(spark: SparkSession, tables_dir: str, adds_only: bool = False) -> DataFrame:
    """Retract-and-add changes of running totals per name."""
    rows = spend(spark, tables_dir).select("seq", "name", "money")
    return agg.aggregate_changelog(rows, ["name"], "money", "seq", adds_only=adds_only)


def count_window_avg(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Mean of every ``n`` consecutive amounts of a name."""
    rows = spend(spark, tables_dir).select("seq", "name", "money")
    return agg.count_window_avg(rows, ["name"], "money", "seq", n)


# ---------------------------------------------------------------- event-time windows


def tumbling_sum(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Money per name per tumbling event-time window."""
    return window_aggregate(timed_spend(spark, tables_dir), "ts", size, ["name"],
                            [exact_sum("money").alias("total")])


def tumbling_report(spark: SparkSession, tables_dir: str, size: str = "5 seconds",
                    zone: str = "UTC") -> DataFrame:
    """``[start==>end], name==>total`` lines; total rounded to cents with two decimals."""
    rows = timed_spend(spark, tables_dir).filter(F.col("money").isNotNull() & F.col("name").isNotNull())
    sums = window_aggregate(rows, "ts", size, ["name"], [F.sum(exact("money")).alias("total")])

    def fmt(c):
        return format_instant(c, "yyyy-MM-dd HH:mm:ss", zone)

    cents = F.round(F.col("total"), 2).cast("decimal(38,2)").cast("string")
    line = F.concat(F.lit("["), fmt(F.col("window_start")), F.lit("==>"), fmt(F.col("window_end")),
                    F.lit("], "), F.col("name"), F.lit("==>"), cents)
    return sums.select(line.alias("line"))


TUMBLE_SQL = f"""
SELECT window.start AS win_start, window.end AS win_end, name, {exact_sum_sql('money')} AS moneys
FROM (SELECT name, money, timestamp_millis(CASE WHEN event_ms BETWEEN {YEARS_1_TO_9999_MS[0]} AND {YEARS_1_TO_9999_MS[1]}
                                                THEN event_ms END) AS ts FROM {{view}})
WHERE ts IS NOT NULL
GROUP BY window(ts, '{{size}}'), name
"""


def sql_tumble(spark: SparkSession, tables_dir: str, size: str = "5 seconds",
               view: str = "spend_rows") -> DataFrame:
    """Tumbling-window sums per name written as SQL text over a view."""
    spend(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(TUMBLE_SQL.format(view=view, size=size))


def tumble_expressions(rows: DataFrame, size: str = "5 seconds") -> DataFrame:
    """The same tumbling sums with table expressions."""
    out = window_aggregate(with_time(rows), "ts", size, ["name"], [exact_sum("money").alias("moneys")])
    return out.withColumnsRenamed({"window_start": "win_start", "window_end": "win_end"})


def session_sum(spark: SparkSession, tables_dir: str, gap_seconds: float = 5.0) -> DataFrame:
    """Money and rows per name per event-time session."""
    return gap_sessions(timed_spend(spark, tables_dir), "ts", gap_seconds, ["name"], "money")


def tumbling_global_stats(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per window over all rows: money total, named-row count, mean money."""
    out = window_aggregate(timed_spend(spark, tables_dir), "ts", size, [], [
        exact_sum("money").alias("moneys"), F.count("name").alias("counts"),
        exact_mean("money").alias("avgs")])
    return out.withColumnsRenamed({"window_start": "win_start", "window_end": "win_end"})


def window_max(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Largest amount per name per tumbling window."""
    return window_aggregate(timed_spend(spark, tables_dir), "ts", size, ["name"],
                            [F.max("money").alias("max_money")])


def window_avg(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Mean amount per name per tumbling window, from a mergeable (sum, count) accumulator."""
    return window_aggregate(timed_spend(spark, tables_dir), "ts", size, ["name"],
                            [exact_mean("money").alias("avg_money")])


# ---------------------------------------------------------------- processing-time windows


def ingest_tumbling(spark: SparkSession, tables_dir: str, size: str = "5 seconds",
                    keys: tuple[str, ...] = ("name",)) -> DataFrame:
    """Rows and money per name per processing-time window; over all names with ``keys=()``."""
    return window_aggregate(spend(spark, tables_dir), "ingest_ts", size, [*keys],
                            [F.count(F.lit(1)).alias("n"), exact_sum("money").alias("total")])


def ingest_sliding(spark: SparkSession, tables_dir: str, size_seconds: int = 10,
                   slide_seconds: int = 5, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows and money per sliding processing-time window (pre-aggregated panes), over all names or per ``keys``."""
    return sliding_pane_aggregate(spend(spark, tables_dir), "ingest_ts", size_seconds, slide_seconds, [*keys],
                                  sums={"total": "money"})


def ingest_session(spark: SparkSession, tables_dir: str, gap_seconds: float = 5.0) -> DataFrame:
    """Rows and money per processing-time session over all rows."""
    return gap_sessions(spend(spark, tables_dir), "ingest_ts", gap_seconds, [], "money")


def ingest_name_share(spark: SparkSession, tables_dir: str, size_seconds: int = 10,
                      slide_seconds: int = 5) -> DataFrame:
    """Each name's rows and money per sliding processing-time window, beside the total of all names."""
    named = ingest_sliding(spark, tables_dir, size_seconds, slide_seconds, keys=("name",))
    # The totals come from the same per-name counts, which are few, not from the rows again.
    every = named.groupBy("window_start").agg(F.sum("n").alias("all_n"), exact_sum("total").alias("all_total"))
    return named.join(every, "window_start").select(
        "window_start", "window_end", "name", "n", "total", "all_n", "all_total",
        (F.col("n") / F.col("all_n")).alias("share"))


# ---------------------------------------------------------------- lateness


def _stored_lateness(spark: SparkSession, tables_dir: str, size_ms: int, delay_ms: int, path: str | None) -> DataFrame:
    rows = spend(spark, tables_dir).select("seq", "name", "event_ms", "money")
    tagged = tag_lateness(rows, "seq", "event_ms", size_ms, delay_ms)
    return store_late(tagged, path or fresh_subdir(spark, "late-rows"))


def late_rows(spark: SparkSession, tables_dir: str, size_ms: int = 10_000, delay_ms: int = 5_000,
              path: str | None = None) -> DataFrame:
    """Each row's window and whether that window had closed when the row arrived.

    Late rows are stored under ``path`` too, their side table (a new folder under
    the shared one by default).
    """
    return _stored_lateness(spark, tables_dir, size_ms, delay_ms, path).select("seq", "name", "window_start", "status")


def late_rows_main_output(spark: SparkSession, tables_dir: str, size_ms: int = 10_000, delay_ms: int = 5_000,
                          path: str | None = None) -> DataFrame:
    """Money per window and name over on-time rows; late rows go to the side table, as in ``late_rows``."""
    stored = _stored_lateness(spark, tables_dir, size_ms, delay_ms, path)
    return on_time_window_sums(stored, ["name"], "money", size_ms).select("window_start", "window_end", "name", "total")


def allowed_lateness(spark: SparkSession, tables_dir: str, size_ms: int = 6_000, delay_ms: int = 2_000,
                     grace_ms: int = 3_000, path: str | None = None) -> DataFrame:
    """On time, late-but-within-grace (with the corrected window sum) or too late.

    Rows that came too late are stored under ``path``, as in ``late_rows``.
    """
    rows = spend(spark, tables_dir).select("seq", "name", "event_ms", "money")
    tagged = tag_lateness(rows, "seq", "event_ms", size_ms, delay_ms, grace_ms)
    totals = emitted_totals(tagged, ["name"], "money", "seq")
    return store_late(totals, path or fresh_subdir(spark, "late-rows")).select(
        "seq", "name", "window_start", "status", "emitted_total")


# ---------------------------------------------------------------- small transforms


def shift_hours(spark: SparkSession, tables_dir: str, hours: int = 8) -> DataFrame:
    """Processing times shifted by a fixed number of hours for local display."""
    rows = spend(spark, tables_dir).select("seq", "ingest_ts")
    return rows.withColumn("local_ts", shift_hours_expr("ingest_ts", hours))
