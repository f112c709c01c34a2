"""App-usage reports over the raw ``app_access`` topic.

Every job reads landed (or live) Kafka records, binds the JSON leniently, and
de-duplicates records by ``(partition, offset)`` only after filtering and
pruning, so the one wide shuffle carries a few narrow columns.  Counts are of
events, not distinct users.  Grouping keys have few values, so partial
aggregation before the exchange absorbs any hot key (such as a load-test user).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.access import parse_access
from rillet.functions.timefmt import day_hour, millis_to_ts, possible_millis
from rillet.operators import ranges as range_join
from rillet.operators.sessions import gap_sessions
from rillet.operators.windows import sliding_pane_aggregate
from rillet.session import fresh_subdir
from rillet.sinks.files import write_partitioned
from rillet.sinks.jdbc import upsert
from rillet.sources.kafka import distinct_records, record_id, topic_records
from rillet.sources.tables import read_table

ACCESS_TOPIC = "app_access"
STARTUP = "startup"


def access_records(records: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Raw records of the access topic, pruned to the record key and value."""
    return topic_records(records, topic).select("topic", "partition", "offset", "value")


def access_events(records: DataFrame, fields: list[str], keep_bad: bool = False,
                  with_id: bool = False, event_filter=None) -> DataFrame:
    """Distinct access records bound to typed ``fields``.

    ``event_filter`` (a Column over the typed fields) is applied before the
    de-duplicating shuffle so that only wanted rows cross the network.
    """
    parsed = parse_access(access_records(records), fields)
    if not keep_bad:
        parsed = parsed.filter("ok")
    if event_filter is not None:
        parsed = parsed.filter(event_filter)
    cols = (["topic"] if with_id else []) + ["partition", "offset"] + (["ok"] if keep_bad else []) + fields
    # Landed copies are whole duplicates, so their projected rows are equal too:
    # a plain distinct (hash aggregate on all columns) drops them.
    deduped = parsed.select(*cols).distinct()
    if with_id:
        deduped = deduped.select(record_id().alias("id"), *deduped.columns)
    return deduped


def _kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kafka_records")


# ---------------------------------------------------------------- counts


def count_startups(records: DataFrame, keys: list[str]) -> DataFrame:
    """Startup events (event exactly ``startup``) counted per ``keys``."""
    events = access_events(records, ["event"] + [k for k in keys if k != "event"],
                           event_filter=F.col("event") == STARTUP)
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def startups_by_new_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Startup events per new-user flag ``nu``."""
    return count_startups(_kafka(spark, tables_dir), ["nu"])


def startups_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Startup events per operating system (as written) and new-user flag: the flagship report."""
    return count_startups(_kafka(spark, tables_dir), ["os", "nu"])


def events_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parsed events, whatever their type, per app version and new-user flag."""
    events = access_events(_kafka(spark, tables_dir), ["version", "nu"])
    return events.groupBy("version", "nu").agg(F.count(F.lit(1)).alias("n"))


def daily_active_users(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Distinct users and events per day of event time (records without a time or user are left out).

    Distinct users are counted in two aggregation steps (day and user, then
    day), so a very active user - a load-test account - is pre-combined in
    every task instead of being collected in one place.
    """
    events = access_events(_kafka(spark, tables_dir), ["uid", "time"],
                           event_filter=possible_millis("time").isNotNull() & F.col("uid").isNotNull())
    day, _ = day_hour("time", zone)
    per_user = events.groupBy(day.alias("day"), "uid").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"), F.sum("_n").alias("events"))


def event_delay_profile(spark: SparkSession, tables_dir: str, late_after_ms: int = 60_000,
                        zone: str = "UTC") -> DataFrame:
    """Per hour of event time: events, how many landed more than ``late_after_ms`` after
    they happened, and the median and 99th-percentile delay (record time minus event time).

    Events are counted per hour and delay first; the percentiles are then exact
    (the smallest delay that so many events don't exceed) and an hour's task sees
    a row per different delay, not per event.
    """
    kafka = _kafka(spark, tables_dir)
    records = topic_records(kafka, ACCESS_TOPIC).select(
        "partition", "offset", "value", F.unix_millis("timestamp").alias("_rec_ms"))
    parsed = parse_access(records, ["time"], keep=["partition", "offset", "_rec_ms"])
    timed = parsed.filter(F.col("ok") & F.col("time").isNotNull()).select("partition", "offset", "_rec_ms", "time")
    events = timed.distinct()
    day, hour = day_hour("time", zone)
    counts = events.filter(possible_millis("time").isNotNull()).groupBy(
        day.alias("day"), hour.alias("hour"), (F.col("_rec_ms") - F.col("time")).alias("_delay")).agg(F.count("*").alias("_n"))
    order = Window.partitionBy("day", "hour")
    ranked = counts.withColumn("_upto", F.sum("_n").over(order.orderBy("_delay"))).withColumn("_all", F.sum("_n").over(order))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("_delay")))

    return ranked.groupBy("day", "hour").agg(
        F.sum("_n").alias("events"),
        F.sum(F.when(F.col("_delay") > late_after_ms, F.col("_n")).otherwise(0)).alias("late"),
        percentile(50).alias("p50_delay_ms"), percentile(99).alias("p99_delay_ms"))


def session_gap_by_user(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's sessions of app events: a session ends when nothing happens for ``gap_seconds``."""
    events = access_events(_kafka(spark, tables_dir), ["uid", "time", "event"],
                           event_filter=F.col("uid").isNotNull() & possible_millis("time").isNotNull())
    timed = events.select("uid", "event", millis_to_ts("time").alias("ts"))
    return gap_sessions(timed, "ts", gap_seconds, ["uid"], kind="event").select(
        "uid", "session_start", "session_end", F.col("n").alias("events"), F.col("kinds").alias("event_types"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product category, the users who browsed, then clicked, then paid.

    A user counts for a step only with an event at or after one that reached the
    step before.  Sending an event again changes nothing, so events are reduced to
    distinct (user, category, event, time) at once.  The first browse and the last
    pay of a user enclose the clicks that lead to a purchase.
    """
    wanted = F.col("event").isin("browse", "click", "pay") & F.col("uid").isNotNull() & F.col("time").isNotNull()
    parsed = parse_access(access_records(_kafka(spark, tables_dir)), ["uid", "event", "time", "product"])
    events = parsed.filter(F.col("ok") & wanted & F.col("product.category").isNotNull()).select(
        "uid", F.col("product.category").alias("category"), "event", "time").distinct()
    user = ["uid", "category"]

    def time_of(event: str) -> Column:
        return F.when(F.col("event") == event, F.col("time"))

    bounds = events.groupBy(*user).agg(F.min(time_of("browse")).alias("_browse"), F.max(time_of("pay")).alias("_pay"))
    click = time_of("click")
    steps = events.join(bounds, user).groupBy(*user).agg(
        F.max(F.col("_browse").isNotNull()).alias("_1"),
        F.max(F.coalesce(click >= F.col("_browse"), F.lit(False))).alias("_2"),
        F.max(F.coalesce(click.between(F.col("_browse"), F.col("_pay")), F.lit(False))).alias("_3"))
    return steps.groupBy("category").agg(
        F.count_if("_1").alias("browsed"), F.count_if("_2").alias("clicked"), F.count_if("_3").alias("paid"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first-use day (UTC) came back so many days later.

    Events are reduced to distinct (user, day) before anything is compared, so
    a very active user is a row per day.
    """
    parsed = parse_access(access_records(_kafka(spark, tables_dir)), ["uid", "time"])
    days = parsed.filter(F.col("ok") & F.col("uid").isNotNull() & possible_millis("time").isNotNull()).select(
        "uid", F.date_from_unix_date(F.floor(F.col("time") / F.lit(86_400_000)).cast("int")).alias("day")).distinct()
    dated = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("uid")))
    counts = dated.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("rate", F.col("users") / F.col("cohort_size"))


# ---------------------------------------------------------------- parsing


def access_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct access record with ``status`` ok/bad and its typed fields (null when bad)."""
    events = access_events(_kafka(spark, tables_dir), ["uid", "os", "event", "nu", "time"],
                           keep_bad=True, with_id=True)
    return events.select(
        "id", F.when(F.col("ok"), "ok").otherwise("bad").alias("status"),
        "uid", "os", "event", "nu", "time")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Distinct access records that do not parse, with their raw bytes, for a quarantine table."""
    parsed = parse_access(access_records(records), [], keep=["topic", "partition", "offset", "value"])
    bad = distinct_records(parsed.filter(~F.col("ok")).drop("ok"))
    return bad.select(record_id().alias("id"), "value")


def access_day_hour(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Parsed events with ``day`` (yyyyMMdd) and ``hour`` (HH) of their event time in ``zone``."""
    events = access_events(_kafka(spark, tables_dir), ["time"], with_id=True)
    day, hour = day_hour("time", zone)
    return events.select("id", "time", day.alias("day"), hour.alias("hour"))


def extract_fields(records: DataFrame) -> DataFrame:
    """Pick, rename and cast named fields of access records; fails the job on a record that is not a JSON object."""
    events = access_events(records, ["uid", "event", "time", "product"], keep_bad=True, with_id=True)
    guarded = events.withColumn(
        "ok", F.when(F.col("ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("record is not a JSON object: "), F.col("id")))))
    return guarded.select(
        "id", F.col("uid").alias("user_id"), F.col("event").alias("event_type"),
        F.col("time").alias("event_ms"), F.col("product.category").alias("category"),
        F.col("product.name").alias("product_name"))


# ---------------------------------------------------------------- geo


def access_ip_places(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``id, ip, province, city`` per parsed record, placed by address range."""
    events = access_events(records, ["ip"], with_id=True).select("id", "ip")
    return range_join.ip_range_enrich(events, ranges.select("start_ip", "end_ip", "province", "city"))


def ip_range_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed access event's address placed in a province and city by the range table."""
    return access_ip_places(_kafka(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"))


def startups_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Startup events per province (placed by address, not the JSON's own field) and ``nu``."""
    startups = access_events(_kafka(spark, tables_dir), ["event", "ip", "nu"],
                             event_filter=F.col("event") == STARTUP)
    ranges = read_table(spark, tables_dir, "ip_ranges").select("start_ip", "end_ip", "province")
    placed = range_join.ip_range_enrich(startups.select("ip", "nu"), ranges, payload=("province",))
    return placed.groupBy("province", "nu").agg(F.count(F.lit(1)).alias("n"))


def province_hourly_startups(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Hourly startup counts per province and ``nu``; events without a time are dropped."""
    startups = access_events(_kafka(spark, tables_dir), ["event", "ip", "nu", "time"],
                             event_filter=(F.col("event") == STARTUP) & possible_millis("time").isNotNull())
    ranges = read_table(spark, tables_dir, "ip_ranges").select("start_ip", "end_ip", "province")
    day, hour = day_hour("time", zone)
    placed = range_join.ip_range_enrich(startups.select("ip", "nu", day.alias("day"), hour.alias("hour")),
                             ranges, payload=("province",))
    return placed.groupBy("day", "hour", "province", "nu").agg(F.count(F.lit(1)).alias("n"))


WAREHOUSE_COLUMNS = ["id", "device", "deviceType", "os", "event", "net", "channel", "uid", "nu",
                     "ip", "time", "version", "province", "city", "day", "hour", "written_ms"]


def warehouse_rows(records: DataFrame, ranges: DataFrame, zone: str = "UTC") -> DataFrame:
    """Startup events as wide warehouse rows: record id, JSON fields, day/hour, geo, load time."""
    fields = ["device", "deviceType", "os", "event", "net", "channel", "uid", "nu", "ip", "time", "version"]
    startups = access_events(records, fields, with_id=True, event_filter=F.col("event") == STARTUP)
    day, hour = day_hour("time", zone)
    dated = startups.select("id", *fields, day.alias("day"), hour.alias("hour"))
    placed = range_join.ip_range_enrich(dated, ranges.select("start_ip", "end_ip", "province", "city"))
    return placed.withColumn("written_ms", F.unix_millis(F.current_timestamp())).select(*WAREHOUSE_COLUMNS)


def event_warehouse_load(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """The rows the warehouse load appends: one per startup record id."""
    return warehouse_rows(_kafka(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"), zone)


# ---------------------------------------------------------------- windows


def _seconds(duration: str) -> int:
    """Whole seconds of a duration such as ``5 minutes`` or ``1 minute``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(amount) * scale


def sliding_event_count(spark: SparkSession, tables_dir: str, size: str = "5 minutes",
                        slide: str = "1 minute") -> DataFrame:
    """Events per event type in sliding event-time windows."""
    events = access_events(_kafka(spark, tables_dir), ["event", "time"],
                           event_filter=possible_millis("time").isNotNull())
    timed = events.select("event", millis_to_ts("time").alias("ts"))
    return sliding_pane_aggregate(timed, "ts", _seconds(size), _seconds(slide), ["event"])


def window_top_n(spark: SparkSession, tables_dir: str, n: int = 3, size: str = "5 minutes",
                 slide: str = "1 minute") -> DataFrame:
    """Top-``n`` products by event count per (window, event, category); non-startup events only.

    Landed copies are dropped on the record key (evenly spread, whatever the
    product mix), pane counts are combined map-side before their shuffle, so a
    hot product never sends its raw rows to one task.  Pane counts are then
    spread to the windows covering them and partitioned once on (window,
    event, category), which serves both the window counts and the ranking.
    Ties rank by product name.
    """
    size_ms, slide_ms = _seconds(size) * 1000, _seconds(slide) * 1000
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    rows = product_events(access_records(_kafka(spark, tables_dir)), ["partition", "offset"]).withColumn(
        "_pane", F.floor(F.col("time") / F.lit(slide_ms)).cast("bigint")).drop("time")
    pane_keys = ["_pane", "event", "category", "product_name"]
    panes = rows.distinct().groupBy(*pane_keys).agg(F.count(F.lit(1)).alias("_n"))
    covers = size_ms // slide_ms
    spread = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(covers - 1)))).withColumn(
        "window_start", F.timestamp_millis((F.col("_pane") - F.col("_k")) * F.lit(slide_ms)))
    counts = spread.repartition(*RANKED).groupBy(*RANKED, "product_name").agg(F.sum("_n").alias("n"))
    return top_products(counts, n).select(
        "window_start", (F.col("window_start") + F.expr(f"make_dt_interval(0, 0, 0, {size_ms // 1000})")).alias("window_end"),
        "event", "category", "product_name", "n", "rank")


# Products are ranked apart for each of these.
RANKED = ["window_start", "event", "category"]


def product_events(records: DataFrame, keep: list[str]) -> DataFrame:
    """``event, category, product_name, time`` of events that name a product and a possible time, but for startups."""
    wanted = (~F.col("event").eqNullSafe(F.lit(STARTUP)) & possible_millis("time").isNotNull()
              & F.col("product.name").isNotNull())
    parsed = parse_access(records, ["event", "time", "product"], keep)
    return parsed.filter(F.col("ok") & wanted).select(
        *keep, "event", F.col("product.category").alias("category"), F.col("product.name").alias("product_name"), "time")


def top_products(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the highest count ``n`` per window, event and category; ties rank by name."""
    order = Window.partitionBy(*RANKED).orderBy(F.col("n").desc(), F.col("product_name").asc())
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


# ---------------------------------------------------------------- deliveries


def write_quarantine(records: DataFrame, path: str, replace: bool = False) -> int:
    """Write the unparsable access records (id and raw bytes) to ``path``; returns their count.

    The count is measured by the writing pass itself (an observed metric), not
    by a second scan.  An existing ``path`` is an error unless ``replace`` asks
    for its contents to be replaced.
    """
    seen = Observation("quarantine")
    observed = quarantined_records(records).observe(seen, F.count(F.lit(1)).alias("bad"))
    observed.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return int(seen.get["bad"])


def access_quarantine_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The stored table of access records that do not parse, for repair; running it again on ``path`` replaces it."""
    path = path or fresh_subdir(spark, "quarantine")
    write_quarantine(_kafka(spark, tables_dir), path, replace=True)
    return spark.read.schema("id string, value binary").parquet(path)


def write_day_hour(events: DataFrame, path: str) -> None:
    """Write parsed events partitioned by ``day`` and ``hour``; a re-run replaces only the hours it writes."""
    write_partitioned(events, path, ["day", "hour"])


def upsert_province_counts(counts: DataFrame, options: dict, table: str) -> None:
    """Merge absolute (province, nu) counts into a keyed table; a null province matches a null province."""
    upsert(counts, options, table, ["province", "nu"])
