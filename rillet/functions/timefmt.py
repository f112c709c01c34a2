"""Event-time conversions as Column expressions (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in quote times, with their capitalisation.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MONTH_NAME_TIME = r"^([0-9]{2})-(" + "|".join(MONTH_ABBREVIATIONS) + r")-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_LOCAL_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_EPOCH_NTZ = "1970-01-01 00:00:00"
YEARS_1_TO_9999_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def possible_millis(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds within the years 1 to 9999; null for all others, which no timestamp can show."""
    ms = _col(epoch_ms)
    return F.when(ms.between(*YEARS_1_TO_9999_MS), ms)


def millis_to_ts(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(possible_millis(epoch_ms))


def wall_clock(epoch_us: Column, zone: str = "UTC") -> Column:
    """Wall-clock time (``timestamp_ntz``) of an epoch-microsecond instant in ``zone``.

    Built with zone-free arithmetic, so formatting it does not depend on the
    session time zone.
    """
    seconds = (epoch_us.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_instant(ts: Column | str, pattern: str, zone: str = "UTC") -> Column:
    """Text of a timestamp's wall-clock time in ``zone`` (independent of the session zone)."""
    return F.date_format(wall_clock(F.unix_micros(_col(ts)), zone), pattern)


def day_hour(epoch_ms: Column | str, zone: str = "UTC") -> tuple[Column, Column]:
    """Partition strings ``yyyyMMdd`` and ``HH`` of an epoch-ms time in ``zone``; null for a missing or impossible time."""
    local = wall_clock(possible_millis(epoch_ms) * 1000, zone)
    return F.date_format(local, "yyyyMMdd"), F.date_format(local, "HH")


def _parts(text: Column, pattern: str, count: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i) for i in range(1, count + 1)]


def parse_local_time_ms(text: Column | str, zone: str) -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone``; month and day may be one digit.

    Null when the text is null, does not parse, or names an impossible date.
    """
    text = _col(text)
    y, mo, d, h, mi, s = [p.try_cast("int") for p in _parts(text, _LOCAL_TIME, 6)]
    instant = F.try_make_timestamp(y, mo, d, h, mi, s.try_cast("decimal(8,6)"), F.lit(zone))
    return F.when(text.rlike(_LOCAL_TIME), F.unix_millis(instant))


def parse_month_name_time(text: Column | str) -> Column:
    """Timestamp (UTC) of ``dd-MMM-yy HH:mm:ss`` text such as ``04-Mar-26 09:17:00``.

    ``yy`` means 20yy; the month must be an English abbreviation written as in
    ``MONTH_ABBREVIATIONS``.  Anything else, or an impossible date, gives null.
    """
    text = _col(text)
    d, mon, yy, h, mi, s = _parts(text, _MONTH_NAME_TIME, 6)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon).cast("int")
    instant = F.try_make_timestamp(F.lit(2000) + yy.try_cast("int"), month, d.try_cast("int"), h.try_cast("int"),
                                   mi.try_cast("int"), s.try_cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(_MONTH_NAME_TIME), instant)


def shift_hours(ts: Column | str, hours: int) -> Column:
    """Add a fixed number of hours, with no zone or daylight-saving rules."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))
