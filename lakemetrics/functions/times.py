"""Time expressions that never depend on the session or machine time zone.

Calendar parts are derived from epoch milliseconds, so a job gives the same
answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Range bound: date, 'T', time, optional 1-9 digit fraction, then Z or an offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Step text: a positive count followed by a unit letter.
STEP_PATTERN = r"^(\d+)([smhd])$"
# Milliseconds per step unit letter.
STEP_UNIT_MS = {"s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    return F.unix_millis(_col(ts))


def from_epoch_ms(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp as a DATE."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_text(ts) -> Column:
    """UTC day as 'YYYY-MM-DD'."""
    return date_text(utc_day(ts))


def date_text(day) -> Column:
    d = _col(day)
    return F.concat_ws("-", *_ymd(d))


def _ymd(d: Column):
    return [
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    ]


def day_keys(day) -> list[Column]:
    """Zero-padded year, month and day folder text of a DATE."""
    y, m, d = _ymd(_col(day))
    return [y.alias("year"), m.alias("month"), d.alias("day")]


def partition_keys(ts) -> list[Column]:
    """Zero-padded year, month and day text of the UTC day of ``ts``."""
    y, m, d = _ymd(utc_day(ts))
    return [y.alias("year"), m.alias("month"), d.alias("day")]


def hhmmss(ts, offset_s=None) -> Column:
    """Hour, minute and second as six digits, in UTC or shifted by an offset."""
    ms = epoch_ms(ts)
    if offset_s is not None:
        ms = ms + _col(offset_s).cast("long") * 1000
    sec = F.pmod(F.floor(ms / 1000), F.lit(86_400))
    return F.concat(
        F.lpad((sec / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(((sec % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((sec % 60).cast("string"), 2, "0"),
    )


def slice_label(start, end, offset_s=None) -> Column:
    """``HHMMSS_HHMMSS`` of a slice; midnight is '000000'.  A slice missing
    either bound has no label (null)."""
    return F.concat(hhmmss(start, offset_s), F.lit("_"), hhmmss(end, offset_s))


def folder_day(year="year", month="month", day="day") -> Column:
    """Calendar date named by year, month and day folder text."""
    return F.make_date(
        _col(year).try_cast("int"), _col(month).try_cast("int"), _col(day).try_cast("int")
    )


def parse_rfc3339(text) -> Column:
    """Instant named by RFC 3339 text, or null when the text is not of the exact
    form or names no real instant (such as February 30)."""
    t = _col(text)
    ok = t.rlike(RFC3339_PATTERN)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(ok, parsed)


def rfc3339_offset_seconds(text) -> Column:
    """UTC offset written in RFC 3339 text, in seconds (Z is 0)."""
    t = _col(text)
    sign = F.when(F.regexp_extract(t, r"([+-])\d{2}:\d{2}$", 1) == "-", -1).otherwise(1)
    hh = F.regexp_extract(t, r"[+-](\d{2}):\d{2}$", 1)
    mm = F.regexp_extract(t, r"[+-]\d{2}:(\d{2})$", 1)
    return F.when(t.endswith("Z"), F.lit(0)).otherwise(
        sign * (hh.try_cast("int") * 3600 + mm.try_cast("int") * 60)
    )


def parse_step_ms(text, default_ms: int = MS_PER_HOUR) -> Column:
    """Step text such as '30m', '3600s', '1h' or '1d' in milliseconds; null text
    gives the default; anything else, including a zero count, gives null."""
    t = _col(text)
    count = F.regexp_extract(t, STEP_PATTERN, 1).try_cast("long")
    unit = F.regexp_extract(t, STEP_PATTERN, 2)
    unit_ms = F.create_map(*[x for k, v in STEP_UNIT_MS.items() for x in (F.lit(k), F.lit(v))])[unit]
    ms = F.try_multiply(count, unit_ms.cast("long"))
    return F.when(t.isNull(), F.lit(default_ms).cast("long")).when(
        t.rlike(STEP_PATTERN) & (count > 0), ms
    )


def to_ms(value) -> int:
    """Epoch milliseconds of a datetime, an ISO text or a number of ms."""
    if isinstance(value, (int,)):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def duration_ms(value) -> int:
    """Milliseconds of a timedelta or a number of seconds."""
    if isinstance(value, dt.timedelta):
        return int(value.total_seconds() * 1000)
    return int(value * 1000)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def to_date_of_ms(ms: int) -> dt.date:
    """UTC calendar day of an epoch-millisecond instant."""
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)).date()
