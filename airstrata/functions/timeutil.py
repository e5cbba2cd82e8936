"""Time handling. Every time is a zone-less timestamp_ntz that holds UTC.

Keeping times zone-less makes results independent of the session time zone; the
reporting instant `as_of` is passed in explicitly instead of reading the clock inside a
query, so silver and gold of one run agree on "now".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_text(as_of: str | dt.datetime | None) -> str:
    """Normalise an as_of value to 'yyyy-MM-dd HH:mm:ss[.ffffff]' UTC text.

    None means the current UTC time. Aware datetimes are converted to UTC; naive ones
    are taken as UTC.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        return as_of
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of.isoformat(sep=" ")


def as_of_datetime(as_of: str | dt.datetime | None) -> dt.datetime:
    """as_of as a naive UTC datetime, for interval arithmetic on the driver."""
    return dt.datetime.fromisoformat(as_of_text(as_of).replace("T", " "))


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """A timestamp_ntz literal for as_of (see as_of_text)."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def shifted_literal(as_of: str | dt.datetime | None, **delta: float) -> Column:
    """as_of moved by a timedelta, e.g. shifted_literal(as_of, days=-7)."""
    moved = as_of_datetime(as_of) + dt.timedelta(**delta)
    return F.lit(moved.isoformat(sep=" ")).cast("timestamp_ntz")


#: A date with hour and minute; seconds, fraction and a zero offset may follow.
ISO_TEXT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?$"


def parse_utc(c: Column | str, what: str = "timestamp") -> Column:
    """ISO-8601 text to timestamp_ntz; a malformed value fails the job.

    Accepts 'yyyy-MM-ddTHH:mm' and 'yyyy-MM-ddTHH:mm:ss[.ffffff][+00:00]'; an offset
    is dropped, not applied. Null stays null. The failure does not depend on the
    session's ANSI setting.
    """
    c = _col(c)
    parsed = F.when(F.regexp_like(c, F.lit(ISO_TEXT)), c.try_cast("timestamp_ntz"))
    failure = F.raise_error(F.concat(F.lit(f"malformed {what} text: "), c))
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, failure.cast("timestamp_ntz"))
    )


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a timestamp_ntz."""
    return _col(c).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the UTC month of a timestamp_ntz or date."""
    return F.trunc(_col(c).cast("date"), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end."""
    return micros_between(start, end) / 3_600_000_000.0


def run_stamp(c: Column | str) -> Column:
    """Run stamp used in snapshot names: yyyyMMdd'T'HHmmss'Z'."""
    return F.date_format(_col(c), "yyyyMMdd'T'HHmmss'Z'")


def snapshot_name(slug: Column | str, run_ts: Column | str) -> Column:
    """Snapshot file name: <slug>_<run stamp>.json."""
    return F.concat(_col(slug), F.lit("_"), run_stamp(run_ts), F.lit(".json"))


def serving_time(c: Column | str) -> Column:
    """Timestamp text for published JSON: yyyy-MM-dd HH:mm:ss."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def fetch_date_from_filename(filename: Column | str) -> Column:
    """Run date from the stamp after the last underscore of the file's base name."""
    base = F.substring_index(_col(filename), "/", -1)
    stamp = F.substring_index(base, "_", -1)
    return F.to_date(F.substring(stamp, 1, 8), "yyyyMMdd")


def _half_up_div(numerator: Column, denominator: float) -> Column:
    return F.floor(numerator / denominator + 0.5)


def reading_age(ts: Column | str, as_of: str | dt.datetime | None) -> Column:
    """Freshness label of a reading: 'just now', '<m> min ago', '<h> hr ago', '<d> d ago'.

    Minutes are rounded half up first; hours come from the rounded minutes and days
    from the rounded hours, each rounded half up.
    """
    minutes = F.floor(micros_between(ts, as_of_literal(as_of)) / 60_000_000.0 + 0.5)
    hours = _half_up_div(minutes, 60.0)
    days = _half_up_div(hours, 24.0)
    return (
        F.when(minutes.isNull(), F.lit(None).cast("string"))
        .when(minutes < 1, F.lit("just now"))
        .when(minutes < 60, F.concat(minutes.cast("bigint").cast("string"), F.lit(" min ago")))
        .when(hours < 24, F.concat(hours.cast("bigint").cast("string"), F.lit(" hr ago")))
        .otherwise(F.concat(days.cast("bigint").cast("string"), F.lit(" d ago")))
    )
