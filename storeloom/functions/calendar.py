"""Calendar buckets that do not depend on the session time zone.

Every bucket is computed from the instant's epoch seconds, so a job gives the
same months and days whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar day of a timestamp in ``zone`` (an offset such as ``+05:00`` or a region id)."""
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / SECONDS_PER_DAY).cast("int"))


def month_start(ts: Column | str, zone: str | None = None) -> Column:
    """First day of the calendar month of a timestamp, UTC unless ``zone`` is given."""
    day = utc_date(ts) if zone is None else local_date(ts, zone)
    return F.trunc(day, "month")


def week_start(ts: Column | str) -> Column:
    """Monday of the UTC calendar week of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months between two month-start dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("bigint").cast("string"), 2, "0")


def utc_text(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` of a timestamp in UTC, fraction dropped."""
    secs = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    of_day = secs - F.floor(secs / SECONDS_PER_DAY) * SECONDS_PER_DAY
    clock = F.concat_ws(":", _two_digits(F.floor(of_day / 3600)), _two_digits(F.floor(of_day % 3600 / 60)),
                        _two_digits(of_day % 60))
    return F.when(secs.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock))
