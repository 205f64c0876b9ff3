"""Time columns: day and hour of epoch milliseconds, dates of requests.

Day and hour are computed from the epoch value itself, so they never depend
on the session time zone: epoch milliseconds become a UTC wall-clock
``TIMESTAMP_NTZ``, optionally shifted to a named zone, and the date and hour
are read off that wall clock without passing through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# A request date: four, two and two digits with hyphens, nothing else.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_wallclock_ms(epoch_ms: Column) -> Column:
    """Epoch milliseconds as the UTC wall-clock time (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_EPOCH_NTZ))


def utc_wallclock(ts: Column) -> Column:
    """A ``TIMESTAMP`` instant as its UTC wall-clock time, to the microsecond."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def local_wallclock_ms(epoch_ms: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds as wall-clock time in ``zone`` (an IANA name)."""
    utc = utc_wallclock_ms(epoch_ms)
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def day_of(wallclock: Column) -> Column:
    """``yyyy-MM-dd`` of a wall-clock ``TIMESTAMP_NTZ``.

    Taken as a date, not through ``date_format``, which would pass the
    value through the session zone and shift times that fall in that
    zone's daylight-saving gap.
    """
    return F.to_date(wallclock).cast("string")


def hour_of(wallclock: Column) -> Column:
    """Two-digit hour of a wall-clock ``TIMESTAMP_NTZ``, zone-free."""
    return F.lpad(F.hour(wallclock).cast("string"), 2, "0")


def utc_day_ms(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of epoch milliseconds."""
    return day_of(utc_wallclock_ms(epoch_ms))


def utc_day(ts: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of a ``TIMESTAMP``."""
    return day_of(utc_wallclock(ts))


def valid_date(text: Column) -> Column:
    """True only for an exact ``yyyy-MM-dd`` that names a real calendar day."""
    parsed = F.try_to_date(text, DAY_FORMAT)
    # Spark's proleptic calendar has a year 0; the Gregorian calendar does not.
    return (F.coalesce(text.rlike(_ISO_DATE), F.lit(False))
            & parsed.isNotNull()
            & (F.year(parsed) >= 1)
            & (parsed.cast("string") == text))


def previous_day(text: Column) -> Column:
    """The calendar day before a valid ``yyyy-MM-dd`` text, else null."""
    return F.when(valid_date(text), F.date_sub(F.try_to_date(text, DAY_FORMAT), 1).cast("string"))


def next_day(day_text: Column) -> Column:
    return F.date_add(F.to_date(day_text, DAY_FORMAT), 1).cast("string")


def day_before(day_text: Column) -> Column:
    return F.date_sub(F.to_date(day_text, DAY_FORMAT), 1).cast("string")


def days_between(later_day: Column, earlier_day: Column) -> Column:
    return F.datediff(F.to_date(later_day, DAY_FORMAT), F.to_date(earlier_day, DAY_FORMAT))
