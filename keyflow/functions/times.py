"""Time expressions that do not depend on the session time zone.

Feeds carry wall-clock times without a zone, so everything stays
``timestamp_ntz``: parsing builds the value from its fields, and epoch
milliseconds are measured from the NTZ epoch, reading the time as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with two-digit fields; hours 00-23, minutes and seconds 00-59.
_DATETIME_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def parse_datetime_text(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into ``timestamp_ntz``; null unless the text is a real date.

    Other shapes (``T`` separator, slashes, one-digit fields, trailing text)
    and impossible dates such as 30 February give null.
    """
    c = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        # The pattern fixed every field's position, so plain substrings suffice.
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(_DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def seconds_since_epoch(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, read as UTC.

    Built from the fields: Spark's ``timestampdiff`` passes through the session
    zone and moves times in the hour that daylight saving skips.
    """
    c = F.col(col) if isinstance(col, str) else col
    return days_since_epoch(c) * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def time_of_seconds(col: Column | str) -> Column:
    """The ``timestamp_ntz`` that lies whole seconds after 1970-01-01 00:00:00; undoes :func:`seconds_since_epoch`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=c)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` (``timestamp_ntz``) with six decimals, whatever the session zone."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (b - a).cast("interval second").cast("decimal(18,6)")


def epoch_millis_utc(col: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, read as UTC."""
    return F.floor(seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col) * 1000).cast("bigint")


def minute_text(col: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm``; its own text is cut, as formatting would go through the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 16)


def truncate_ntz(col: Column | str, unit: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the ``'hour'`` or ``'minute'``, staying NTZ.

    Spark's ``date_trunc`` returns a zoned timestamp; this builds the value from
    the fields instead, so no session zone is involved.
    """
    c = F.col(col) if isinstance(col, str) else col
    minute = F.minute(c) if unit == "minute" else F.lit(0)
    if unit not in ("hour", "minute"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, F.lit(0))


def hours_since_epoch(col: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00:00: a cheap, order-preserving hour bucket."""
    c = F.col(col) if isinstance(col, str) else col
    return days_since_epoch(c) * 24 + F.hour(c)


def days_since_epoch(col: Column | str) -> Column:
    """Whole days since 1970-01-01: an order-preserving day bucket."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c.cast("date")).cast("bigint")
