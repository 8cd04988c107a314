"""Time parsing and calendar arithmetic that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = r"[T ][0-9:.]+(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)$"
_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:.]+)?$"


def iso_to_utc(col: Column | str) -> Column:
    """ISO-8601 text to a UTC wall-clock ``timestamp_ntz``; NULL when unreadable.

    A trailing 'Z', +hh or +hh:mm offset is applied; text without a zone is
    already UTC, and any other ending makes it unreadable. The offset is handled explicitly so the result does not
    depend on the session time zone.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    zone = F.regexp_extract(text, _ZONE, 1)
    local = F.when(zone == "", text).otherwise(text.substr(F.lit(1), F.length(text) - F.length(zone)))
    return _shift(local, zone)


def _shift(local: Column, zone: Column) -> Column:
    ts = F.when(local.rlike(_LOCAL), local.try_cast("timestamp_ntz"))
    digits = F.regexp_replace(zone, "[^0-9]", "")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    padded = F.rpad(digits, 4, "0")
    minutes = sign * (F.substring(padded, 1, 2).cast("int") * 60 + F.substring(padded, 3, 2).cast("int"))
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def epoch_millis_to_utc(col: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    millis = c.try_cast("long")
    # Wall clock at UTC: whole seconds since the epoch plus the millisecond part.
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (millis.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,6)")))


def _wall_clock_text(col: Column | str, fraction_digits: int) -> Column:
    """yyyy-MM-dd HH:mm:ss.fff... of a ``timestamp_ntz``, fraction truncated to ``fraction_digits``.

    Casting a ``timestamp_ntz`` to text involves no time zone, unlike
    ``date_format``, which goes through the session zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("timestamp_ntz").cast("string")
    with_point = F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".")))
    return F.substring(F.rpad(with_point, 20 + fraction_digits, "0"), 1, 20 + fraction_digits)


def to_iso_utc(col: Column | str) -> Column:
    """UTC ``timestamp_ntz`` as ISO-8601 text with an explicit +00:00 offset."""
    return F.concat(F.regexp_replace(_wall_clock_text(col, 6), " ", "T"), F.lit("+00:00"))


def stamp_text(col: Column | str) -> Column:
    """Timestamp written as yyyy-MM-dd HH:mm:ss.SSS, the form hashed into snapshot ids."""
    return _wall_clock_text(col, 3)


def day_of(col: Column | str) -> Column:
    """Midnight of the calendar day, as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def calendar_days(start: Column, end: Column) -> Column:
    """Day boundaries crossed from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))
