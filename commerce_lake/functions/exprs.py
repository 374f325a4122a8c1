"""Column expressions with exact, session-independent semantics.

Spark's decimal division keeps a bounded number of places and rounds before a
later ``round`` does, so a mean of 1.0049999 can come out as 1.01. The ratio
helper here works on unscaled integers instead and rounds once, half away from
zero. Date and hour helpers work on epoch microseconds, so they give the same
answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value: date | datetime) -> datetime:
    """An aware datetime: midnight UTC of a date, or the datetime (naive means UTC)."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)


def as_date(value: date | datetime) -> date:
    if isinstance(value, datetime):
        return as_timestamp(value).astimezone(timezone.utc).date()
    return value


def ts_lit(value: date | datetime) -> Column:
    """A timestamp literal, exact to the microsecond and independent of the session zone."""
    micros = (as_timestamp(value) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def from_micros(micros: int) -> datetime:
    """An aware UTC datetime from epoch microseconds (as ``unix_micros`` gives)."""
    return _EPOCH + timedelta(microseconds=micros)


def date_lit(value: date | datetime) -> Column:
    return F.date_from_unix_date(F.lit((as_date(value) - _EPOCH.date()).days))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def _unscaled(c: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as an exact integer, decimal(38,0)."""
    if scale == 0:
        return col(c).cast("decimal(38,0)")
    return (col(c).cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def exact_ratio(
    num: Column | str,
    den: Column | str,
    num_scale: int,
    den_scale: int,
    places: int,
    factor: int = 1,
) -> Column:
    """round(num / den * factor, places), half away from zero, as decimal(18, places).

    ``num`` and ``den`` are decimals (or integers, scale 0) with the given number of
    places. The quotient is formed on unscaled integers and rounded exactly once:
    sign * floor((2|p| + |d|) / (2|d|)). Null when ``den`` is 0 or either side is null.
    """
    p = (_unscaled(num, num_scale) * F.lit(factor * 10 ** (places + den_scale))).cast(
        "decimal(38,0)"
    )
    d = (_unscaled(den, den_scale) * F.lit(10**num_scale)).cast("decimal(38,0)")
    ad = F.abs(d)
    twice = (F.abs(p) * 2 + ad).cast("decimal(38,0)")
    step = (ad * 2).cast("decimal(38,0)")
    quotient = ((twice - F.pmod(twice, step)) / step).cast("decimal(38,0)")
    signed = (F.signum(p) * F.signum(d)).cast("decimal(38,0)") * quotient
    out = (signed / F.lit(10**places)).cast(f"decimal(18,{places})")
    return F.when(ad == 0, F.lit(None).cast(f"decimal(18,{places})")).otherwise(out)


def elapsed_micros(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in microseconds (bigint)."""
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def micros_to_hours(micros: Column, places: int) -> Column:
    """Microseconds to hours, rounded half away from zero to ``places``."""
    return exact_ratio(micros, F.lit(MICROS_PER_HOUR), 0, 0, places)


def micros_to_seconds(micros: Column) -> Column:
    """Microseconds to whole seconds, rounded half away from zero, as bigint."""
    return exact_ratio(micros, F.lit(1_000_000), 0, 0, 0).cast("bigint")
