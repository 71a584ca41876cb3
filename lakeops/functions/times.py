"""Time expressions for zone-less (TIMESTAMP_NTZ) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, independent of
    the session time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col.cast("timestamp_ntz"))


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime (or date), free of any time zone."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00").cast("timestamp_ntz")


_DAY_MICROS = 86_400_000_000


def event_time(col: Column) -> Column:
    """A TIMESTAMP with the same epoch microseconds as a zone-less timestamp read as
    UTC; streaming watermarks and windows need this type."""
    return F.timestamp_micros(ntz_micros(col))


def ntz_from_micros(micros: Column) -> Column:
    """The zone-less timestamp at ``micros`` microseconds after 1970-01-01 00:00."""
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    rest = (micros - days.cast("long") * F.lit(_DAY_MICROS)) / F.lit(1_000_000)
    return _epoch() + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def ntz_from_event_time(col: Column) -> Column:
    """Inverse of :func:`event_time`."""
    return ntz_from_micros(F.unix_micros(col))
