"""Time literals that do not depend on the session time zone.

Trip times are wall-clock ``timestamp_ntz`` values; the load time is an instant.
A naive Python datetime would become a zoned literal, so both are built here
explicitly.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from text 'YYYY-MM-DD HH:MM:SS' or a naive datetime."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("wall-clock times carry no time zone")
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def instant_literal(value) -> Column:
    """A ``timestamp`` (instant) literal; naive datetimes and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = (value - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
