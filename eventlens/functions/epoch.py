"""Integer time arithmetic on epoch numbers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: Column | str, width: int) -> Column:
    """Largest multiple of ``width`` not above ``c`` (a true floor, also below zero)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(width).cast("long"))


def floor_div(c: Column | str, width: int) -> Column:
    """``floor(c / width)`` as a long.

    The dividend is first floored to an exact multiple of ``width``, so the
    division is exact for every value below 2^53 in magnitude (epoch
    milliseconds and feed offsets are far inside that).
    """
    return (floor_to(c, width) / F.lit(width)).cast("long")


def day_of_epoch_seconds(ts_s: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(floor_div(ts_s, 86400).cast("int"))
