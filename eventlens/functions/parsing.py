"""Parsing expressions for the raw feeds.

They keep the strict, position-based reading of the raw line formats:
no quoting, no trimming, fields addressed by index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits and nothing else.  ``\z``
# anchors at the true end, so a trailing newline does not slip through.
_INTEGER_TEXT = r"^-?[0-9]+\z"

# Day/month/year:hour:minute:second of web-server logs, with four- or
# two-digit years (two digits meaning 20yy).  The zone is fixed to UTC by
# appending an explicit offset, so the session time zone plays no part.
_LOG_TIME_PATTERNS = ("dd/MM/yyyy:HH:mm:ssZ", "dd/MM/yy:HH:mm:ssZ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(line: Column | str, sep: str = " ") -> Column:
    """Split on every single ``sep`` and drop trailing empty fields.

    This is the classic JVM ``String.split`` contract: ``"a b  "`` gives
    ``[a, b]``, a line made only of separators gives no fields, the empty
    line gives one empty field, and leading or doubled separators give empty
    fields.  ``sep`` must be a literal character without regex meaning.
    """
    line = _col(line)
    trimmed = F.regexp_replace(line, F.lit(f"{sep}+\\z"), F.lit(""))
    empty = F.array().cast("array<string>")
    return F.when((trimmed == F.lit("")) & (line != F.lit("")), empty).otherwise(
        F.split(trimmed, sep, -1)
    )


def strict_long(text: Column | str) -> Column:
    """``text`` as a BIGINT if it is an optional '-' and digits that fit; else null."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """``text`` as an INT if it is an optional '-' and digits that fit; else null."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def parse_log_time(text: Column | str) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` or ``dd/MM/yy:HH:mm:ss`` as a UTC instant.

    Impossible dates (31 February), hours past 23 and trailing characters give
    null; a two-digit year is read in the 2000s.
    """
    text = F.concat(_col(text), F.lit("+0000"))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in _LOG_TIME_PATTERNS])
