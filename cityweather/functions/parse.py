"""Parsing of the raw text columns a station feed and a place list ship with.

All parsers are lenient: text that does not fit gives null, never an error,
whatever the session's ANSI setting. They are plain Column expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with hyphens, one- or two-digit month and day, then optionally
# a space or 'T' and a time of day, which may state an offset and is ignored; group 1 is the day part
_DATE_RE = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
# a finite decimal number (optional sign, digits with an optional fraction),
# with surrounding white space
_DECIMAL_RE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# one or more ASCII digits, with surrounding white space
_DIGITS_RE = r"^\s*[0-9]+\s*$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_date_text(c: Column | str) -> Column:
    """Parse a day written as ``YYYY-M-D``, optionally followed by a time.

    ``2021-3-4`` and ``2021-03-04 00:00:00`` both give 2021-03-04; slashes,
    words, also behind a day, empty text and impossible days such as ``2021-02-30`` give null.
    """
    # one regex isolates the day part; a strict parser rejects impossible days
    return F.try_to_date(F.regexp_extract(_col(c), _DATE_RE, 1), "yyyy-M-d")


def parse_measure(c: Column | str) -> Column:
    """A measure as double when its trimmed text is a finite decimal number.

    Empty text, null, the codes ``M``, ``T`` and ``<31`` and ``NaN`` give null.
    The cast itself ignores surrounding white space.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_RE), c.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """A whole count (such as a population) as bigint when its trimmed text is digits.

    Leading zeros are allowed (``02500`` is 2500); ``12000.0``, ``n/a``, empty
    text and null give null.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS_RE), c.try_cast("bigint"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
