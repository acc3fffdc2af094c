"""Time parsing and arithmetic.

Event times are stored as ``timestamp_ntz`` holding the UTC wall clock.  Text
with a UTC offset is first read as an instant (``timestamp``) in a UTC session,
then turned into wall clock, so ``2026-05-03T05:30:00+05:30`` and
``2026-05-03T00:00:00`` become the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_SECOND = 1_000_000

# Accepted request time text: a date, optionally followed by 'T' or a space and
# HH:MM[:SS[.fraction]], then an optional 'Z' or +-HH:MM offset.
ISO_REQUEST_TIME_BODY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
ISO_REQUEST_TIME = "^" + ISO_REQUEST_TIME_BODY + r"\z"


def _c(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def report_time(text) -> Column:
    """Parse report time text to UTC wall clock; text without an offset is UTC.

    Uses an ANSI cast so a value that does not parse fails the job loudly
    instead of silently turning into NULL.
    """
    return _c(text).cast("timestamp").cast("timestamp_ntz")


def request_time(text) -> Column:
    """Parse request-argument time text to UTC wall clock, NULL when it is not valid ISO 8601."""
    t = _c(text)
    # Spark reads HH:MM only without a zone suffix; spell the seconds out.
    full = F.regexp_replace(
        t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z", "$1:00$2"
    )
    return F.when(t.rlike(ISO_REQUEST_TIME), F.try_to_timestamp(full)).cast("timestamp_ntz")


def request_time_ok(text) -> Column:
    """True when the text is NULL (argument absent) or a valid ISO 8601 date or date-time."""
    t = _c(text)
    return t.isNull() | request_time(t).isNotNull()


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (timestamp_ntz values)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def hours_between(start, end) -> Column:
    """Exact fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def iso_text(ts) -> Column:
    """ISO 8601 text ``YYYY-MM-DDTHH:MM:SS`` with a fraction only when it is non-zero."""
    t = _c(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(t, "SSSSSS")
    return F.when(t.isNull(), F.lit(None)).when(frac == "000000", base).otherwise(
        F.concat(base, F.lit("."), frac)
    )
