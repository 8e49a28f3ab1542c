"""Zone-free event-time arithmetic on epoch numbers.

Windows are half-open ``[end - size, end)`` and aligned to the Unix epoch. A
window is named by its exclusive end. All helpers work on epoch seconds held in
BIGINT columns, so they stay inside whole-stage code generation and never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def seconds_of(ts: Column) -> Column:
    """Epoch seconds of a TIMESTAMP column (fractions dropped)."""
    return F.unix_seconds(ts)


def window_index(sec: Column, slide: int) -> Column:
    """Index of the slide-wide pane holding ``sec``: floor(sec / slide)."""
    return F.floor(sec / F.lit(slide)).cast("bigint")


def tumbling_end(sec: Column, size: int) -> Column:
    """Exclusive end, in epoch seconds, of the tumbling window holding ``sec``."""
    return (window_index(sec, size) + 1) * F.lit(size)


def to_millis(sec: Column) -> Column:
    """Epoch seconds to epoch milliseconds (BIGINT)."""
    return (sec * F.lit(1000)).cast("bigint")


def utc_day(sec: Column) -> Column:
    """The UTC calendar day of epoch seconds, as a DATE."""
    return F.date_from_unix_date(window_index(sec, DAY).cast("int"))


def utc_timestamp(sec: Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(sec)


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_utc_millis(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.S`` in UTC, independent of the session zone."""
    sec = F.floor(ms / F.lit(1000)).cast("bigint")
    sod = F.pmod(sec, F.lit(DAY))
    return F.concat(
        utc_day(sec).cast("string"),
        F.lit(" "),
        _two_digits(F.floor(sod / 3600)),
        F.lit(":"),
        _two_digits(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        _two_digits(F.pmod(sod, F.lit(60))),
        F.lit("."),
        F.floor(F.pmod(ms, F.lit(1000)) / 100).cast("string"),
    )
