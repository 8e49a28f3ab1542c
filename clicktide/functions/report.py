"""Text layout of a leaderboard report, one text per window.

The layout: a header ``=`` x18, the window end in UTC as
``yyyy-MM-dd HH:mm:ss.S``, ``=`` x24; one line per rank
``No: <rk>\\t<label>: <key>\\tcount: <cnt>\\twindowEnd: <ms>``; a footer of
``=`` x60. Every line is followed by a blank line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.time import format_utc_millis

HEADER_LEFT = "=" * 18 + " "
HEADER_RIGHT = " " + "=" * 24 + "\n\n"
FOOTER = "=" * 60 + "\n\n"


def report_header(window_end_ms: Column) -> Column:
    return F.concat(F.lit(HEADER_LEFT), format_utc_millis(window_end_ms), F.lit(HEADER_RIGHT))


def report_line(rk: Column, label: str, key: Column, cnt: Column, window_end_ms: Column) -> Column:
    return F.concat(
        F.lit("No: "), rk.cast("string"),
        F.lit(f"\t{label}: "), key.cast("string"),
        F.lit("\tcount: "), cnt.cast("string"),
        F.lit("\twindowEnd: "), window_end_ms.cast("string"),
        F.lit("\n\n"),
    )
