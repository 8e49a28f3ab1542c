"""Allowed-lateness bookkeeping for sliding windows, in batch.

A row carries its event second ``t`` and the watermark ``wm`` it met on
arrival (the newest event second seen before it, minus the disorder bound;
null for the first row). For each of its windows with end ``e``:

* ``on_time`` - no watermark yet, or ``wm < e``: counted in the first ranking;
* ``late``    - ``e <= wm < e + lateness``: counted when the window is revised;
* ``expired`` - ``wm >= e + lateness``: lost for that window.

The windows of a row form a contiguous run of window indices, and each status
covers a contiguous sub-run, so instead of expanding every row into all its
windows the rows are counted per (key, status, first index, last index) and
those runs are summed per window with the change-point sum of
:func:`clicktide.operators.windows.run_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.windows import INDEX, run_segments, run_totals

ON_TIME = "on_time"
LATE = "late"
EXPIRED = "expired"
STATUSES = (ON_TIME, LATE, EXPIRED)


def _floor_div(x: Column, d: int) -> Column:
    return F.floor(x / F.lit(d)).cast("bigint")


def status_ranges(t: Column, wm: Column, size: int, slide: int, lateness: int) -> Column:
    """Array of ``struct(status, lo, hi)`` window-index runs for one row (possibly empty runs).

    Window index ``i`` names the window ending at ``i * slide``.
    """
    first = _floor_div(t, slide) + 1
    last = _floor_div(t, slide) + F.lit(size // slide)
    # Highest index still expired, and highest index already fired (late or expired).
    expired_hi = F.coalesce(_floor_div(wm - F.lit(lateness), slide), first - 1)
    fired_hi = F.coalesce(_floor_div(wm, slide), first - 1)
    runs = [
        (EXPIRED, first, F.least(last, expired_hi)),
        (LATE, F.greatest(first, expired_hi + 1), F.least(last, fired_hi)),
        (ON_TIME, F.greatest(first, fired_hi + 1), last),
    ]
    return F.array(*[F.struct(F.lit(s).alias("status"), lo.alias("lo"), hi.alias("hi")) for s, lo, hi in runs])


def status_runs(
    rows: DataFrame, t: Column, wm: Column, keys: Sequence[str], size: int, slide: int, lateness: int
) -> DataFrame:
    """``keys, status, lo, hi, n``: rows per key and non-empty status run."""
    runs = rows.select(*keys, F.explode(status_ranges(t, wm, size, slide, lateness)).alias("_run"))
    runs = runs.where(F.col("_run.lo") <= F.col("_run.hi"))
    return runs.groupBy(*keys, "_run.status", "_run.lo", "_run.hi").agg(F.count(F.lit(1)).alias("n"))


def window_totals(runs: DataFrame, keys: Sequence[str], values: Sequence[str], size: int, slide: int) -> DataFrame:
    """``window_end, keys, values``: sums of ``values`` over the runs covering each window."""
    totals = run_totals(runs, keys, values, size // slide)
    return totals.select((F.col(INDEX) * F.lit(slide * 1000)).alias("window_end"), *keys, *values)


def status_segments(
    rows: DataFrame,
    t: Column,
    wm: Column,
    keys: Sequence[str],
    statuses: Sequence[str],
    size: int,
    slide: int,
    lateness: int,
    count_col: str = "cnt",
) -> DataFrame:
    """Stretches of windows over which a key's count of rows with a status in ``statuses`` is constant."""
    runs = status_runs(rows, t, wm, keys, size, slide, lateness).where(F.col("status").isin(*statuses))
    # Runs are already counted per (key, status, run): a (bucket, key) group gets a bounded
    # number of change points, so one shuffle on (bucket, key) serves the sum.
    return run_segments(runs.withColumnRenamed("n", count_col), keys, [count_col], size // slide, combine=not keys)


def status_counts(
    rows: DataFrame,
    t: Column,
    wm: Column,
    keys: Sequence[str],
    statuses: Sequence[str],
    size: int,
    slide: int,
    lateness: int,
    count_col: str = "cnt",
) -> DataFrame:
    """``window_end, keys, count_col``: rows per window and key whose status is in ``statuses``."""
    runs = status_runs(rows, t, wm, keys, size, slide, lateness).where(F.col("status").isin(*statuses))
    return window_totals(runs.withColumnRenamed("n", count_col), keys, [count_col], size, slide)


def status_per_window(rows: DataFrame, t: Column, wm: Column, size: int, slide: int, lateness: int) -> DataFrame:
    """One row per input row and window: the input columns, ``window_end`` and ``status``."""
    runs = rows.select(*rows.columns, F.explode(status_ranges(t, wm, size, slide, lateness)).alias("_run"))
    runs = runs.where(F.col("_run.lo") <= F.col("_run.hi"))
    exploded = runs.select(
        *rows.columns,
        F.explode(F.sequence("_run.lo", "_run.hi")).alias("_index"),
        F.col("_run.status").alias("status"),
    )
    return exploded.select(
        *rows.columns, (F.col("_index") * F.lit(slide * 1000)).alias("window_end"), "status"
    )
