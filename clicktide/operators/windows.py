"""Keyed counts over tumbling and sliding event-time windows.

A window is named by its index ``i``: it is ``[(i - k) * slide, i * slide)``
with ``k = size / slide``, so a row at epoch second ``t`` lies in the ``k``
windows ``floor(t / slide) + 1 .. floor(t / slide) + k``.

Sliding counts never expand every row into its ``k`` windows. Rows are first
counted per slide-wide pane and key (a partial-then-final aggregation, so a hot
key is combined map-side). Each pane covers one contiguous run of window
indices, and so does every lateness status of a row (see
:mod:`clicktide.operators.lateness`). A run is turned into two change points,
``+n`` where it starts and ``-n`` after it ends; the change points are summed
per (time bucket, key, index) - again partial-then-final - and a running sum
per (time bucket, key) gives the count on each stretch of windows where it is
constant. Only those stretches are expanded to one row per window, and a ranking
expands them a batch at a time, so that it never sorts or shuffles a row per window and key.

Buckets are ``bucket_span`` window indices wide (the analyses use one window
length), so a run touches at most two buckets, and a (bucket, key) group holds
at most ``bucket_span + 1`` change points however hot the key is: no task ever
holds a key's whole history, and parallelism grows with time span and key
count alike. The keys of a bucket are dealt to SHARES tasks at most, so a ranking
gets at most so many times n candidates per window, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.functions.time import to_millis, tumbling_end, window_index
from clicktide.operators.topn import top_n

PANE = "_pane"
PANE_ROWS = "_pane_rows"
BUCKET = "_bucket"
INDEX = "_index"
AT = "_at"
UNTIL = "_until"
PRESENT = "_present"
SHARE = "_share"

#: Tasks that the keys of one bucket are dealt to.
SHARES = 8


def windows_per_row(size: int, slide: int) -> int:
    if size % slide:
        raise ValueError(f"window size {size}s must be a multiple of its slide {slide}s")
    return size // slide


def run_segments(
    runs: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    bucket_span: int,
    lo: str = "lo",
    hi: str = "hi",
    combine: bool = True,
) -> DataFrame:
    """Stretches of window indices where the per-key sums of ``values`` are constant.

    ``runs`` has one row per run of window indices ``[lo, hi]`` (inclusive)
    carrying additive ``values``. Returns ``_bucket, keys, _at, _until, values``:
    for every index ``_at <= i < _until`` the sum over the key's runs covering
    ``i`` equals ``values``. Stretches where every value is zero are left out;
    stretches never cross a bucket boundary.

    With ``combine`` the change points are summed map-side and shuffled on
    (bucket, key, index), then again on (bucket, key) for the running sum: use
    it when many runs of a key meet at one index (runs of many values counted
    under one key). Without it the points are shuffled once, on (bucket, key),
    which serves both steps; that suits runs already aggregated per key and
    run (panes, lateness runs), where a (bucket, key) group receives at most a
    few points per index. Each shuffle that leads to the running sum is on
    (bucket, share of the keys).
    """
    width = F.lit(bucket_span)
    b = F.col(BUCKET)
    per_bucket = runs.select(
        *keys,
        F.col(lo).alias(lo),
        F.col(hi).alias(hi),
        *[F.col(v) for v in values],
        F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor(F.col(hi) / width))).alias(BUCKET),
    )
    share = F.pmod(F.xxhash64(*keys), F.lit(SHARES)) if keys else F.lit(0)
    if not combine:
        per_bucket = per_bucket.withColumn(SHARE, share).repartition(BUCKET, SHARE)
    groups = [BUCKET, *keys] if combine else [BUCKET, SHARE, *keys]
    bucket_end = (b + 1) * width
    enter = F.struct(F.greatest(F.col(lo), b * width).alias(AT), *[F.col(v).alias(v) for v in values])
    leave = F.struct((F.col(hi) + 1).alias(AT), *[(-F.col(v)).alias(v) for v in values])
    points = per_bucket.select(*groups, F.explode(F.array(enter, leave)).alias("_p"))
    points = points.select(*groups, "_p.*").where(F.col(AT) < bucket_end)
    if combine:
        points = points.groupBy(BUCKET, *keys, AT).agg(*[F.sum(v).alias(v) for v in values])
        points = points.withColumn(SHARE, share).repartition(BUCKET, SHARE)
    order = Window.partitionBy(BUCKET, SHARE, *keys).orderBy(AT)
    # A range frame sums every point up to and including the index, so points
    # meeting at one index share one level; only the last of them is followed by
    # a later index, and the others give empty stretches that are dropped.
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    levels = points.select(
        BUCKET,
        *keys,
        AT,
        F.coalesce(F.lead(AT).over(order), bucket_end).alias(UNTIL),
        *[F.sum(v).over(upto).alias(v) for v in values],
    )
    nonzero = None
    for v in values:
        cond = F.col(v) != 0
        nonzero = cond if nonzero is None else nonzero | cond
    return levels.where((F.col(UNTIL) > F.col(AT)) & nonzero)


def expand_segments(segments: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per window index of every stretch: ``_index, keys, values``."""
    return segments.select(
        F.explode(F.sequence(F.col(AT), F.col(UNTIL) - 1)).alias(INDEX), *keys, *values
    )


def run_totals(
    runs: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    bucket_span: int,
    lo: str = "lo",
    hi: str = "hi",
    combine: bool = True,
) -> DataFrame:
    """``_index, keys, values``: per window index and key, the sums over covering runs (nonzero only)."""
    return expand_segments(run_segments(runs, keys, values, bucket_span, lo, hi, combine), keys, values)


def _pane_runs(panes: DataFrame, k: int, others: Sequence[str]) -> DataFrame:
    return panes.select(*others, (F.col(PANE) + 1).alias("lo"), (F.col(PANE) + k).alias("hi"))


def sliding_segments(
    df: DataFrame, seconds: Column, keys: Sequence[str], size: int, slide: int, count_col: str = "cnt"
) -> DataFrame:
    """Stretches of constant row count per key: ``_bucket, keys, _at, _until, count_col``."""
    k = windows_per_row(size, slide)
    panes = df.groupBy(window_index(seconds, slide).alias(PANE), *keys).agg(
        F.count(F.lit(1)).alias(PANE_ROWS)
    )
    segments = run_segments(_pane_runs(panes, k, [*keys, PANE_ROWS]), keys, [PANE_ROWS], k, combine=False)
    return segments.withColumnRenamed(PANE_ROWS, count_col)


def sliding_distinct_segments(
    df: DataFrame,
    seconds: Column,
    keys: Sequence[str],
    distinct_col: str,
    size: int,
    slide: int,
    distinct_name: str,
    count_col: str = "cnt",
) -> DataFrame:
    """Stretches of constant distinct and row counts per key.

    Two levels of the same change-point sum. First, per (key, value), the
    stretches of windows in which the value occurs at all, with its row count.
    Those stretches do not overlap, so second, per key, each stretch adds 1 to
    the distinct count and its row count to the total on every window it
    covers. Neither level holds a window's whole set of values in one group.
    """
    k = windows_per_row(size, slide)
    panes = df.groupBy(window_index(seconds, slide).alias(PANE), *keys, F.col(distinct_col)).agg(
        F.count(F.lit(1)).alias(PANE_ROWS)
    )
    per_value = run_segments(
        _pane_runs(panes, k, [*keys, distinct_col, PANE_ROWS]), [*keys, distinct_col], [PANE_ROWS], k,
        combine=False,
    )
    stretches = per_value.select(
        *keys, F.col(AT).alias("lo"), (F.col(UNTIL) - 1).alias("hi"), F.lit(1).cast("bigint").alias(PRESENT), PANE_ROWS
    )
    segments = run_segments(stretches, keys, [PRESENT, PANE_ROWS], k)
    return segments.withColumnRenamed(PRESENT, distinct_name).withColumnRenamed(PANE_ROWS, count_col)


def segments_to_windows(segments: DataFrame, keys: Sequence[str], values: Sequence[str], slide: int) -> DataFrame:
    """``window_end`` (epoch ms), keys and values: one row per window of every stretch."""
    rows = expand_segments(segments, keys, values)
    return rows.select(to_millis(F.col(INDEX) * F.lit(slide)).alias("window_end"), *keys, *values)


def sliding_counts(
    df: DataFrame,
    seconds: Column,
    keys: Sequence[str],
    size: int,
    slide: int,
    count_col: str = "cnt",
) -> DataFrame:
    """Rows per key in every window ``[e - size, e)``, e a multiple of ``slide``.

    Returns ``window_end`` (epoch ms), the keys and ``count_col``; only windows
    and keys with at least one row appear.
    """
    segments = sliding_segments(df, seconds, keys, size, slide, count_col)
    return segments_to_windows(segments, keys, [count_col], slide)


def sliding_distinct_counts(
    df: DataFrame,
    seconds: Column,
    keys: Sequence[str],
    distinct_col: str,
    size: int,
    slide: int,
    distinct_name: str,
    count_col: str = "cnt",
) -> DataFrame:
    """Exact distinct ``distinct_col`` and row count per key and sliding window."""
    segments = sliding_distinct_segments(df, seconds, keys, distinct_col, size, slide, distinct_name, count_col)
    return segments_to_windows(segments, keys, [distinct_name, count_col], slide)


def best_of_batch(batch: pa.RecordBatch, groups: Sequence[str], keys: Sequence[str], by: Sequence[str], n: int) -> pa.RecordBatch:
    """The first ``n`` stretches of a batch on each window and group, as rows with the window's ``_index``.

    Stretches are put in order once. A stable sort by window of the places in that order then ranks every window.
    """
    order = [(c, "descending") for c in by] + [(c, "ascending") for c in keys]
    ranked = batch.take(pc.sort_indices(batch, sort_keys=order, null_placement="at_start"))
    at, until = (ranked[c].to_numpy(zero_copy_only=False) for c in (AT, UNTIL))
    lengths = until - at
    row = np.repeat(np.arange(len(at)), lengths)
    index = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths - at, lengths)
    by_window = np.argsort(index, kind="stable")
    for column in groups:
        codes = ranked[column].dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        by_window = by_window[np.argsort(codes[row[by_window]], kind="stable")]
    row, index = row[by_window], index[by_window]
    new = np.ones(len(row), bool)
    new[1:] = index[1:] != index[:-1]
    for column in groups:
        codes = ranked[column].dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)[row]
        new[1:] |= codes[1:] != codes[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
    best = np.arange(len(row)) - first < n
    rows = ranked.drop_columns([AT, UNTIL]).take(pa.array(row[best]))
    return pa.RecordBatch.from_arrays([pa.array(index[best]), *rows.columns], [INDEX, *rows.schema.names])


def ranked_windows(
    segments: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    by: Sequence[str],
    n: int,
    slide: int,
    groups: Sequence[str] = (),
    rank_col: str = "rk",
) -> DataFrame:
    """Top ``n`` keys per window (and ``groups``) from stretches of constant counts.

    The highest ``by`` (some of ``values``) come first, and the lowest keys among equals. Stretches are expanded
    batch by batch where they are, and only the best ``n`` of a batch leave it for each window. So what is sorted
    and shuffled by window are candidates, not all windows of all keys.
    """
    columns = [*groups, *keys, *values]
    rows = segments.select(*columns, AT, UNTIL)
    output = T.StructType([T.StructField(INDEX, T.LongType()), *[rows.schema[c] for c in columns]])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield best_of_batch(batch, groups, keys, by, n)

    candidates = rows.mapInArrow(best, output).select(
        *groups, to_millis(F.col(INDEX) * F.lit(slide)).alias("window_end"), *keys, *values
    )
    # window_end leads the partition spec so the sort prefix is a distinct number per window.
    return top_n(candidates, ["window_end", *groups], [*map(F.desc, by), *map(F.asc, keys)], n, rank_col)


def tumbling_window_end(seconds: Column, size: int) -> Column:
    """``window_end`` in epoch ms of the tumbling window holding ``seconds``."""
    return to_millis(tumbling_end(seconds, size)).alias("window_end")
