"""Per-folder event-time windows, computed incrementally one micro-batch at a time.

A feed arrives as hour folders, in name order. The lateness rule of the jobs
is stated per folder: the watermark a folder meets is the newest event second
over all accepted rows of earlier folders. Spark's built-in watermark advances
once per micro-batch, so it reproduces that rule only when every micro-batch
holds exactly one folder - a backlog of N folders then needs N micro-batches.

Here the newest event of every folder seen so far is kept, across micro-batches.
A folder's watermark is the maximum over the folders with a smaller name (a
table with one row per folder). A row then counts in window ``e`` only if ``e``
is past its folder's cut-off. The result is the same for any grouping of files
and folders into micro-batches, as long as folders arrive in name order.

The newest folder may still receive files, which meet the watermark of the
folders before it. So that watermark decides which windows are final.

Counts are kept only while a window can still change ("open" windows) as a
snapshot per batch; windows the watermark has passed are final, emitted once
and dropped from the snapshot. Sliding windows are kept as runs: how many rows
of a key count in all windows from one to another. There are never more runs
than rows, however many windows a row lies in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.streaming.sinks import latest_before, write_snapshot

FOLDER_MARK = "_folder_mark"


@dataclass(frozen=True)
class Marks:
    """``by_folder`` (folder, ``_folder_mark``), and the settled watermark after a micro-batch.

    The settled watermark is that of the newest folder: no later row meets an older one. None until a second folder
    has been seen. The newest event before and after it tells which windows can be published, though late rows may
    still revise them.
    """

    by_folder: DataFrame
    after: int | None
    newest_after: int | None
    earlier: DataFrame

    @property
    def newest_before(self) -> int | None:
        """Read from the earlier snapshot only by the jobs that publish windows before they are final."""
        return newest_event(self.earlier)


def _exclusive_marks(newest: DataFrame, folder: str) -> DataFrame:
    """``folder, _folder_mark``: newest event second over folders with a smaller name (null for the first)."""
    earlier = Window.orderBy(folder).rowsBetween(Window.unboundedPreceding, -1)
    return newest.select(folder, "max_event", F.max("max_event").over(earlier).alias(FOLDER_MARK))


def settled_marks(newest: DataFrame, folder: str) -> tuple[int | None, int | None]:
    """The watermark that every row still to come has at least, and the newest event second of all folders."""
    last = _exclusive_marks(newest, folder).orderBy(F.desc(folder)).first()
    if last is None:
        return None, None
    return last[FOLDER_MARK], max((t for t in (last[FOLDER_MARK], last["max_event"]) if t is not None), default=None)


def newest_event(newest: DataFrame) -> int | None:
    """The newest event second of all folders."""
    return newest.agg(F.max("max_event")).first()[0]


def advance_marks(rows: DataFrame, table: str, folder: str, t: Column, batch_id: int) -> Marks:
    """Add a micro-batch's newest event per folder to those of earlier ones, and store them under its batch id.

    A replayed batch reads the same earlier snapshot and writes the same rows again.
    """
    spark, kind = rows.sparkSession, rows.schema[folder].dataType
    schema = marks_schema(folder, kind)
    earlier = latest_before(spark, table, batch_id, schema)
    mine = rows.groupBy(folder).agg(F.max(t).cast("bigint").alias("max_event"))
    merged = earlier.unionByName(mine).groupBy(folder).agg(F.max("max_event").alias("max_event"))
    write_snapshot(merged.coalesce(1), table, batch_id)
    now = latest_before(spark, table, batch_id + 1, schema)
    return Marks(_exclusive_marks(now, folder).drop("max_event"), *settled_marks(now, folder), earlier)


def marks_schema(folder: str, kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(folder, kind), T.StructField("max_event", T.LongType())])


def with_folder_marks(rows: DataFrame, folder: str, marks: Marks) -> DataFrame:
    """Attach each row's folder watermark (``_folder_mark``)."""
    return rows.join(marks.by_folder, folder)


def counted_index_range(t: Column, cutoff: Column, size: int, slide: int) -> tuple[Column, Column]:
    """First and last window index (end = index * slide) in which a row at ``t`` counts.

    The row lies in windows ``floor(t/slide)+1 .. floor(t/slide)+size/slide``
    and counts in window ``e`` only if ``e > cutoff`` (no cut-off: all).
    """
    pane = F.floor(t / F.lit(slide)).cast("bigint")
    first = pane + 1
    last = pane + F.lit(size // slide)
    lo = F.greatest(first, F.floor(cutoff / F.lit(slide)).cast("bigint") + 1)
    return F.coalesce(lo, first), last


def window_runs(
    rows: DataFrame, t: Column, cutoff: Column, keys: Sequence[str], size: int, slide: int, count_col: str = "cnt"
) -> DataFrame:
    """``keys, lo, hi, count_col``: rows per key that count in the windows with index ``lo`` to ``hi``."""
    lo, hi = counted_index_range(t, cutoff, size, slide)
    runs = rows.groupBy(*keys, lo.alias("lo"), hi.alias("hi")).agg(F.count(F.lit(1)).alias(count_col))
    return runs.where(F.col("lo") <= F.col("hi"))


def merge_runs(open_runs: DataFrame, delta: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Add this batch's runs to those of the open windows."""
    return open_runs.unionByName(delta).groupBy(*keys, "lo", "hi").agg(F.sum(count_col).cast("bigint").alias(count_col))


def split_runs(runs: DataFrame, last: int | None) -> tuple[DataFrame, DataFrame]:
    """The runs' parts up to the window with index ``last`` (None: none), and those after it."""
    if last is None:
        return runs.where(F.lit(False)), runs
    upto = runs.where(F.col("lo") <= last).withColumn("hi", F.least("hi", F.lit(last).cast("bigint")))
    return upto, runs.where(F.col("hi") > last).withColumn("lo", F.greatest("lo", F.lit(last + 1).cast("bigint")))


def merge_counts(open_counts: DataFrame, delta: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Add this batch's counts to the open windows' counts."""
    both = open_counts.select("window_end", *keys, count_col).unionByName(delta.select("window_end", *keys, count_col))
    return both.groupBy("window_end", *keys).agg(F.sum(count_col).cast("bigint").alias(count_col))


def split_closed(counts: DataFrame, close_bound_ms: int | None) -> tuple[DataFrame, DataFrame]:
    """(final, still open): windows with end at or before ``close_bound_ms`` are final."""
    if close_bound_ms is None:
        return counts.where(F.lit(False)), counts
    end = F.col("window_end")
    return counts.where(end <= F.lit(close_bound_ms)), counts.where(end > F.lit(close_bound_ms))
