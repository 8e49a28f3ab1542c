"""Prefix computations over arrival order, without a single-partition window.

Late-data analyses need, for every row, something about all rows that arrived
before it: the newest event time seen (the watermark), its position in arrival
order, or a running count per key. A window ordered over the whole table would
move every row into one task. Instead the rows are range-partitioned on the
arrival order into ``buckets`` of equal size (the order key is unique, so even
a burst where a third of all rows share one arrival second is split evenly):

1. per bucket, a small aggregate (max, count) - one row per bucket, or per
   bucket and key;
2. an exclusive prefix of those aggregates across buckets, over at most
   ``buckets`` rows (times the key count for keyed prefixes);
3. inside each bucket, an ordinary window partitioned by the bucket, combined
   with the prefix of the earlier buckets.

The per-bucket table has one row per bucket, so its broadcast is bounded by
the bucket count, not by the data.

Steps 1 and 3 must see the same buckets. Two range shuffles of the same rows
may sample different bounds, so the bucketed rows are checkpointed once into
the cluster's checkpoint folder; both steps read that copy, and a lost
executor re-reads it instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.session import ensure_checkpoint_dir

BUCKET = "_arrival_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_arrival_buckets(
    df: DataFrame, order: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Add ``_arrival_bucket``: contiguous, ordered slices of the arrival order.

    The result is checkpointed (eagerly), so every later use sees the same buckets.
    """
    n = _bucket_count(df, buckets)
    ensure_checkpoint_dir(df.sparkSession)
    bucketed = df.repartitionByRange(n, *order).withColumn(BUCKET, F.spark_partition_id())
    return bucketed.checkpoint(eager=True)


def _before(order: Sequence[str], *partition: str) -> Window:
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_prior_max(
    df: DataFrame,
    value: Column,
    order: Sequence[str],
    out_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``: max of ``value`` over all rows strictly earlier in ``order``.

    Null for the first row. ``order`` must be a unique key of the rows.
    """
    b = with_arrival_buckets(df.withColumn("_v", value), order, buckets)
    per_bucket = b.groupBy(BUCKET).agg(F.max("_v").alias("_bucket_max"))
    earlier = per_bucket.select(
        BUCKET, F.max("_bucket_max").over(_before([BUCKET])).alias("_earlier_max")
    )
    within = b.withColumn("_within_max", F.max("_v").over(_before(order, BUCKET)))
    return (
        within.join(F.broadcast(earlier), BUCKET)
        .withColumn(out_col, F.greatest("_within_max", "_earlier_max"))
        .drop("_v", "_within_max", "_earlier_max", BUCKET)
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``: rows with the same ``keys`` up to and including this one in ``order``.

    With no keys this is the row's 1-based position in arrival order.
    """
    b = with_arrival_buckets(df, order, buckets)
    per_bucket = b.groupBy(BUCKET, *keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    earlier = per_bucket.select(
        BUCKET,
        *keys,
        F.coalesce(F.sum("_bucket_rows").over(_before([BUCKET], *keys)), F.lit(0)).alias(
            "_earlier_rows"
        ),
    )
    within = b.withColumn(
        "_within_rank",
        F.row_number().over(Window.partitionBy(BUCKET, *keys).orderBy(*order)),
    )
    return (
        within.join(earlier, [BUCKET, *keys])
        .withColumn(out_col, (F.col("_earlier_rows") + F.col("_within_rank")).cast("bigint"))
        .drop("_within_rank", "_earlier_rows", BUCKET)
    )


def with_arrival_prefix(
    df: DataFrame,
    order: Sequence[str],
    value: Column,
    max_col: str,
    rank_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add both the prior max of ``value`` and the 1-based arrival position, in one pass."""
    b = with_arrival_buckets(df.withColumn("_v", value), order, buckets)
    per_bucket = b.groupBy(BUCKET).agg(
        F.max("_v").alias("_bucket_max"), F.count(F.lit(1)).alias("_bucket_rows")
    )
    earlier = per_bucket.select(
        BUCKET,
        F.max("_bucket_max").over(_before([BUCKET])).alias("_earlier_max"),
        F.coalesce(F.sum("_bucket_rows").over(_before([BUCKET])), F.lit(0)).alias("_earlier_rows"),
    )
    inside = Window.partitionBy(BUCKET).orderBy(*order)
    within = b.withColumn("_within_max", F.max("_v").over(_before(order, BUCKET))).withColumn(
        "_within_rank", F.row_number().over(inside)
    )
    return (
        within.join(F.broadcast(earlier), BUCKET)
        .withColumn(max_col, F.greatest("_within_max", "_earlier_max"))
        .withColumn(rank_col, (F.col("_earlier_rows") + F.col("_within_rank")).cast("bigint"))
        .drop("_v", "_within_max", "_earlier_max", "_within_rank", "_earlier_rows", BUCKET)
    )
