"""Frequent items and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, group: Column, item: Column, support: float) -> DataFrame:
    """Items with a count of at least ``support`` of their group's rows: ``grp, item, est_cnt, total_rows``.

    Counts are exact. Each task sums up its own rows first, so a frequent item costs one row per task in the
    shuffle, and memory spills rather than grows. The groups' totals come from the same counts.
    """
    if not 0 < support <= 1:
        raise ValueError("need 0 < support <= 1")
    counts = df.groupBy(group.cast("bigint").alias("grp"), item.cast("bigint").alias("item")).agg(F.count("*").alias("est_cnt"))
    totals = counts.groupBy("grp").agg(F.sum("est_cnt").alias("total_rows"))
    return counts.join(totals, "grp").where(F.col("est_cnt") >= support * F.col("total_rows")).select(
        "grp", "item", "est_cnt", "total_rows")


def approx_distinct(col: str, relative_sd: float = 0.01) -> Column:
    """HyperLogLog++ distinct estimate; ``relative_sd`` is its standard error."""
    return F.approx_count_distinct(col, rsd=relative_sd)
