"""Top-N rankings kept current while counts of any window may still grow.

The live ranking holds N rows per window, never the window's full key set, and
is stored as one small snapshot per batch. A batch ranks the windows anew that
its rows can lie in, and the changelog tells how their live rows change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ranking_schema(key: str, key_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("window_end", T.LongType()),
            T.StructField("rk", T.LongType()),
            T.StructField(key, key_type),
            T.StructField("cnt", T.LongType()),
        ]
    )


def revise(live: DataFrame, ranked: DataFrame, first: int, last: int) -> tuple[DataFrame, DataFrame]:
    """Put a new ranking of the windows that end from ``first`` to ``last`` (epoch ms) in place of the live one.

    Returns ``(new_live, old)``: the whole live ranking after that, and its rows that were replaced.
    """
    replaced = F.col("window_end").between(first, last)
    return live.where(~replaced).unionByName(ranked), live.where(replaced)


def changes(old: DataFrame, new: DataFrame, key: str, batch_id: int) -> DataFrame:
    """Changelog rows turning ``old`` into ``new``, retractions first.

    In each window, the rows from the highest-placed change down are retracted
    from the last rank up and then added from the first rank down, so the live
    ranks of a window are 1 to some k after every single row.

    ``change_seq`` is ``batch_id * 2**32`` plus the position within the batch,
    so it is unique and increasing across batches and stable under replay.
    The batch's changes touch at most 2 N rows per window, so numbering them in
    one ordered pass is bounded by the windows touched, not by the data.
    """
    row = ["window_end", "rk", key, "cnt"]
    both = old.select(F.lit(False).alias("is_add"), *row).unionByName(new.select(F.lit(True).alias("is_add"), *row))
    window = Window.partitionBy("window_end")
    in_both = F.count(F.lit(1)).over(Window.partitionBy(*row)) == 2
    first_change = F.min(F.when(~F.col("_same"), F.col("rk"))).over(window)
    log = both.withColumn("_same", in_both).withColumn("_from", first_change).where(F.col("rk") >= F.col("_from"))
    place = F.when(F.col("is_add"), F.col("rk")).otherwise(-F.col("rk"))
    order = F.row_number().over(Window.orderBy(F.col("is_add"), "window_end", place))
    return log.select((F.lit(batch_id).cast("bigint") * F.lit(1 << 32) + order).alias("change_seq"), "is_add", *row)
