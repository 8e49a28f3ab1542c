"""Top-N per group with a total order.

``row_number`` filtered by ``<= n`` is planned by Catalyst as a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps at most
``n`` rows per group before the exchange, so a group with millions of
candidates (a busy window) moves only ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_NUMBER = "_row_number"


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rk",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (no ties, no gaps).

    ``order_cols`` must make the order total (end with the key) so ranks are
    deterministic. ``rank_col`` is BIGINT.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(ROW_NUMBER, F.row_number().over(w)).where(F.col(ROW_NUMBER) <= n)
    return ranked.withColumn(rank_col, F.col(ROW_NUMBER).cast("bigint")).drop(ROW_NUMBER)
