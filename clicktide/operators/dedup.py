"""Removal of redelivered rows, keeping the first arrival of each.

Implemented as an aggregation with ``min(struct(arrival, tiebreak, ...))`` per
identity, not a window: Spark combines copies map-side (partial aggregation),
so even an identity with a third of all rows costs one row per task in the
shuffle. ``groupBy`` treats nulls as equal, which is the identity rule wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST = "_first"


def first_arrival(
    df: DataFrame, identity: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per ``identity``: the one smallest by ``order``, all columns unchanged."""
    rest = [c for c in df.columns if c not in identity and c not in order]
    picked = df.groupBy(*identity).agg(F.min(F.struct(*order, *rest)).alias(FIRST))
    return picked.select(*identity, *[F.col(f"{FIRST}.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )
