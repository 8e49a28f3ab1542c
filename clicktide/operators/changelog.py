"""Changelogs between two keyed tables: retractions and additions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows to retract from ``old`` and add from ``new`` so that ``old`` becomes ``new``.

    Both tables are unique on ``keys``. One full outer join on the keys (one
    shuffle): a key only in ``old``, or whose values changed, yields a
    retraction (``is_add`` false) of the old row; a key only in ``new``, or
    changed, yields an addition of the new row. Unchanged keys yield nothing.
    """
    o = old.select(*keys, F.struct(*values).alias("_old"))
    n = new.select(*keys, F.struct(*values).alias("_new"))
    return _emit_changes(o.join(n, list(keys), "full_outer"), keys, values)


def _emit_changes(paired: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """From ``keys, _old, _new`` rows: a retraction and/or an addition per changed key.

    Both come out of one pass (an array of at most two rows, exploded), so the
    input is not evaluated once per kind of change.
    """
    changed = paired.where(~F.col("_old").eqNullSafe(F.col("_new")))

    def change(side: str, is_add: bool):
        row = F.struct(*[F.col(f"{side}.{v}").alias(v) for v in values], F.lit(is_add).alias("is_add"))
        return F.when(F.col(side).isNotNull(), row)

    out = changed.select(*keys, F.explode(F.array(change("_old", False), change("_new", True))).alias("_c"))
    return out.where(F.col("_c").isNotNull()).select(*keys, *[F.col(f"_c.{v}").alias(v) for v in values], "_c.is_add")


def tagged_diff(
    both: DataFrame, tag: str, old_tag: str, new_tag: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """:func:`table_diff` of two tables stacked in one, told apart by column ``tag``.

    One aggregation per key (at most one row of each table) brings the old and
    new rows together, so the stacked input is computed once and shuffled once.
    """
    row = F.struct(*values)
    paired = both.groupBy(*keys).agg(
        F.max(F.when(F.col(tag) == F.lit(old_tag), row)).alias("_old"),
        F.max(F.when(F.col(tag) == F.lit(new_tag), row)).alias("_new"),
    )
    return _emit_changes(paired, keys, values)
