"""Leaderboard texts: one report per window from a ranked table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.report import FOOTER, report_header, report_line


def leaderboards(ranked: DataFrame, key_col: str, label: str) -> DataFrame:
    """``window_end, report`` from rows ``window_end, rk, <key_col>, cnt``.

    Each window's lines are gathered with ``collect_list`` - a group of at most
    N ranked rows - sorted by rank and joined in order.
    """
    lines = ranked.select(
        "window_end",
        F.struct(
            F.col("rk"),
            report_line(F.col("rk"), label, F.col(key_col), F.col("cnt"), F.col("window_end")).alias(
                "text"
            ),
        ).alias("line"),
    )
    return lines.groupBy("window_end").agg(
        F.concat(
            report_header(F.col("window_end")),
            F.array_join(F.transform(F.sort_array(F.collect_list("line")), lambda s: s["text"]), ""),
            F.lit(FOOTER),
        ).alias("report")
    )
