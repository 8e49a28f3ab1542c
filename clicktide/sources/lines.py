"""Ingest of raw text lines into typed tables, with a quarantine for bad lines.

A line table has ``line_id, file_name, line_no, line``. Parsing is one
projection of column expressions (:mod:`clicktide.functions.parse`); accepted
and rejected lines come out of the same pass. In strict mode the first
rejected line fails the job from inside the executor (``raise_error``), with
no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.parse import access_tokens, behavior_fields, parse_access_line, parse_behavior_line

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
BEHAVIOR_COLUMNS = ["line_id", "user_id", "item_id", "category_id", "behavior", "ts", "event_time"]
ACCESS_COLUMNS = ["line_id", "ip", "user_id", "event_time", "method", "url"]
REJECT_COLUMNS = [*LINE_COLUMNS, "reason"]
PARSED = "_parsed"
TOKENS = "_tokens"
# Seconds from the epoch that a timestamp in microseconds can hold.
MOST_SECONDS = 9_223_372_036_854
# Source files are named <feed>/YYYYMMDD/HH/<node>; the hour folder is the arrival unit.
HOUR_FOLDER = r"^(.*/[0-9]{8}/[0-9]{2})/"


def hour_folder(file_name: Column) -> Column:
    """The hour folder (``<feed>/YYYYMMDD/HH``) a line's file belongs to."""
    return F.regexp_extract(file_name, HOUR_FOLDER, 1)


def _parsed(lines: DataFrame, parser: Column, strict: bool) -> DataFrame:
    parsed = lines.withColumn(PARSED, parser)
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("rejected line "), F.col("line_id").cast("string"), F.lit(": "), F.col(f"{PARSED}.reason"))
        )
        parsed = parsed.withColumn(
            PARSED, F.when(F.col(f"{PARSED}.reason").isNull(), F.col(PARSED)).otherwise(failure)
        )
    return parsed


def parse_behavior_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Line columns plus the parse struct (reason and typed behaviour fields)."""
    # The split is its own column, referenced by every check and field, so
    # Catalyst keeps it in one projection and each line is split once.
    staged = lines.withColumn(TOKENS, behavior_fields(F.col("line")))
    return _parsed(staged, parse_behavior_line(F.col("line"), F.col(TOKENS)), strict).drop(TOKENS)


def parse_access_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Line columns plus the parse struct (reason and typed request fields)."""
    staged = lines.withColumn(TOKENS, access_tokens(F.col("line")))
    return _parsed(staged, parse_access_line(F.col("line"), F.col(TOKENS)), strict).drop(TOKENS)


def accepted_behavior(parsed: DataFrame) -> DataFrame:
    """Typed behaviour events: line_id, user_id, item_id, category_id, behavior, ts, event_time.

    event_time is null where ts lies beyond the range of timestamps.
    """
    p = F.col(PARSED)
    return parsed.where(p["reason"].isNull()).select(
        "line_id",
        p["user_id"].alias("user_id"),
        p["item_id"].alias("item_id"),
        p["category_id"].alias("category_id"),
        p["behavior"].alias("behavior"),
        p["ts"].alias("ts"),
        F.when(F.abs(p["ts"]) <= MOST_SECONDS, F.timestamp_seconds(p["ts"])).alias("event_time"),
    )


def accepted_access(parsed: DataFrame) -> DataFrame:
    """Typed requests: line_id, ip, user_id, event_time, method, url."""
    p = F.col(PARSED)
    return parsed.where(p["reason"].isNull()).select(
        "line_id", *[p[c].alias(c) for c in ACCESS_COLUMNS[1:]]
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the line columns unchanged and the first failing reason."""
    reason = F.col(f"{PARSED}.reason")
    return parsed.where(reason.isNotNull()).select(*LINE_COLUMNS, reason.alias("reason"))


def write_ingest(parsed: DataFrame, out_dir: str, typed: DataFrame, mode: str = "errorifexists") -> None:
    """Write the typed table and the quarantine table of one parse.

    ``typed`` is ``accepted_behavior(parsed)`` or ``accepted_access(parsed)``.
    Both land under ``out_dir`` (``typed/`` and ``quarantine/``), which must not hold them yet unless ``mode`` says so.
    """
    typed.write.mode(mode).parquet(f"{out_dir}/typed")
    rejected_lines(parsed).write.mode(mode).parquet(f"{out_dir}/quarantine")
