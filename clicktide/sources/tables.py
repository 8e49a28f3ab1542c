"""Loaders for the four input tables.

``user_behavior`` and ``page_requests`` are typed event feeds in arrival order;
``behavior_lines`` and ``access_lines`` are the raw text lines they come from.
Loaders only select columns, so Catalyst can prune the Parquet scan and push
filters written later by the analyses down to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import use_utc

USER_BEHAVIOR = "user_behavior"
PAGE_REQUESTS = "page_requests"
BEHAVIOR_LINES = "behavior_lines"
ACCESS_LINES = "access_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``base_dir``; the session zone is pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def user_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """seq, user_id, item_id, category_id, behavior, ts (epoch s), arrival_time."""
    return read_table(spark, base_dir, USER_BEHAVIOR)


def page_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """seq, ip, user_id, event_time, method, url, arrival_time."""
    return read_table(spark, base_dir, PAGE_REQUESTS)


def behavior_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, file_name, line_no, line: raw behaviour CSV lines."""
    return read_table(spark, base_dir, BEHAVIOR_LINES)


def access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id, file_name, line_no, line: raw access-log lines."""
    return read_table(spark, base_dir, ACCESS_LINES)
