"""Tables that other jobs read: the feeds without redelivered rows, and requests too late for any window.

Each is written in folders by day of the event. A day's rows are spread over as many files as their size asks for,
so a busy day does not end up in one task. A folder that exists already is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.plans.behavior import behavior_dedup
from clicktide.plans.late_data import late_requests
from clicktide.plans.requests import event_second, request_dedup

DAY_COLUMN = "event_day"
#: The last second of the year 9999.
LAST_SECOND = 253_402_300_799


def write_by_day(rows: DataFrame, second: Column, path: str) -> None:
    """Write ``rows`` below ``path`` with the partition column event_day, null for seconds outside 1970 to 9999."""
    day = F.when(second.between(0, LAST_SECOND), F.to_date(F.timestamp_seconds(second)))
    spread = rows.withColumn(DAY_COLUMN, day).hint("rebalance", F.col(DAY_COLUMN))
    spread.write.partitionBy(DAY_COLUMN).parquet(path)


def write_behavior_dedup(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the behaviour feed with the first arrival of each event."""
    write_by_day(behavior_dedup(spark, base_dir), F.col("ts"), path)


def write_request_dedup(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the web-access feed with the first arrival of each request."""
    write_by_day(request_dedup(spark, base_dir), event_second(), path)


def write_late_requests(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the GET requests that came too late for all of their windows."""
    write_by_day(late_requests(spark, base_dir), event_second(), path)
