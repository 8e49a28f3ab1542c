"""Ingest analyses: typed events and quarantined lines from the raw line tables.

Behaviour lines are ``user_id,item_id,category_id,behavior,ts`` CSV; access
lines are ``ip user - dd/MM/yyyy:HH:mm:ss +hhmm METHOD URL``. See
:mod:`clicktide.functions.parse` for the exact acceptance rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.sources.lines import (
    accepted_access,
    accepted_behavior,
    parse_access_lines,
    parse_behavior_lines,
    rejected_lines,
    write_ingest,
)
from clicktide.sources.tables import access_lines, behavior_lines

_BEHAVIOR_PARSE_CTE = r"""
WITH split AS (
  SELECT *, string_split(line, ',') AS parts FROM behavior_lines),
fields AS (
  SELECT *, trim(parts[1], ' ' || chr(9) || chr(13)) AS f0, trim(parts[2], ' ' || chr(9) || chr(13)) AS f1,
         trim(parts[3], ' ' || chr(9) || chr(13)) AS f2, trim(parts[5], ' ' || chr(9) || chr(13)) AS f4
  FROM split),
checked AS (
  SELECT *, CASE
    WHEN regexp_full_match(line, '\s*') THEN 'empty'
    WHEN len(parts) < 5 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(f0, '[+-]?[0-9]+') THEN 'bad_number'
    WHEN TRY_CAST(f0 AS BIGINT) IS NULL THEN 'out_of_range'
    WHEN NOT regexp_full_match(f1, '[+-]?[0-9]+') THEN 'bad_number'
    WHEN TRY_CAST(f1 AS BIGINT) IS NULL THEN 'out_of_range'
    WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') THEN 'bad_number'
    WHEN TRY_CAST(f2 AS INTEGER) IS NULL THEN 'out_of_range'
    WHEN NOT regexp_full_match(f4, '[+-]?[0-9]+') THEN 'bad_number'
    WHEN TRY_CAST(f4 AS BIGINT) IS NULL THEN 'out_of_range'
  END AS reason
  FROM fields)
"""

BEHAVIOR_INGEST_SQL = _BEHAVIOR_PARSE_CTE + """
SELECT line_id, CAST(f0 AS BIGINT) AS user_id, CAST(f1 AS BIGINT) AS item_id,
       CAST(f2 AS INTEGER) AS category_id, parts[4] AS behavior, CAST(f4 AS BIGINT) AS ts,
       make_timestamp(CAST(f4 AS BIGINT) * 1000000) AS event_time
FROM checked WHERE reason IS NULL
"""

BEHAVIOR_REJECTS_SQL = _BEHAVIOR_PARSE_CTE + """
SELECT line_id, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

_ACCESS_PARSE_CTE = r"""
WITH split AS (
  SELECT *, string_split(line, ' ') AS toks FROM access_lines),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(toks[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(toks[4], '%d/%m/%Y:%H:%M:%S') END AS local_time,
    CASE WHEN regexp_full_match(toks[5], '[+-][0-9]{4}')
              AND CAST(substr(toks[5], 2, 2) AS INTEGER) <= 14 AND CAST(substr(toks[5], 4, 2) AS INTEGER) <= 59
         THEN (CASE WHEN substr(toks[5], 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(toks[5], 2, 2) AS INTEGER) * 3600 + CAST(substr(toks[5], 4, 2) AS INTEGER) * 60)
    END AS offset_s
  FROM split),
checked AS (
  SELECT *, CASE
    WHEN regexp_full_match(line, '\s*') THEN 'empty'
    WHEN len(toks) < 7 THEN 'too_few_tokens'
    WHEN toks[1] = '' OR toks[2] = '' OR toks[6] = '' OR toks[7] = '' THEN 'empty_token'
    WHEN local_time IS NULL OR offset_s IS NULL THEN 'bad_time'
  END AS reason
  FROM timed)
"""

ACCESS_LOG_INGEST_SQL = _ACCESS_PARSE_CTE + """
SELECT line_id, toks[1] AS ip, toks[2] AS user_id,
       make_timestamp((epoch_us(local_time) // 1000000 - offset_s) * 1000000) AS event_time,
       toks[6] AS method, toks[7] AS url
FROM checked WHERE reason IS NULL
"""

ACCESS_LOG_REJECTS_SQL = _ACCESS_PARSE_CTE + """
SELECT line_id, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

INGEST_FILE_SUMMARY_SQL = (
    "WITH behavior_checked AS (" + _BEHAVIOR_PARSE_CTE + " SELECT file_name, line_no, reason FROM checked), "
    "access_checked AS (" + _ACCESS_PARSE_CTE + " SELECT file_name, line_no, reason FROM checked) "
    """
SELECT 'behavior' AS source, file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, max(line_no) AS max_line_no
FROM behavior_checked GROUP BY file_name
UNION ALL
SELECT 'access' AS source, file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, max(line_no) AS max_line_no
FROM access_checked GROUP BY file_name
"""
)


def behavior_ingest(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Typed behaviour events from the valid behaviour CSV lines."""
    return accepted_behavior(parse_behavior_lines(behavior_lines(spark, base_dir), strict))


def behavior_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour CSV lines that fail parsing, with the first failing reason."""
    return rejected_lines(parse_behavior_lines(behavior_lines(spark, base_dir)))


def access_log_ingest(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Typed requests from the valid access-log lines, zone offsets applied."""
    return accepted_access(parse_access_lines(access_lines(spark, base_dir), strict))


def access_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-log lines that fail parsing, with the first failing reason."""
    return rejected_lines(parse_access_lines(access_lines(spark, base_dir)))


def write_behavior_ingest(spark: SparkSession, base_dir: str, out_dir: str, strict: bool = False) -> None:
    """Write the typed behaviour table and its quarantine under ``out_dir``."""
    parsed = parse_behavior_lines(behavior_lines(spark, base_dir), strict)
    write_ingest(parsed, out_dir, accepted_behavior(parsed))


def write_access_ingest(spark: SparkSession, base_dir: str, out_dir: str, strict: bool = False) -> None:
    """Write the typed request table and its quarantine under ``out_dir``."""
    parsed = parse_access_lines(access_lines(spark, base_dir), strict)
    write_ingest(parsed, out_dir, accepted_access(parsed))


def _file_summary(parsed: DataFrame, source: str) -> DataFrame:
    ok = F.col("_parsed.reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.max("line_no").alias("max_line_no"),
    ).select(F.lit(source).alias("source"), "file_name", "lines", "accepted", "rejected", "max_line_no")


def ingest_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: lines, accepted, rejected and the largest line number."""
    beh = _file_summary(parse_behavior_lines(behavior_lines(spark, base_dir)), "behavior")
    acc = _file_summary(parse_access_lines(access_lines(spark, base_dir)), "access")
    return beh.unionByName(acc)
