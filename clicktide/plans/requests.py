"""Analyses of the typed web-access feed ``page_requests``.

A GET is a row whose ``method`` is exactly ``GET``; URLs and addresses are
exact text (no case folding or trailing-slash normalisation), ordered by
Unicode code point. Page windows are 10 minutes sliding every 5 seconds, so
each request lies in 120 windows; counts go through 5 s panes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, seconds_of
from clicktide.operators.dedup import first_arrival
from clicktide.operators.sketches import approx_distinct
from clicktide.operators.windows import (
    ranked_windows,
    segments_to_windows,
    sliding_distinct_segments,
    sliding_segments,
    tumbling_window_end,
)
from clicktide.sources.tables import page_requests

# Page windows: 10 minutes sliding every 5 seconds; rankings keep the top 5.
PAGE_WINDOW = 600
PAGE_SLIDE = 5
TOP_N = 5
REQUEST_IDENTITY = ["ip", "user_id", "event_time", "method", "url"]
ARRIVAL_ORDER = ["arrival_time", "seq"]


def event_second() -> Column:
    return seconds_of(F.col("event_time"))


def is_get() -> Column:
    return F.col("method") == F.lit("GET")


def gets(requests: DataFrame) -> DataFrame:
    return requests.where(is_get())


REQUEST_DEDUP_SQL = """
SELECT seq, ip, user_id, event_time, method, url, arrival_time
FROM page_requests
QUALIFY row_number() OVER (
  PARTITION BY ip, user_id, event_time, method, url ORDER BY arrival_time, seq) = 1
"""


def dedup_requests(requests: DataFrame) -> DataFrame:
    """Keep the first arrival (arrival_time, then seq) of each redelivered request."""
    return first_arrival(requests, REQUEST_IDENTITY, ARRIVAL_ORDER)


def request_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The web-access feed with redelivered copies removed."""
    return dedup_requests(page_requests(spark, base_dir))


URL_VIEW_COUNTS_SQL = """
SELECT (epoch_us(event_time) // 1000000 // 5 + i) * 5 * 1000 AS window_end, url, count(*) AS cnt
FROM page_requests, range(1, 121) AS r(i)
WHERE method = 'GET'
GROUP BY 1, 2
"""

HOT_PAGES_SQL = f"""
WITH counts AS ({URL_VIEW_COUNTS_SQL})
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk, url, cnt
FROM counts QUALIFY rk <= 5
"""


def url_segments(requests: DataFrame, size: int = PAGE_WINDOW, slide: int = PAGE_SLIDE) -> DataFrame:
    """Stretches of windows over which a URL's GET count ``cnt`` is constant."""
    return sliding_segments(gets(requests), event_second(), ["url"], size, slide)


def rank_urls(segments: DataFrame, n: int = TOP_N, slide: int = PAGE_SLIDE) -> DataFrame:
    """Top ``n`` URLs per window by count, ties broken by URL code points."""
    ranked = ranked_windows(segments, ["url"], ["cnt"], ["cnt"], n, slide)
    return ranked.select("window_end", "rk", "url", "cnt")


def url_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """GETs per URL in every 10 min window sliding every 5 s."""
    return segments_to_windows(url_segments(page_requests(spark, base_dir)), ["url"], ["cnt"], PAGE_SLIDE)


def hot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs by GETs per 10 min window sliding every 5 s."""
    return rank_urls(url_segments(page_requests(spark, base_dir)))


HOT_PAGES_DEDUPED_SQL = HOT_PAGES_SQL.replace(
    "FROM page_requests,", f"FROM ({REQUEST_DEDUP_SQL}) AS page_requests,"
)


def hot_pages_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs per sliding window after removing redelivered requests."""
    return rank_urls(url_segments(dedup_requests(page_requests(spark, base_dir))))


HOT_IPS_SQL = """
WITH counts AS (
  SELECT (epoch_us(event_time) // 1000000 // 5 + i) * 5 * 1000 AS window_end, ip,
         count(*) AS cnt, count(DISTINCT url) AS urls
  FROM page_requests, range(1, 121) AS r(i)
  GROUP BY 1, 2)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, ip) AS rk,
       ip, cnt, urls
FROM counts QUALIFY rk <= 5
"""


def hot_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 client addresses by requests (any method) per sliding window, with distinct URLs."""
    req = page_requests(spark, base_dir)
    segments = sliding_distinct_segments(req, event_second(), ["ip"], "url", PAGE_WINDOW, PAGE_SLIDE, "urls")
    ranked = ranked_windows(segments, ["ip"], ["cnt", "urls"], ["cnt"], TOP_N, PAGE_SLIDE)
    return ranked.select("window_end", "rk", "ip", "cnt", "urls")


METHOD_COUNTS_HOURLY_SQL = """
SELECT (epoch_us(event_time) // 1000000 // 3600 + 1) * 3600 * 1000 AS window_end, method,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM page_requests GROUP BY 1, 2
"""


def method_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct client addresses per hour and method as logged."""
    req = page_requests(spark, base_dir)
    return req.groupBy(tumbling_window_end(event_second(), HOUR), "method").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients")
    )


URL_VIEWS_HOURLY_SQL = """
SELECT (epoch_us(event_time) // 1000000 // 3600 + 1) * 3600 * 1000 AS window_end, url,
       count(*) AS gets, count(DISTINCT ip) AS clients
FROM page_requests WHERE method = 'GET' GROUP BY 1, 2
"""


def url_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """GETs and exact distinct client addresses per URL and hour."""
    req = gets(page_requests(spark, base_dir))
    return req.groupBy(tumbling_window_end(event_second(), HOUR), "url").agg(
        F.count(F.lit(1)).alias("gets"), F.count_distinct("ip").alias("clients")
    )


def approx_unique_ips_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact hourly requests with a HyperLogLog++ estimate of distinct addresses (1% std. error)."""
    req = page_requests(spark, base_dir)
    return req.groupBy(tumbling_window_end(event_second(), HOUR)).agg(
        F.count(F.lit(1)).alias("requests"), approx_distinct("ip").alias("ip_estimate")
    )


CLIENT_PEAK_RATES_SQL = """
WITH received AS (SELECT DISTINCT ip, user_id, event_time, method, url FROM page_requests),
spans AS (
  SELECT ip, event_time, count(*) OVER (
    PARTITION BY ip ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL '59.999999 seconds' FOLLOWING) AS peak
  FROM received)
SELECT ip, count(*) AS requests, max(peak) AS peak, arg_min(event_time, (-peak, event_time)) AS peak_start FROM spans GROUP BY ip
"""
PEAK_SPAN_S = 60


def client_peak_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client address: its requests, and the most within any 60 seconds, with the first start of such a span.

    Requests are first counted by moment. A client's moments are put in order hour by hour, so that a crawler spreads over
    many tasks; those of an hour's first minute are also given to the hour before, where spans may end in them.
    """
    micros, span = 1_000_000, PEAK_SPAN_S * 1_000_000
    received = page_requests(spark, base_dir).select(*REQUEST_IDENTITY).distinct()
    moments = received.groupBy("ip", F.unix_micros("event_time").alias("t")).agg(F.count("*").alias("n"))
    hour = F.floor(F.col("t") / (HOUR * micros))
    into_hour = F.col("t") - hour * (HOUR * micros)
    hours = F.when(into_hour < span, F.array(hour, hour - 1)).otherwise(F.array(hour))
    placed = moments.select("ip", "t", "n", hour.alias("own"), F.explode(hours).alias("hour"))
    ahead = Window.partitionBy("ip", "hour").orderBy("t").rangeBetween(0, span - 1)
    spans = placed.withColumn("peak", F.sum("n").over(ahead)).where("own = hour")
    best = F.max(F.struct("peak", (-F.col("t")).alias("back"))).alias("best")
    return spans.groupBy("ip").agg(F.sum("n").alias("requests"), best).select(
        "ip", "requests", "best.peak", F.timestamp_micros(-F.col("best.back")).alias("peak_start"))
