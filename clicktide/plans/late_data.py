"""Late-data analyses: watermarks met on arrival, lateness per window, revisions.

Rows arrive in order of ``arrival_time``, then ``seq``. The watermark a row
meets is the newest event second among all rows that arrived before it (any
method or behaviour) minus the disorder bound; it is computed with the
bucketed arrival-order prefix of :mod:`clicktide.operators.arrival`, never with
a window over the whole table.

Page windows allow 60 s of lateness after a 1 s disorder bound: a GET counts
in the first ranking of a window if it was on time, in the final ranking
unless it expired (see :mod:`clicktide.operators.lateness`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR
from clicktide.operators.arrival import with_arrival_prefix, with_prior_max, with_running_count
from clicktide.operators.changelog import tagged_diff
from clicktide.operators.lateness import (
    EXPIRED,
    LATE,
    ON_TIME,
    status_per_window,
    status_runs,
    status_segments,
    window_totals,
)
from clicktide.operators.reports import leaderboards
from clicktide.plans.behavior import ITEM_SLIDE, ITEM_WINDOW, views
from clicktide.operators.windows import AT, BUCKET, UNTIL, ranked_windows, run_segments, segments_to_windows
from clicktide.plans.requests import PAGE_SLIDE, PAGE_WINDOW, event_second, is_get, rank_urls
from clicktide.sources.tables import page_requests, user_behavior

ARRIVAL_ORDER = ["arrival_time", "seq"]
# Disorder bound of the request watermark and the allowed lateness after a window fires.
DISORDER = 1
LATENESS = 60


def with_watermark_seen(requests: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``t`` (event second) and ``wm`` (newest earlier event second minus 1 s, or null)."""
    seen = with_prior_max(requests.withColumn("t", event_second()), F.col("t"), ARRIVAL_ORDER, "_seen", buckets)
    return seen.withColumn("wm", F.col("_seen") - F.lit(DISORDER)).drop("_seen")


# --------------------------------------------------------------------------- audits

WATERMARK_TRACE_SQL = """
WITH marked AS (
  SELECT seq, epoch_us(event_time) // 1000000 AS t,
         row_number() OVER (ORDER BY arrival_time, seq) AS arrival_rank,
         max(epoch_us(event_time) // 1000000) OVER (
           ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm_s
  FROM page_requests)
SELECT seq, arrival_rank, make_timestamp(wm_s * 1000000) AS wm, wm_s - t AS behind_s FROM marked
"""


def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: its arrival position, the watermark it met and how far behind it it was."""
    req = page_requests(spark, base_dir).select("seq", "arrival_time", event_second().alias("t"))
    traced = with_arrival_prefix(req, ARRIVAL_ORDER, F.col("t"), "_seen", "arrival_rank")
    wm_s = F.col("_seen") - F.lit(DISORDER)
    return traced.select(
        "seq",
        "arrival_rank",
        F.timestamp_seconds(wm_s).alias("wm"),
        (wm_s - F.col("t")).cast("bigint").alias("behind_s"),
    )


# Lag buckets of the lateness profile, in seconds behind the newest event seen.
LAG_BUCKETS = ("0", "1", "2-60", "61-660", "over_660")

REQUEST_LATENESS_PROFILE_SQL = """
WITH marked AS (
  SELECT method, epoch_us(event_time) // 1000000 AS t,
         max(epoch_us(event_time) // 1000000) OVER (
           ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
  FROM page_requests),
lagged AS (
  SELECT method, CASE WHEN h IS NULL OR h - t < 0 THEN 0 ELSE h - t END AS lag FROM marked),
labelled AS (
  SELECT method, CASE WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag <= 60 THEN '2-60'
                      WHEN lag <= 660 THEN '61-660' ELSE 'over_660' END AS bucket
  FROM lagged),
buckets AS (SELECT * FROM (VALUES ('0'), ('1'), ('2-60'), ('61-660'), ('over_660')) AS b(bucket))
SELECT b.bucket, count(l.bucket) AS requests, count(*) FILTER (WHERE l.method = 'GET') AS gets
FROM buckets b LEFT JOIN labelled l USING (bucket) GROUP BY b.bucket
"""


def request_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and GETs per lag bucket, lag being how far a row trails the newest event seen."""
    req = page_requests(spark, base_dir).select("seq", "arrival_time", "method", event_second().alias("t"))
    seen = with_prior_max(req, F.col("t"), ARRIVAL_ORDER, "h")
    lag = F.greatest(F.coalesce(F.col("h") - F.col("t"), F.lit(0)), F.lit(0))
    label = (
        F.when(lag == 0, LAG_BUCKETS[0])
        .when(lag == 1, LAG_BUCKETS[1])
        .when(lag <= 60, LAG_BUCKETS[2])
        .when(lag <= 660, LAG_BUCKETS[3])
        .otherwise(LAG_BUCKETS[4])
    )
    labelled = seen.select(label.alias("bucket"), is_get().alias("get"))
    # One aggregate row with a pair of counters per bucket, unpivoted with stack(),
    # so every bucket appears even when empty.
    counters = []
    for b in LAG_BUCKETS:
        counters.append(F.count_if(F.col("bucket") == b).alias(f"r{LAG_BUCKETS.index(b)}"))
        counters.append(F.count_if((F.col("bucket") == b) & F.col("get")).alias(f"g{LAG_BUCKETS.index(b)}"))
    wide = labelled.agg(*counters)
    stack_args = ", ".join(f"'{b}', r{i}, g{i}" for i, b in enumerate(LAG_BUCKETS))
    return wide.selectExpr(f"stack({len(LAG_BUCKETS)}, {stack_args}) AS (bucket, requests, gets)")


# --------------------------------------------------------------------------- lateness per window

LATENESS_STATUS_SQL = """
WITH marked AS (
  SELECT seq, url, method, epoch_us(event_time) // 1000000 AS t,
         max(epoch_us(event_time) // 1000000) OVER (
           ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM page_requests),
pairs AS (
  SELECT seq, url, wm, (t // 5 + i) * 5 AS e FROM marked, range(1, 121) AS r(i) WHERE method = 'GET')
SELECT seq, url, e * 1000 AS window_end,
       CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + 60 THEN 'late' ELSE 'expired' END AS status
FROM pairs
"""


def get_requests_with_watermark(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """GET rows with ``t`` and ``wm``; the watermark is taken over all methods first."""
    req = page_requests(spark, base_dir).select(*sorted(set(columns) | {"seq", "arrival_time", "event_time", "method"}))
    return with_watermark_seen(req).where(is_get())


def lateness_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every GET and each of its 120 windows: on_time, late or expired."""
    rows = get_requests_with_watermark(spark, base_dir, ["url"]).select("seq", "url", "t", "wm")
    per_window = status_per_window(rows, F.col("t"), F.col("wm"), PAGE_WINDOW, PAGE_SLIDE, LATENESS)
    return per_window.select("seq", "url", "window_end", "status")


LATE_REQUESTS_SQL = """
WITH marked AS (
  SELECT *, epoch_us(event_time) // 1000000 AS t,
         max(epoch_us(event_time) // 1000000) OVER (
           ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM page_requests)
SELECT seq, ip, user_id, event_time, method, url, arrival_time FROM marked
WHERE method = 'GET' AND wm >= (t // 5 + 120) * 5 + 60
"""


def late_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET requests too late for every one of their windows, all columns unchanged."""
    cols = ["seq", "ip", "user_id", "event_time", "method", "url", "arrival_time"]
    rows = get_requests_with_watermark(spark, base_dir, cols)
    last_end = (F.floor(F.col("t") / PAGE_SLIDE) + PAGE_WINDOW // PAGE_SLIDE) * PAGE_SLIDE
    return rows.where(F.col("wm") >= last_end + LATENESS).select(*cols)


_COUNTED_CTE = """
WITH marked AS (
  SELECT seq, url, method, epoch_us(event_time) // 1000000 AS t,
         max(epoch_us(event_time) // 1000000) OVER (
           ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM page_requests),
pairs AS (
  SELECT seq, url, wm, (t // 5 + i) * 5 AS e FROM marked, range(1, 121) AS r(i) WHERE method = 'GET'),
statuses AS (
  SELECT url, e * 1000 AS window_end,
         CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + 60 THEN 'late' ELSE 'expired' END AS status
  FROM pairs),
first_counts AS (
  SELECT window_end, url, count(*) AS cnt FROM statuses WHERE status = 'on_time' GROUP BY 1, 2),
final_counts AS (
  SELECT window_end, url, count(*) AS cnt FROM statuses WHERE status <> 'expired' GROUP BY 1, 2),
first_rank AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk, url, cnt
  FROM first_counts QUALIFY rk <= 5),
final_rank AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk, url, cnt
  FROM final_counts QUALIFY rk <= 5)
"""

HOT_PAGES_FIRST_SQL = _COUNTED_CTE + "SELECT window_end, rk, url, cnt FROM first_rank"
HOT_PAGES_FINAL_SQL = _COUNTED_CTE + "SELECT window_end, rk, url, cnt FROM final_rank"
PAGE_COUNTS_LATEST_SQL = _COUNTED_CTE + "SELECT window_end, url, cnt FROM final_counts"
RANKING_CHANGELOG_SQL = _COUNTED_CTE + """
SELECT * FROM (
  SELECT window_end, rk, url, cnt, false AS is_add FROM (SELECT * FROM first_rank EXCEPT SELECT * FROM final_rank)
  UNION ALL
  SELECT window_end, rk, url, cnt, true AS is_add FROM (SELECT * FROM final_rank EXCEPT SELECT * FROM first_rank))
"""
OPEN_WINDOWS_AT_END_SQL = _COUNTED_CTE + """
SELECT window_end, url, cnt FROM final_counts
WHERE (SELECT max(epoch_us(event_time) // 1000000) - 1 FROM page_requests) < window_end // 1000 + 60
"""
EXPIRED_REQUESTS_PER_WINDOW_SQL = _COUNTED_CTE + """
SELECT window_end, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'expired') AS expired
FROM statuses GROUP BY 1
"""
HOT_PAGES_REPORT_SQL = _COUNTED_CTE + """
SELECT window_end,
  '================== ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S')
  || '.0 ========================' || chr(10) || chr(10)
  || string_agg('No: ' || rk || chr(9) || 'page: ' || url || chr(9) || 'count: ' || cnt
                || chr(9) || 'windowEnd: ' || window_end || chr(10) || chr(10), '' ORDER BY rk)
  || repeat('=', 60) || chr(10) || chr(10) AS report
FROM final_rank GROUP BY window_end
"""


def counted_get_segments(
    spark: SparkSession, base_dir: str, statuses: tuple[str, ...], only: Column | None = None
) -> DataFrame:
    """Stretches of windows over which a URL's count of GETs with a status in ``statuses`` is constant.

    ``only`` keeps a part of the GETs, by their second ``t``.
    """
    rows = get_requests_with_watermark(spark, base_dir, ["url"]).select("url", "t", "wm")
    rows = rows if only is None else rows.where(only)
    return status_segments(rows, F.col("t"), F.col("wm"), ["url"], statuses, PAGE_WINDOW, PAGE_SLIDE, LATENESS)


def first_and_final_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ranking, window_end, rk, url, cnt`` for both published rankings, from one pass.

    One change-point sum yields both counts per URL and stretch of windows
    (on-time GETs for the first ranking, on-time plus late for the final one);
    both rankings come from one top-N over (ranking, window).
    """
    rows = get_requests_with_watermark(spark, base_dir, ["url"]).select("url", "t", "wm")
    runs = status_runs(rows, F.col("t"), F.col("wm"), ["url"], PAGE_WINDOW, PAGE_SLIDE, LATENESS)
    runs = runs.where(F.col("status") != EXPIRED).select(
        "url", "lo", "hi",
        F.when(F.col("status") == ON_TIME, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("first"),
        F.col("n").cast("bigint").alias("final"),
    )
    segments = run_segments(runs, ["url"], ["first", "final"], PAGE_WINDOW // PAGE_SLIDE, combine=False)
    both = segments.select(
        BUCKET, "url", AT, UNTIL, F.explode(F.array(
            F.struct(F.lit("first").alias("ranking"), F.col("first").alias("cnt")),
            F.struct(F.lit("final").alias("ranking"), F.col("final").alias("cnt")),
        )).alias("_c")
    ).select("_c.ranking", BUCKET, "url", AT, UNTIL, "_c.cnt").where(F.col("cnt") > 0)
    ranked = ranked_windows(both, ["url"], ["cnt"], ["cnt"], 5, PAGE_SLIDE, groups=["ranking"])
    return ranked.select("ranking", "window_end", "rk", "url", "cnt")


def page_counts_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest GET count per window and URL once late rows within the allowance are added."""
    segments = counted_get_segments(spark, base_dir, (ON_TIME, LATE))
    return segments_to_windows(segments, ["url"], ["cnt"], PAGE_SLIDE)


def hot_pages_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first top 5 URLs published per window: GETs on time when the window fired."""
    return rank_urls(counted_get_segments(spark, base_dir, (ON_TIME,)))


def hot_pages_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final top 5 URLs per window, late GETs within the allowance included."""
    return rank_urls(counted_get_segments(spark, base_dir, (ON_TIME, LATE)))


def ranking_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retractions and additions turning the first published URL ranking into the final one."""
    both = first_and_final_rankings(spark, base_dir)
    diff = tagged_diff(both, "ranking", "first", "final", ["window_end", "rk"], ["url", "cnt"])
    return diff.select("window_end", "rk", "url", "cnt", "is_add")


def hot_pages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One leaderboard text per window of the final hot pages ranking."""
    return leaderboards(hot_pages_final(spark, base_dir), "url", "page")


def open_windows_at_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts still held when input stops: windows the lateness allowance keeps open."""
    newest = page_requests(spark, base_dir).select(F.max(event_second()) - F.lit(DISORDER))
    # Scalar subquery: one value, evaluated once, no join. GETs whose last window is final are not counted at all.
    last_end = F.floor(F.col("t") / F.lit(PAGE_SLIDE)) * F.lit(PAGE_SLIDE) + F.lit(PAGE_WINDOW)
    still_counted = newest.scalar() < last_end + F.lit(LATENESS)
    segments = counted_get_segments(spark, base_dir, (ON_TIME, LATE), still_counted)
    counts = segments_to_windows(segments, ["url"], ["cnt"], PAGE_SLIDE)
    return counts.where(newest.scalar() < F.floor(F.col("window_end") / 1000) + F.lit(LATENESS))


def expired_requests_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window: GETs on time, late, and lost after the lateness allowance."""
    rows = get_requests_with_watermark(spark, base_dir, []).select("t", "wm")
    runs = status_runs(rows, F.col("t"), F.col("wm"), [], PAGE_WINDOW, PAGE_SLIDE, LATENESS)
    runs = runs.select(
        "lo", "hi",
        *[F.when(F.col("status") == s, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias(s)
          for s in (ON_TIME, LATE, EXPIRED)],
    )
    return window_totals(runs, [], [ON_TIME, LATE, EXPIRED], PAGE_WINDOW, PAGE_SLIDE)


# --------------------------------------------------------------------------- behaviour feed

DROPPED_LATE_VIEWS_SQL = """
WITH marked AS (
  SELECT seq, item_id, ts, behavior,
         max(ts) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior),
lost AS (
  SELECT seq, item_id, ts,
         CAST(least(12, greatest(0, m // 300 - ts // 300)) AS INTEGER) AS windows_lost
  FROM marked WHERE behavior = 'pv' AND m IS NOT NULL)
SELECT seq, item_id, ts, windows_lost, windows_lost = 12 AS dropped FROM lost WHERE windows_lost > 0
"""


def dropped_late_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views an ordered-stream hot items job loses from windows closed before they arrive."""
    ev = user_behavior(spark, base_dir).select("seq", "arrival_time", "item_id", "ts", "behavior")
    seen = with_prior_max(ev, F.col("ts"), ARRIVAL_ORDER, "m")
    k = ITEM_WINDOW // ITEM_SLIDE
    closed = F.floor(F.col("m") / ITEM_SLIDE) - F.floor(F.col("ts") / ITEM_SLIDE)
    lost = F.least(F.lit(k), F.greatest(F.lit(0), closed)).cast("int")
    return (
        views(seen)
        .where(F.col("m").isNotNull())
        .select("seq", "item_id", "ts", lost.alias("windows_lost"))
        .where(F.col("windows_lost") > 0)
        .withColumn("dropped", F.col("windows_lost") == k)
    )


PAGE_VIEWS_RUNNING_SQL = """
SELECT seq, (ts // 3600 + 1) * 3600 * 1000 AS window_end,
       row_number() OVER (PARTITION BY ts // 3600 ORDER BY arrival_time, seq) AS running_pv
FROM user_behavior WHERE behavior = 'pv'
"""


def page_views_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per view, the running page-view total of its hour after it arrives."""
    ev = views(user_behavior(spark, base_dir)).select(
        "seq", "arrival_time", ((F.floor(F.col("ts") / HOUR) + 1) * HOUR * 1000).cast("bigint").alias("window_end")
    )
    running = with_running_count(ev, ["window_end"], ARRIVAL_ORDER, "running_pv")
    return running.select("seq", "window_end", "running_pv")
