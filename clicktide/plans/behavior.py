"""Analyses of the typed behaviour feed ``user_behavior``.

A view is a row whose ``behavior`` is exactly ``pv``; every row counts, late
and redelivered ones included, unless a query says it deduplicates. Times are
``ts`` epoch seconds; window ends are epoch milliseconds.

Each query has a DuckDB statement beside it (``*_SQL``) that states the same
result over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.time import DAY, HOUR, tumbling_end, utc_day, utc_timestamp
from clicktide.operators.dedup import first_arrival
from clicktide.operators.reports import leaderboards
from clicktide.operators.sketches import approx_distinct, heavy_hitters
from clicktide.operators.topn import top_n
from clicktide.operators.windows import (
    ranked_windows,
    segments_to_windows,
    sliding_distinct_counts,
    sliding_distinct_segments,
    sliding_segments,
    tumbling_window_end,
)
from clicktide.sources.tables import user_behavior

# Hot-item windows: 1 hour sliding every 5 minutes; rankings keep the top 5.
ITEM_WINDOW = 3600
ITEM_SLIDE = 300
TOP_N = 5
# The behaviour codes the shop emits, exactly as written.
BEHAVIORS = ("pv", "cart", "fav", "buy")
EVENT_IDENTITY = ["user_id", "item_id", "category_id", "behavior", "ts"]
ARRIVAL_ORDER = ["arrival_time", "seq"]


def is_view() -> Column:
    return F.col("behavior") == F.lit("pv")


def views(events: DataFrame) -> DataFrame:
    return events.where(is_view())


# --------------------------------------------------------------------------- dedup

BEHAVIOR_DEDUP_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, ts, arrival_time
FROM user_behavior
QUALIFY row_number() OVER (
  PARTITION BY user_id, item_id, category_id, behavior, ts ORDER BY arrival_time, seq) = 1
"""


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep the first arrival (arrival_time, then seq) of each redelivered event."""
    return first_arrival(events, EVENT_IDENTITY, ARRIVAL_ORDER)


def behavior_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour feed with redelivered copies removed."""
    return dedup_events(user_behavior(spark, base_dir))


# --------------------------------------------------------------------------- data quality

BEHAVIOR_MIX_HOURLY_SQL = """
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start, behavior,
       count(*) AS rows, count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY 1, 2
"""


def behavior_mix_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct users per hour and raw behaviour code, dirty codes and nulls kept."""
    ev = user_behavior(spark, base_dir)
    hour = utc_timestamp(tumbling_end(F.col("ts"), HOUR) - F.lit(HOUR)).alias("hour_start")
    return ev.groupBy(hour, "behavior").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


# --------------------------------------------------------------------------- hot items

ITEM_VIEW_COUNTS_SQL = """
SELECT (ts // 300 + i) * 300 * 1000 AS window_end, item_id, count(*) AS cnt
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv'
GROUP BY 1, 2
"""

HOT_ITEMS_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL})
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
       item_id, cnt
FROM counts QUALIFY rk <= 5
"""


def item_segments(events: DataFrame, size: int = ITEM_WINDOW, slide: int = ITEM_SLIDE) -> DataFrame:
    """Stretches of windows over which an item's view count ``cnt`` is constant."""
    return sliding_segments(views(events), F.col("ts"), ["item_id"], size, slide)


def rank_items(segments: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` items per window by views, ties broken by the smaller item id."""
    ranked = ranked_windows(segments, ["item_id"], ["cnt"], ["cnt"], n, ITEM_SLIDE)
    return ranked.select("window_end", "rk", "item_id", "cnt")


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per item in every 1 h window sliding every 5 min."""
    return segments_to_windows(item_segments(user_behavior(spark, base_dir)), ["item_id"], ["cnt"], ITEM_SLIDE)


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 most viewed items per 1 h window sliding every 5 min."""
    return rank_items(item_segments(user_behavior(spark, base_dir)))


# Views are counted per item and 5-minute pane, so only one row per pane is spread over its 12 windows.
HOT_ITEMS_STATEMENT = """
WITH panes AS (
  SELECT item_id, CAST(floor(ts / 300) AS BIGINT) AS pane, count(*) AS seen
  FROM {events} WHERE behavior = 'pv' GROUP BY ALL),
totals AS (
  SELECT (pane + ahead) * 300000 AS window_end, item_id, sum(seen) AS cnt
  FROM panes LATERAL VIEW explode(sequence(1, 12)) AS ahead GROUP BY ALL),
places AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place FROM totals)
SELECT CAST(place AS BIGINT) AS rk, item_id, cnt, window_end FROM places WHERE place <= 5
"""

HOT_ITEMS_SQL_SQL = f"""
SELECT rk, item_id, cnt, window_end FROM ({HOT_ITEMS_SQL})
"""


def hot_items_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot items written in SQL: ``rk, item_id, cnt, window_end`` per 1 h window sliding 5 min."""
    return spark.sql(HOT_ITEMS_STATEMENT, events=user_behavior(spark, base_dir))


HOT_ITEMS_REPORT_SQL = f"""
WITH hot AS ({HOT_ITEMS_SQL})
SELECT window_end,
  '================== ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S')
  || '.0 ========================' || chr(10) || chr(10)
  || string_agg('No: ' || rk || chr(9) || 'itemId: ' || item_id || chr(9) || 'count: ' || cnt
                || chr(9) || 'windowEnd: ' || window_end || chr(10) || chr(10), '' ORDER BY rk)
  || repeat('=', 60) || chr(10) || chr(10) AS report
FROM hot GROUP BY window_end
"""


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One leaderboard text per window of the hot items ranking."""
    return leaderboards(hot_items(spark, base_dir), "item_id", "itemId")


HOT_ITEMS_DEDUPED_SQL = HOT_ITEMS_SQL.replace(
    "FROM user_behavior,", f"FROM ({BEHAVIOR_DEDUP_SQL}) AS user_behavior,"
)


def hot_items_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per sliding window after removing redelivered events."""
    return rank_items(item_segments(dedup_events(user_behavior(spark, base_dir))))


HOT_CATEGORIES_SQL = """
WITH counts AS (
  SELECT (ts // 300 + i) * 300 * 1000 AS window_end, category_id, count(*) AS cnt
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
  GROUP BY 1, 2)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rk,
       category_id, cnt
FROM counts QUALIFY rk <= 5
"""


def rank_categories(events: DataFrame) -> DataFrame:
    """Top 5 categories per sliding window by views of rows carrying that category."""
    ev = views(events).where(F.col("category_id").isNotNull())
    segments = sliding_segments(ev, F.col("ts"), ["category_id"], ITEM_WINDOW, ITEM_SLIDE)
    ranked = ranked_windows(
        segments, ["category_id"], ["cnt"], ["cnt"], TOP_N, ITEM_SLIDE
    )
    return ranked.select("window_end", "rk", "category_id", "cnt")


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 most viewed categories per 1 h window sliding every 5 min (each row's own category)."""
    return rank_categories(user_behavior(spark, base_dir))


HOT_CATEGORIES_DEDUPED_SQL = HOT_CATEGORIES_SQL.replace(
    "FROM user_behavior,", f"FROM ({BEHAVIOR_DEDUP_SQL}) AS user_behavior,"
)


def hot_categories_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 categories per sliding window after removing redelivered events."""
    return rank_categories(dedup_events(user_behavior(spark, base_dir)))


HOT_ITEMS_BY_VISITORS_SQL = """
WITH counts AS (
  SELECT (ts // 300 + i) * 300 * 1000 AS window_end, item_id,
         count(DISTINCT user_id) AS visitors, count(*) AS cnt
  FROM user_behavior, range(1, 13) AS r(i)
  WHERE behavior = 'pv'
  GROUP BY 1, 2)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, cnt DESC, item_id) AS rk,
       item_id, visitors, cnt
FROM counts QUALIFY rk <= 5
"""


def hot_items_by_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per sliding window by exact distinct viewers, then views."""
    ev = views(user_behavior(spark, base_dir))
    segments = sliding_distinct_segments(
        ev, F.col("ts"), ["item_id"], "user_id", ITEM_WINDOW, ITEM_SLIDE, "visitors"
    )
    ranked = ranked_windows(
        segments, ["item_id"], ["visitors", "cnt"], ["visitors", "cnt"],
        TOP_N, ITEM_SLIDE,
    )
    return ranked.select("window_end", "rk", "item_id", "visitors", "cnt")


HOT_ITEMS_BY_BEHAVIOR_SQL = """
WITH counts AS (
  SELECT (ts // 3600 + 1) * 3600 * 1000 AS window_end, behavior, item_id, count(*) AS cnt
  FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
  GROUP BY 1, 2, 3)
SELECT window_end, behavior,
       row_number() OVER (PARTITION BY window_end, behavior ORDER BY cnt DESC, item_id) AS rk,
       item_id, cnt
FROM counts QUALIFY rk <= 5
"""


def hot_items_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and behaviour code, the 5 items with the most rows of it."""
    ev = user_behavior(spark, base_dir).where(F.col("behavior").isin(*BEHAVIORS))
    counts = ev.groupBy(tumbling_window_end(F.col("ts"), HOUR), "behavior", "item_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    ranked = top_n(counts, ["window_end", "behavior"], [F.desc("cnt"), F.asc("item_id")], TOP_N)
    return ranked.select("window_end", "behavior", "rk", "item_id", "cnt")


HOT_USERS_SQL = """
WITH per_user AS (
  SELECT (ts // 3600 + 1) * 3600 * 1000 AS window_end, user_id,
         count(*) AS views, count(DISTINCT item_id) AS items
  FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, user_id) AS rk,
         views / sum(views) OVER (PARTITION BY window_end) AS share
  FROM per_user)
SELECT window_end, rk, user_id, views, items, share FROM ranked WHERE rk <= 5
"""


def hot_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the 5 users with the most views, their distinct items and share of views."""
    ev = views(user_behavior(spark, base_dir))
    per_user = ev.groupBy(tumbling_window_end(F.col("ts"), HOUR), "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("item_id").alias("items")
    )
    # Hour totals straight from the views (a partial aggregate, one row per hour
    # and task), so the per-user distinct counts are not computed a second time.
    totals = ev.groupBy(tumbling_window_end(F.col("ts"), HOUR)).agg(F.count(F.lit(1)).alias("_window_views"))
    ranked = top_n(per_user, ["window_end"], [F.desc("views"), F.asc("user_id")], TOP_N)
    return ranked.join(totals, "window_end").select(
        "window_end",
        "rk",
        "user_id",
        "views",
        "items",
        (F.col("views") / F.col("_window_views")).alias("share"),
    )


# A user is heavy in an hour when their views exceed this multiple of the
# hour's median views per viewing user.
CRAWLER_MULTIPLE = 10

CRAWLER_SHARE_HOURLY_SQL = """
WITH per_user AS (
  SELECT (ts // 3600 + 1) * 3600 * 1000 AS window_end, user_id, count(*) AS v
  FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
med AS (SELECT window_end, median(v) AS median_views FROM per_user GROUP BY 1)
SELECT window_end, count(*) AS users, any_value(median_views) AS median_views,
       count(*) FILTER (WHERE v > 10 * median_views) AS heavy_users,
       sum(v) AS views,
       coalesce(sum(v) FILTER (WHERE v > 10 * median_views), 0) AS heavy_views,
       coalesce(sum(v) FILTER (WHERE v > 10 * median_views), 0) / sum(v) AS heavy_share
FROM per_user JOIN med USING (window_end) GROUP BY 1
"""


def with_histogram_median(hist: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """Add ``_users`` (rows of the group) and ``_median`` (exact median of ``value``) to histogram rows.

    ``hist`` has one row per (group, value) with ``count`` rows of that value.
    The ordered pass runs over one row per distinct value of a group (a few
    hundred view counts an hour), not one per user. Even counts average the
    two middle values.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    spans = (
        hist.withColumn("_last", F.sum(count).over(ordered))
        .withColumn("_first", F.col("_last") - F.col(count) + 1)
        .withColumn("_users", F.sum(count).over(whole))
    )
    lower = F.floor((F.col("_users") + 1) / 2)
    upper = F.floor(F.col("_users") / 2) + 1

    def holding(pos: Column) -> Column:
        return F.min(F.when((F.col("_first") <= pos) & (pos <= F.col("_last")), F.col(value))).over(whole)

    return spans.withColumn("_median", (holding(lower) + holding(upper)) / 2).drop("_first", "_last")


def median_by_histogram(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group, _users, _median``: the exact median of ``value`` per group."""
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    marked = with_histogram_median(hist, group, value, "_n")
    return marked.groupBy(group).agg(F.first("_users").alias("_users"), F.first("_median").alias("_median"))


def crawler_share_hourly(spark: SparkSession, base_dir: str, multiple: int = CRAWLER_MULTIPLE) -> DataFrame:
    """Per hour, the views made by users with more than ``multiple`` times the median views.

    Flags crawler-like traffic without a fixed list of users: ``users``,
    ``median_views``, ``heavy_users``, ``views``, ``heavy_views`` and
    ``heavy_share`` (heavy views over all views). Every figure comes from the
    hour's histogram of views per user, so the per-user counts are computed
    once and never joined back.
    """
    ev = views(user_behavior(spark, base_dir))
    per_user = ev.groupBy(tumbling_window_end(F.col("ts"), HOUR), "user_id").agg(F.count(F.lit(1)).alias("v"))
    hist = per_user.groupBy("window_end", "v").agg(F.count(F.lit(1)).alias("n"))
    marked = with_histogram_median(hist, "window_end", "v", "n")
    heavy = F.col("v") > F.lit(multiple) * F.col("_median")
    per_hour = marked.groupBy("window_end").agg(
        F.sum("n").alias("users"),
        F.first("_median").alias("median_views"),
        F.coalesce(F.sum(F.when(heavy, F.col("n"))), F.lit(0)).cast("bigint").alias("heavy_users"),
        F.sum(F.col("n") * F.col("v")).alias("views"),
        F.coalesce(F.sum(F.when(heavy, F.col("n") * F.col("v"))), F.lit(0)).cast("bigint").alias("heavy_views"),
    )
    return per_hour.withColumn("heavy_share", F.col("heavy_views") / F.col("views"))


# --------------------------------------------------------------------------- hourly / daily traffic

CATEGORY_TRAFFIC_HOURLY_SQL = """
SELECT (ts // 3600 + 1) * 3600 * 1000 AS window_end, category_id,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""


def category_traffic_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly views and exact distinct viewers per category (null category is a group)."""
    ev = views(user_behavior(spark, base_dir))
    return ev.groupBy(tumbling_window_end(F.col("ts"), HOUR), "category_id").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


ITEM_BEHAVIOR_COUNTS_DAILY_SQL = """
SELECT make_date(1970, 1, 1) + CAST(ts // 86400 AS INTEGER) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""


def item_behavior_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases and distinct buyers."""
    ev = user_behavior(spark, base_dir).where(F.col("behavior").isin(*BEHAVIORS))
    counted = [F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS]
    buyer = F.when(F.col("behavior") == "buy", F.col("user_id"))
    return ev.groupBy(utc_day(F.col("ts")).alias("day"), "item_id").agg(
        *counted, F.count_distinct(buyer).alias("buyers")
    )


PAGE_VIEWS_HOURLY_SQL = """
SELECT (ts // 3600 + 1) * 3600 * 1000 AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT (ts // 3600 + 1) * 3600 * 1000 AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

HOURLY_TRAFFIC_SQL = """
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) / count(DISTINCT user_id) AS views_per_visitor
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""


def hourly_views(events: DataFrame, size: int = HOUR) -> DataFrame:
    """``window_end, pv, uv`` per tumbling window of ``size`` seconds, over views."""
    return views(events).groupBy(tumbling_window_end(F.col("ts"), size)).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


def page_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per 1 h tumbling window."""
    ev = views(user_behavior(spark, base_dir))
    return ev.groupBy(tumbling_window_end(F.col("ts"), HOUR)).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewing users per 1 h tumbling window."""
    ev = views(user_behavior(spark, base_dir))
    return ev.groupBy(tumbling_window_end(F.col("ts"), HOUR)).agg(
        F.count_distinct("user_id").alias("uv")
    )


# Salt keys of the explicit two-stage hourly counts.
SALTS = 10

PAGE_VIEWS_HOURLY_SALTED_SQL = PAGE_VIEWS_HOURLY_SQL
UNIQUE_VISITORS_HOURLY_SALTED_SQL = UNIQUE_VISITORS_HOURLY_SQL


def page_views_hourly_salted(spark: SparkSession, base_dir: str, salts: int = SALTS) -> DataFrame:
    """Page views per hour counted in two explicit stages: per (hour, salt), then per hour.

    The salt is a hash of the row key, so a retried task puts every row under
    the same salt again and the result does not depend on it. Spark's partial
    aggregation already combines a busy hour map-side; the explicit stages
    spread the first shuffle of one hour over ``salts`` reducers.
    """
    ev = views(user_behavior(spark, base_dir))
    salt = F.pmod(F.xxhash64("seq"), F.lit(salts)).alias("salt")
    per_salt = ev.groupBy(tumbling_window_end(F.col("ts"), HOUR), salt).agg(F.count(F.lit(1)).alias("pv"))
    return per_salt.groupBy("window_end").agg(F.sum("pv").cast("bigint").alias("pv"))


def unique_visitors_hourly_salted(spark: SparkSession, base_dir: str, salts: int = SALTS) -> DataFrame:
    """Exact hourly unique visitors from per-salt distinct counts.

    The salt is a hash of the user, so each user falls under exactly one salt
    of an hour and the per-salt distinct counts add up exactly. No task holds
    an hour's whole set of users: the distinct step shuffles on (hour, salt,
    user).
    """
    ev = views(user_behavior(spark, base_dir))
    salt = F.pmod(F.xxhash64("user_id"), F.lit(salts)).alias("salt")
    per_salt = ev.groupBy(tumbling_window_end(F.col("ts"), HOUR), salt).agg(
        F.count_distinct("user_id").alias("uv")
    )
    return per_salt.groupBy("window_end").agg(F.sum("uv").cast("bigint").alias("uv"))


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly page views, exact unique visitors and views per visitor."""
    end = tumbling_end(F.col("ts"), HOUR)
    ev = views(user_behavior(spark, base_dir))
    agg = ev.groupBy(end.alias("_end")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )
    return agg.select(
        utc_timestamp(F.col("_end") - F.lit(HOUR)).alias("window_start"),
        utc_timestamp(F.col("_end")).alias("window_end"),
        "pv",
        "uv",
        (F.col("pv") / F.col("uv")).alias("views_per_visitor"),
    )


UNIQUE_VISITORS_DAILY_SQL = """
SELECT make_date(1970, 1, 1) + CAST(ts // 86400 AS INTEGER) AS day,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def unique_visitors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewing users per UTC day."""
    ev = views(user_behavior(spark, base_dir))
    return ev.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


UNIQUE_VISITORS_SLIDING_SQL = """
SELECT (ts // 300 + i) * 300 * 1000 AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior, range(1, 13) AS r(i)
WHERE behavior = 'pv' GROUP BY 1
"""


def unique_visitors_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewing users per 1 h window sliding every 5 min."""
    ev = views(user_behavior(spark, base_dir))
    counts = sliding_distinct_counts(ev, F.col("ts"), [], "user_id", ITEM_WINDOW, ITEM_SLIDE, "uv", "pv")
    return counts.select("window_end", "pv", "uv")


# --------------------------------------------------------------------------- approximate

def approx_unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact hourly views with a HyperLogLog++ estimate of distinct viewers (1% std. error)."""
    ev = views(user_behavior(spark, base_dir))
    return ev.groupBy(tumbling_window_end(F.col("ts"), HOUR)).agg(
        F.count(F.lit(1)).alias("pv"), approx_distinct("user_id").alias("uv_estimate")
    )


# Report items with at least 1% of a day's views.
HEAVY_SUPPORT = 0.01


def approx_hot_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter items per UTC day, with exact counts."""
    ev = views(user_behavior(spark, base_dir))
    day_index = F.floor(F.col("ts") / F.lit(DAY))
    hh = heavy_hitters(ev, day_index, F.col("item_id"), HEAVY_SUPPORT)
    return hh.select(
        F.date_from_unix_date(F.col("grp").cast("int")).alias("day"),
        F.col("item").alias("item_id"),
        F.col("est_cnt").cast("bigint").alias("est_cnt"),
        F.col("total_rows").cast("bigint").alias("total_views"),
    )
