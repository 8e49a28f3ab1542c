"""What visitors do over time: the next item they view, their way to a purchase, rising items, and their return.

All queries read the typed behaviour feed. Behaviour codes are matched exactly. Redelivered copies make no difference,
except to ``surging_items``, which counts every row. Each query has a DuckDB statement beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, to_millis, utc_day, window_index
from clicktide.operators.topn import top_n
from clicktide.plans.behavior import TOP_N, views
from clicktide.sources.lines import accepted_behavior, parse_behavior_lines, rejected_lines
from clicktide.sources.tables import user_behavior
from clicktide.streaming.sources import text_lines

#: Two views belong together if the second follows within so many seconds.
VISIT_GAP = 1800
#: Hours that an hour's views are compared with.
HOURS_BEFORE = 24


# --------------------------------------------------------------------------- viewed next

NEXT_ITEMS_SQL = """
WITH ordered AS (
  SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
  FROM user_behavior WHERE behavior = 'pv'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)),
counted AS (
  SELECT item_id, next_item_id, count(*) AS steps FROM ordered
  WHERE next_item_id <> item_id AND next_ts - ts <= 1800 GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS rk,
         sum(steps) OVER (PARTITION BY item_id) AS leaving
  FROM counted)
SELECT item_id, rk, next_item_id, steps, steps / leaving AS share FROM ranked WHERE rk <= 5
"""


def item_steps(events: DataFrame) -> DataFrame:
    """item_id, next_item_id, steps: how often a user's next view within VISIT_GAP is one of another item.

    A user's views are put in order hour by hour, so the history of a crawler spreads over many tasks. The first view of
    an hour is also given to the hour before, as the view that may follow its last one. Nothing later can be near enough.
    """
    seen = views(events).select("user_id", "item_id", "ts", window_index(F.col("ts"), HOUR).alias("hour")).distinct()
    first = seen.groupBy("user_id", "hour").agg(F.min(F.struct("ts", "item_id")).alias("first"))
    follower = first.select("user_id", "first.item_id", "first.ts", (F.col("hour") - 1).alias("hour"))
    order = Window.partitionBy("user_id", "hour").orderBy("ts", "item_id")
    pairs = seen.union(follower).select("item_id", "ts", F.lead("item_id").over(order).alias("next_item_id"), F.lead("ts").over(order).alias("next_ts"))
    steps = pairs.where((F.col("next_item_id") != F.col("item_id")) & (F.col("next_ts") - F.col("ts") <= VISIT_GAP))
    return steps.groupBy("item_id", "next_item_id").agg(F.count("*").alias("steps"))


def next_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item the 5 items viewed next most often, with their share of all steps that leave the item."""
    steps = item_steps(user_behavior(spark, base_dir))
    leaving = steps.groupBy("item_id").agg(F.sum("steps").alias("leaving"))
    ranked = top_n(steps, ["item_id"], [F.desc("steps"), F.asc("next_item_id")], TOP_N)
    return ranked.join(leaving, "item_id").select(
        "item_id", "rk", "next_item_id", "steps", (F.col("steps") / F.col("leaving")).alias("share"))


# --------------------------------------------------------------------------- bought together

BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
items AS (SELECT item_id, count(*) AS buyers FROM bought GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS common_buyers
  FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT p.item_id, row_number() OVER (PARTITION BY p.item_id ORDER BY common_buyers DESC, o.buyers, other_item_id) AS rk,
       other_item_id, common_buyers, common_buyers / i.buyers AS share,
       common_buyers * (SELECT count(DISTINCT user_id) FROM bought) / (i.buyers * o.buyers) AS lift
FROM pairs AS p JOIN items AS i ON i.item_id = p.item_id JOIN items AS o ON o.item_id = other_item_id
QUALIFY rk <= 5
"""


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item the 5 items that most of its buyers also bought, with share of buyers and lift.

    Each pair of a buyer's different items is counted once, for both directions, and combined before it is shuffled.
    The work grows with the square of what one user buys; adaptive execution splits a user with very many purchases.
    """
    bought = user_behavior(spark, base_dir).where("behavior = 'buy'").select("user_id", "item_id").distinct()
    items = bought.groupBy("item_id").agg(F.count("*").alias("buyers"))
    everyone = bought.agg(F.count_distinct("user_id").alias("users"))
    later = bought.select("user_id", F.col("item_id").alias("other_item_id"))
    once = bought.join(later, "user_id").where("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("common_buyers"))
    both = F.array(F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    pairs = once.select(F.explode(both).alias("pair"), "common_buyers").select("pair.*", "common_buyers")
    others = items.select(F.col("item_id").alias("other_item_id"), F.col("buyers").alias("other_buyers"))
    ranked = top_n(pairs.join(others, "other_item_id"), ["item_id"],
                   [F.desc("common_buyers"), F.asc("other_buyers"), F.asc("other_item_id")], TOP_N)
    lift = F.col("common_buyers") * F.col("users") / (F.col("buyers") * F.col("other_buyers"))
    return ranked.join(items, "item_id").join(F.broadcast(everyone)).select(  # everyone has one row
        "item_id", "rk", "other_item_id", "common_buyers", (F.col("common_buyers") / F.col("buyers")).alias("share"), lift.alias("lift"))


# --------------------------------------------------------------------------- purchase funnel

ITEM_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min(ts) AS v FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, v, min(ts) AS c FROM v JOIN user_behavior USING (user_id, item_id)
      WHERE behavior = 'cart' AND ts >= v GROUP BY ALL),
b AS (SELECT user_id, item_id, min(ts) AS b FROM c JOIN user_behavior USING (user_id, item_id)
      WHERE behavior = 'buy' AND ts >= c GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(c) AS carters, count(b) AS buyers, count(b) / count(*) AS conversion
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""


def _times(behavior: str) -> Column:
    """The different times at which a code occurs in the group."""
    return F.collect_set(F.when(F.col("behavior") == behavior, F.col("ts")))


def _first_from(times: str, start: str) -> Column:
    """The first of some times at or after another one; null if there is none or no start."""
    return F.array_min(F.filter(times, lambda t: t >= F.col(start)))


def item_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: users who viewed it, then put it in the cart, then bought it.

    One aggregation by user and item holds all that the order of the steps depends on: the first view, and the times of
    the far rarer other events. Events are never joined with each other.
    """
    events = user_behavior(spark, base_dir).where(F.col("behavior").isin("pv", "cart", "buy"))
    first_view = F.min(F.when(F.col("behavior") == "pv", F.col("ts"))).alias("viewed")
    users = events.groupBy("user_id", "item_id").agg(first_view, _times("cart").alias("carts"), _times("buy").alias("buys"))
    users = users.where("viewed is not null").withColumn("carted", _first_from("carts", "viewed")).withColumn("bought", _first_from("buys", "carted"))
    counts = users.groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"))
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


# --------------------------------------------------------------------------- rising items

SURGING_ITEMS_SQL = """
WITH hourly AS (
  SELECT item_id, floor(ts / 3600)::BIGINT AS hour, count(*) AS cnt FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
compared AS (
  SELECT *, coalesce(sum(cnt) OVER (PARTITION BY item_id ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS day_before
  FROM hourly),
ranked AS (
  SELECT *, 24 * cnt - day_before AS surge, row_number() OVER (PARTITION BY hour ORDER BY 24 * cnt - day_before DESC, item_id) AS rk
  FROM compared WHERE 24 * cnt > day_before)
SELECT (hour + 1) * 3600000 AS window_end, rk, item_id, cnt, day_before, surge FROM ranked WHERE rk <= 5
"""


def surging_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour the 5 items whose views exceed their hourly average of the day before by most.

    Views are counted per item and hour first. The day before is a sum over at most 24 of these rows.
    """
    hour = window_index(F.col("ts"), HOUR).alias("hour")
    hourly = views(user_behavior(spark, base_dir)).groupBy("item_id", hour).agg(F.count("*").alias("cnt"))
    before = F.sum("cnt").over(Window.partitionBy("item_id").orderBy("hour").rangeBetween(-HOURS_BEFORE, -1))
    compared = hourly.withColumn("day_before", F.coalesce(before, F.lit(0)).cast("long"))
    rising = compared.withColumn("surge", HOURS_BEFORE * F.col("cnt") - F.col("day_before")).where("surge > 0")
    ranked = top_n(rising, ["hour"], [F.desc("surge"), F.asc("item_id")], TOP_N)
    return ranked.select(to_millis((F.col("hour") + 1) * HOUR).alias("window_end"), "rk", "item_id", "cnt", "day_before", "surge")


# --------------------------------------------------------------------------- return of visitors

VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, (to_timestamp(ts) AT TIME ZONE 'UTC')::DATE AS day FROM user_behavior WHERE behavior = 'pv'),
known AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM days),
counted AS (SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS returned FROM known GROUP BY ALL)
SELECT first_day, days_later, max(returned) FILTER (days_later = 0) OVER (PARTITION BY first_day) AS visitors, returned,
       returned / visitors AS retention
FROM counted
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first day of visit and number of days later: how many of that day's new visitors were there again."""
    days = views(user_behavior(spark, base_dir)).select("user_id", utc_day(F.col("ts")).alias("day")).distinct()
    known = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counted = known.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("returned"))
    visitors = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return counted.select("first_day", "days_later", visitors.alias("visitors"), "returned", (F.col("returned") / visitors).alias("retention"))


# --------------------------------------------------------------------------- abandoned carts

def abandoned_carts(events: DataFrame, least_age: int = 86_400) -> DataFrame:
    """user_id, item_id, category_id, cart_ts: items last put in a cart ``least_age`` seconds or more ago and not bought since.

    Ages are counted from the newest of all ``events`` (user_id, item_id, category_id, behavior, ts). A purchase in the
    same second counts. One aggregation by user and item keeps the latest cart row and the latest purchase.
    """
    newest = events.agg(F.max("ts").alias("newest"))
    cart = F.max(F.when(F.col("behavior") == "cart", F.struct("ts", (-F.col("category_id").cast("long")).alias("category")))).alias("cart")
    bought = F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("bought")
    latest = events.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id").agg(cart, bought)
    left = latest.where("cart is not null and (bought is null or bought < cart.ts)").join(F.broadcast(newest))  # one row
    return left.where(F.col("cart.ts") <= F.col("newest") - least_age).select(
        "user_id", "item_id", (-F.col("cart.category")).cast("int").alias("category_id"), F.col("cart.ts").alias("cart_ts"))


def write_abandoned_carts(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Read the behaviour CSV files below ``feed_dir``, write ``quarantine/`` and ``abandoned_carts/``, and return the latter.

    Neither folder may exist yet below ``out_dir``.
    """
    parsed = parse_behavior_lines(text_lines(spark, feed_dir))
    rejected_lines(parsed).write.parquet(f"{out_dir}/quarantine")
    found = abandoned_carts(accepted_behavior(parsed))
    found.write.parquet(f"{out_dir}/abandoned_carts")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/abandoned_carts")
