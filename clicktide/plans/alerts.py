"""Hours with unusually many or few views, compared with the same hour of other days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR, to_millis, window_index
from clicktide.plans.behavior import views
from clicktide.sources.lines import MOST_SECONDS, accepted_behavior, parse_behavior_lines, rejected_lines
from clicktide.streaming.sources import text_lines

DAY_HOURS = 24
#: An hour is unusual with more than so many times the usual views, or less than the usual views divided by it.
FACTOR = 2


def judged_hours(events: DataFrame) -> DataFrame:
    """hour (since the epoch) and its views: every hour of each UTC day with a view, from the first view's hour to the last's."""
    seen = views(events).where(F.col("ts").between(-MOST_SECONDS, MOST_SECONDS))
    hourly = seen.groupBy(window_index(F.col("ts"), HOUR).alias("hour")).agg(F.count("*").alias("views"))
    day = window_index(F.col("hour"), DAY_HOURS)
    ends = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    silent = hourly.select(day.alias("day")).distinct().select(
        F.explode(F.sequence(F.col("day") * DAY_HOURS, F.col("day") * DAY_HOURS + DAY_HOURS - 1)).alias("hour"), F.lit(0).cast("long").alias("views"))
    every = hourly.unionByName(silent).groupBy("hour").agg(F.max("views").alias("views"))
    return every.join(F.broadcast(ends)).where("hour between first and last").select("hour", "views")  # ends has one row


def _median_without(ordered: Column, value: Column) -> Column:
    """The median of an ordered array after one ``value`` in it is left out; null if nothing remains."""
    place, rest = F.array_position(ordered, value), F.size(ordered) - 1

    def at(i: Column) -> Column:
        return F.try_element_at(ordered, (i + (i >= place).cast("int")).cast("int"))

    return F.when(rest > 0, (at(F.floor((rest + 1) / 2)) + at(F.floor(rest / 2) + 1)) / 2)


def traffic_alerts(events: DataFrame) -> DataFrame:
    """window_end, alert, views, usual: hours with over twice, or under half, the median views at that time on other days.

    Views are counted by hour first; what is compared then is one number per day.
    """
    hours = judged_hours(events).withColumn("time", F.pmod("hour", F.lit(DAY_HOURS)))
    same_time = hours.groupBy("time").agg(F.sort_array(F.collect_list("views")).alias("ordered"))
    usual = hours.join(same_time, "time").withColumn("usual", _median_without(F.col("ordered"), F.col("views")))
    alert = F.when(F.col("views") > FACTOR * F.col("usual"), "high").when(F.col("views") < F.col("usual") / FACTOR, "low")
    return usual.select(to_millis((F.col("hour") + 1) * HOUR).alias("window_end"), alert.alias("alert"), "views", "usual").where("alert is not null")


def write_traffic_alerts(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Read the behaviour CSV files below ``feed_dir``, write ``quarantine/`` and ``traffic_alerts/``, and return the latter.

    Neither folder may exist yet below ``out_dir``.
    """
    parsed = parse_behavior_lines(text_lines(spark, feed_dir))
    rejected_lines(parsed).write.parquet(f"{out_dir}/quarantine")
    found = traffic_alerts(accepted_behavior(parsed))
    found.write.parquet(f"{out_dir}/traffic_alerts")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/traffic_alerts")
