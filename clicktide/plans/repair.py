"""Events whose item category is missing or stray get the category that most rows of the item carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.plans.tables import write_by_day
from clicktide.sources.tables import user_behavior

CATEGORY_REPAIR_SQL = """
WITH counted AS (SELECT item_id, category_id, count(*) AS n FROM user_behavior WHERE category_id IS NOT NULL GROUP BY ALL),
usual AS (SELECT item_id, category_id AS usual FROM counted
          QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category_id) = 1)
SELECT seq, user_id, item_id, usual AS category_id, behavior, ts, arrival_time,
       CASE WHEN usual IS NULL THEN 'unknown' WHEN category_id IS NULL THEN 'filled' WHEN category_id = usual THEN 'kept' ELSE 'changed' END AS status
FROM user_behavior LEFT JOIN usual USING (item_id)
"""


def usual_categories(events: DataFrame) -> DataFrame:
    """item_id, usual: the category of most rows of an item, the smallest of several; none for items without a category."""
    counted = events.where("category_id is not null").groupBy("item_id", "category_id").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", (-F.col("category_id").cast("long")).alias("back"))).alias("best")
    return counted.groupBy("item_id").agg(best).select("item_id", (-F.col("best.back")).cast("int").alias("usual"))


def repair_categories(events: DataFrame) -> DataFrame:
    """All ``events`` with the usual category of their item, and ``status``: kept, filled, changed or unknown.

    The table of items has one row each, so a popular item can be joined in several tasks (adaptive skew join).
    """
    given, usual = F.col("category_id"), F.col("usual")
    status = F.when(usual.isNull(), "unknown").when(given.isNull(), "filled").when(given == usual, "kept").otherwise("changed")
    joined = events.join(usual_categories(events), "item_id", "left").withColumn("status", status).withColumn("category_id", usual)
    return joined.select(*events.columns, "status")


def category_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour feed with repaired categories."""
    return repair_categories(user_behavior(spark, base_dir))


def write_repaired_events(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the repaired feed in folders by day below ``path``, which must not exist yet, and return it."""
    repaired = category_repair(spark, base_dir)
    write_by_day(repaired, F.col("ts"), path)
    return spark.read.schema(repaired.schema).parquet(path).select(repaired.columns)
