"""Laws that hold between queries, over the whole scale-0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktide.plans import behavior, requests
from clicktide.sources.tables import page_requests, user_behavior


def test_sliding_counts_sum_to_rows_times_windows_per_row(spark, small_dir):
    views = behavior.views(user_behavior(spark, small_dir)).count()
    item_total = behavior.item_view_counts(spark, small_dir).agg(F.sum("cnt")).first()[0]
    assert item_total == views * (behavior.ITEM_WINDOW // behavior.ITEM_SLIDE)

    gets = requests.gets(page_requests(spark, small_dir)).count()
    url_total = requests.url_view_counts(spark, small_dir).agg(F.sum("cnt")).first()[0]
    assert url_total == gets * (requests.PAGE_WINDOW // requests.PAGE_SLIDE)


def test_unique_visitors_never_exceed_views(spark, small_dir):
    sliding = behavior.unique_visitors_sliding(spark, small_dir)
    assert sliding.where(F.col("uv") > F.col("pv")).count() == 0
    assert sliding.where(F.col("uv") < 1).count() == 0


def test_salted_counts_equal_plain_counts(spark, small_dir):
    plain = behavior.page_views_hourly(spark, small_dir).join(
        behavior.unique_visitors_hourly(spark, small_dir), "window_end"
    )
    salted = behavior.page_views_hourly_salted(spark, small_dir, salts=7).join(
        behavior.unique_visitors_hourly_salted(spark, small_dir, salts=7), "window_end"
    )
    assert plain.exceptAll(salted).count() == 0
    assert salted.exceptAll(plain).count() == 0


def test_sql_ranking_equals_dataframe_ranking(spark, small_dir):
    frame = behavior.hot_items(spark, small_dir)
    sql = behavior.hot_items_sql(spark, small_dir).select(*frame.columns)
    assert frame.exceptAll(sql).count() == 0
    assert sql.exceptAll(frame).count() == 0
