"""Physical plans: filters and columns reach the scan, rankings use WindowGroupLimit, no Python."""

from __future__ import annotations

from clicktide.plans import behavior, requests


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_plan(spark, small_dir):
    text = plan(behavior.hot_items(spark, small_dir))
    assert "WindowGroupLimit" in text
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in text
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_hot_pages_plan(spark, small_dir):
    text = plan(requests.hot_pages(spark, small_dir))
    assert "WindowGroupLimit" in text
    assert "EqualTo(method,GET)" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_crawler_share_reads_the_views_once(spark, small_dir):
    text = plan(behavior.crawler_share_hourly(spark, small_dir))
    assert text.count("FileScan") == 1
