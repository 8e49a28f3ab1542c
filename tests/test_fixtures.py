"""Hand-built inputs for window edges, ties, reports, lateness and irregular lines.

The rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.plans import behavior, ingest, late_data
from clicktide.sources.tables import table_path

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

BEHAVIOR_ROWS = [
    (1, 101, 1, "pv", T0),
    (2, 101, 1, "pv", T0 + 10),
    (1, 101, 1, "pv", T0 + 20),
    (3, 102, 1, "pv", T0 + 30),
    (1, 102, 1, "pv", T0 + 40),
    (4, 103, 2, "buy", T0 + 50),
    (2, 103, 2, "pv", T0 + 60),
    (2, 104, 2, "pv", T0 + 70),
    (3, 105, 2, "pv", T0 + 299),
    (3, 106, 3, "pv", T0 + 300),
    (5, 106, 3, "PV", T0 + 310),
    (5, 106, 3, "pv", T0 + 3599),
    (5, 107, 3, "pv", T0 + 3600),
]

UB_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)


@pytest.fixture(scope="module")
def behavior_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("behavior"))
    rows = [
        (i + 1, u, it, c, b, ts, dt.datetime.fromtimestamp(ts + 1, dt.timezone.utc))
        for i, (u, it, c, b, ts) in enumerate(BEHAVIOR_ROWS)
    ]
    spark.createDataFrame(rows, UB_SCHEMA).write.parquet(table_path(base, "user_behavior"))
    return base


def ms(sec: int) -> int:
    return (T0 + sec) * 1000


def _ranking(df, window_end_ms):
    rows = df.where(F.col("window_end") == window_end_ms).orderBy("rk").collect()
    return [(r["item_id"], r["cnt"]) for r in rows]


def test_window_edges_ties_and_case(spark, behavior_dir):
    ranked = behavior.hot_items(spark, behavior_dir)
    assert ranked.count() == 83
    assert ranked.select("window_end").distinct().count() == 24
    assert _ranking(ranked, ms(300)) == [(101, 3), (102, 2), (103, 1), (104, 1), (105, 1)]
    assert _ranking(ranked, ms(600)) == [(101, 3), (102, 2), (103, 1), (104, 1), (105, 1)]
    assert _ranking(ranked, ms(3600)) == [(101, 3), (102, 2), (106, 2), (103, 1), (104, 1)]
    assert _ranking(ranked, ms(3900)) == [(106, 2), (107, 1)]
    assert _ranking(ranked, ms(7200)) == [(107, 1)]


def test_report_layout(spark, behavior_dir):
    reports = behavior.hot_items_report(spark, behavior_dir)
    text = reports.where(F.col("window_end") == (T0 + 3900) * 1000).first()["report"]
    assert text == (
        "================== 2024-01-01 01:05:00.0 ========================\n\n"
        "No: 1\titemId: 106\tcount: 2\twindowEnd: 1704071100000\n\n"
        "No: 2\titemId: 107\tcount: 1\twindowEnd: 1704071100000\n\n"
        "============================================================\n\n"
    )


def test_hourly_views_and_visitors(spark, behavior_dir):
    pv = {r[0]: r[1] for r in behavior.page_views_hourly(spark, behavior_dir).collect()}
    uv = {r[0]: r[1] for r in behavior.unique_visitors_hourly(spark, behavior_dir).collect()}
    assert pv == {1704070800000: 10, 1704074400000: 1}
    assert uv == {1704070800000: 4, 1704074400000: 1}


def test_sliding_counts_sum_to_rows_times_windows(spark, behavior_dir):
    counts = behavior.item_view_counts(spark, behavior_dir)
    views = sum(1 for r in BEHAVIOR_ROWS if r[3] == "pv")
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * views


# Access lines in arrival order; line 4 is a POST that still moves the watermark.
ACCESS_LINES = [
    "10.0.0.1 - - 01/01/2024:10:00:01 +0000 GET /a",
    "10.0.0.2 - - 01/01/2024:10:00:02 +0000 GET /b",
    "10.0.0.3 - - 01/01/2024:10:00:03 +0000 GET /b",
    "10.0.0.4 - - 01/01/2024:10:00:10 +0000 POST /x",
    "10.0.0.5 - - 01/01/2024:10:00:04 +0000 GET /a",
    "10.0.0.6 - - 01/01/2024:10:00:04 +0000 GET /a",
    "10.0.0.7 - - 01/01/2024:10:01:06 +0000 GET /c",
    "10.0.0.8 - - 01/01/2024:10:00:04 +0000 GET /b",
    "10.0.0.9 - - 01/01/2024:10:11:01 +0000 GET /c",
    "10.0.0.10 - - 01/01/2024:10:00:04 +0000 GET /b",
    "10.0.0.11 - - 01/01/2024:10:00:05 +0000 GET /b",
]

PR_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)


@pytest.fixture(scope="module")
def requests_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("requests"))
    rows = []
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    for i, line in enumerate(ACCESS_LINES):
        ip, user, _, when, _, method, url = line.split(" ")
        t = dt.datetime.strptime(when, "%d/%m/%Y:%H:%M:%S").replace(tzinfo=dt.timezone.utc)
        rows.append((i + 1, ip, user, t, method, url, start + dt.timedelta(seconds=i)))
    spark.createDataFrame(rows, PR_SCHEMA).write.parquet(table_path(base, "page_requests"))
    return base


def test_lateness_statuses_per_line(spark, requests_dir):
    status = late_data.lateness_status(spark, requests_dir)
    per_line = {
        r["seq"]: (r["on_time"], r["late"], r["expired"])
        for r in status.groupBy("seq")
        .agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("on_time", "late", "expired")])
        .collect()
    }
    for seq in (1, 2, 3, 7, 9):
        assert per_line[seq] == (120, 0, 0)
    assert per_line[5] == per_line[6] == (119, 1, 0)
    assert per_line[8] == (107, 12, 1)
    assert per_line[10] == (0, 0, 120)
    assert per_line[11] == (0, 1, 119)
    late = [r["seq"] for r in late_data.late_requests(spark, requests_dir).collect()]
    assert late == [10]


def test_first_and_final_rankings(spark, requests_dir):
    def ranking(df, hhmmss):
        h, m, s = hhmmss
        end = int(dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc).timestamp()) * 1000
        return [(r["url"], r["cnt"]) for r in df.where(F.col("window_end") == end).orderBy("rk").collect()]

    first = late_data.hot_pages_first(spark, requests_dir)
    final = late_data.hot_pages_final(spark, requests_dir)
    assert ranking(first, (10, 0, 5)) == [("/b", 2), ("/a", 1)]
    assert ranking(final, (10, 0, 5)) == [("/a", 3), ("/b", 2)]
    assert ranking(first, (10, 0, 10)) == [("/a", 3), ("/b", 2)]
    assert ranking(final, (10, 0, 10)) == [("/a", 3), ("/b", 3)]
    assert ranking(final, (10, 10, 0)) == [("/a", 3), ("/b", 3), ("/c", 1)]
    assert ranking(first, (10, 10, 5)) == [("/c", 1)]
    assert ranking(final, (10, 10, 5)) == [("/b", 1), ("/c", 1)]
    assert late_data.page_counts_latest(spark, requests_dir).agg(F.sum("cnt")).first()[0] == 960


def test_changelog_turns_first_into_final(spark, requests_dir):
    first = {tuple(r) for r in late_data.hot_pages_first(spark, requests_dir).collect()}
    final = {tuple(r) for r in late_data.hot_pages_final(spark, requests_dir).collect()}
    log = late_data.ranking_changelog(spark, requests_dir).collect()
    retracted = {tuple(r[:4]) for r in log if not r["is_add"]}
    added = {tuple(r[:4]) for r in log if r["is_add"]}
    assert (first - retracted) | added == final


# Irregular lines; each is made up for the test.
BEHAVIOR_LINES = [
    ("1,101,1,pv,1704067200,extra", None),
    ("userId,itemId,categoryId,behavior,ts", "bad_number"),
    ("1,101,1,pv,", "bad_number"),
    ("", "empty"),
    ("   ", "empty"),
    ("1,101,2147483648,pv,1704067200", "out_of_range"),
    ("1, 101,1,pv,1704067200", None),
    ("1;101;1;pv;1704067200", "too_few_fields"),
    ("1,101,1,pv,1704067200.5", "bad_number"),
    ("﻿1,101,1,pv,1704067200", "bad_number"),
    ("1,101,1,pv,1704067200\r", None),
    ("NULL,101,1,pv,1704067200", "bad_number"),
    ("1,101,,pv,1704067200", "bad_number"),
    ("99999999999999999999,1,1,pv,1", "out_of_range"),
]

ACCESS_LINES_ODD = [
    ("10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a", None),
    ("10.0.0.1 - - 17/05/2015:10:05:03 +0800 GET /a", None),
    ("10.0.0.1 - - 32/05/2015:10:05:03 +0000 GET /a", "bad_time"),
    ("10.0.0.1 - - 7/5/2015:10:05:03 +0000 GET /a", "bad_time"),
    ("10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET", "too_few_tokens"),
    ("10.0.0.1  - 17/05/2015:10:05:03 +0000 GET /a", "empty_token"),
    ("10.0.0.1 - - 29/02/2015:10:05:03 +0000 GET /a", "bad_time"),
    ("10.0.0.1 - - 17/05/2015:24:00:00 +0000 GET /a", "bad_time"),
    ("10.0.0.1 - - 17/05/2015:10:05:03 +1500 GET /a", "bad_time"),
    ("10.0.0.1 - - [17/05/2015:10:05:03 +0000] GET /a", "bad_time"),
    ("10.0.0.1 - - 17/05/2015:10:05:03 -0500 get /a HTTP/1.1", None),
    ("", "empty"),
]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


@pytest.fixture(scope="module")
def lines_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("lines"))
    for name, lines, folder in (
        ("behavior_lines", BEHAVIOR_LINES, "behavior/20240101/00/node-00.csv"),
        ("access_lines", ACCESS_LINES_ODD, "access/20240101/00/node-00.log"),
    ):
        rows = [(i + 1, folder, i + 1, text) for i, (text, _) in enumerate(lines)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(table_path(base, name))
    return base


def test_behavior_line_reasons(spark, lines_dir):
    rejects = {r["line_id"]: r["reason"] for r in ingest.behavior_rejects(spark, lines_dir).collect()}
    accepted = {r["line_id"] for r in ingest.behavior_ingest(spark, lines_dir).collect()}
    for i, (_, reason) in enumerate(BEHAVIOR_LINES, start=1):
        assert rejects.get(i) == reason, (i, BEHAVIOR_LINES[i - 1])
        assert (i in accepted) == (reason is None)


def test_access_line_reasons_and_offsets(spark, lines_dir):
    rejects = {r["line_id"]: r["reason"] for r in ingest.access_log_rejects(spark, lines_dir).collect()}
    for i, (_, reason) in enumerate(ACCESS_LINES_ODD, start=1):
        assert rejects.get(i) == reason, (i, ACCESS_LINES_ODD[i - 1])
    times = {
        r["line_id"]: r["t"]
        for r in ingest.access_log_ingest(spark, lines_dir).select("line_id", F.unix_millis("event_time").alias("t")).collect()
    }
    assert times[1] == 1431857103000
    assert times[2] == 1431828303000
    assert times[11] == 1431857103000 + 5 * 3600 * 1000


def test_strict_mode_fails_on_a_bad_line(spark, lines_dir):
    with pytest.raises(Exception, match="rejected line"):
        ingest.behavior_ingest(spark, lines_dir, strict=True).collect()
