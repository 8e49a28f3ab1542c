"""Streaming jobs over small feeds with several files per hour folder, written for these tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktide.streaming import jobs as J
from clicktide.streaming.incremental import advance_marks, merge_runs, split_runs, window_runs
from clicktide.streaming.ranking import changes
from clicktide.streaming.sources import BEHAVIOR_SCHEMA, LINE_SCHEMA, behavior_stream, line_stream, text_lines, text_stream

DAY = 1_772_409_600  # 2026-03-02 00:00 UTC


def put_lines(spark, folder, start, files):
    """Write (file_name, lines) as one Parquet file each, in the order given."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(files, start):
        rows = [(i * 100 + k, name, k + 1, line) for k, line in enumerate(lines)]
        path = os.path.join(folder, f"{i:03d}.parquet")
        spark.createDataFrame(rows, LINE_SCHEMA).toPandas().astype({"line_no": "int32"}).to_parquet(path, index=False)
        os.utime(path, (DAY + i, DAY + i))


def view(user, item, second):
    return f"{user},{item},1,pv,{DAY + second}"


def get(second, url):
    hours, rest = divmod(second, 3600)
    return f"10.0.0.1 - - 02/03/2026:{hours:02d}:{rest // 60:02d}:{rest % 60:02d} +0000 GET {url}"


# The second and third files of each hour hold rows older than the first, which still count.
BEHAVIOR = [
    ("behavior/20260302/00/a.csv", [view(1, 5, 10)]),
    ("behavior/20260302/01/a.csv", [view(1, 5, 7300)]),
    ("behavior/20260302/01/b.csv", [view(2, 6, 20), view(3, 5, 3700)]),
    ("behavior/20260302/01/c.csv", [view(4, 6, 30)]),
    ("behavior/20260302/02/a.csv", [view(1, 7, 11000), view(9, 9, 40)]),
    ("behavior/20260302/02/b.csv", [view(2, 7, 7400)]),
]
ACCESS = [
    ("access/20260302/00/a.log", [get(10, "/a")]),
    ("access/20260302/01/a.log", [get(5000, "/a")]),
    ("access/20260302/01/b.log", [get(20, "/b"), get(30, "/b")]),
    ("access/20260302/02/a.log", [get(9000, "/c"), get(40, "/late")]),
    ("access/20260302/02/b.log", [get(4990, "/b")]),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def locations(tmp_path, name):
    return J.Locations(str(tmp_path / name / "out"), str(tmp_path / name / "check"))


def forget_last_commit(checkpoint):
    """Leave a checkpoint as if the job had died after writing its tables."""
    commits = checkpoint / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    last.unlink()


@pytest.mark.parametrize(("job", "table", "feed"), [
    (J.hot_items_job, J.hot_items_job_ranking, BEHAVIOR),
    (J.behavior_lines_hourly_job, J.hourly_table, BEHAVIOR),
    (J.hot_pages_job, J.hot_pages_job_ranking, ACCESS),
    (J.hot_pages_job, J.late_lines_table, ACCESS),
])
def test_results_do_not_depend_on_files_per_trigger(spark, tmp_path, job, table, feed):
    folder = str(tmp_path / "feed")
    put_lines(spark, folder, 0, feed)
    found = []
    for files in (1, 10):
        loc = locations(tmp_path, str(files))
        job(line_stream(spark, folder, files), loc).finish()
        found.append(rows(table(spark, loc)))
    assert found[0] and found[0] == found[1]


def test_older_rows_of_a_folder_count_in_the_hour_table(spark, tmp_path):
    folder, loc = str(tmp_path / "feed"), locations(tmp_path, "job")
    put_lines(spark, folder, 0, BEHAVIOR)
    J.behavior_lines_hourly_job(line_stream(spark, folder, 1), loc).finish()
    hour = 3_600_000
    first = DAY * 1000
    assert rows(J.hourly_table(spark, loc)) == [
        (first + hour, 3, 3), (first + 2 * hour, 1, 1), (first + 3 * hour, 2, 2), (first + 4 * hour, 1, 1)]


def test_a_resumed_run_reports_each_hour_once(spark, tmp_path):
    folder, loc = str(tmp_path / "feed"), locations(tmp_path, "job")
    put_lines(spark, folder, 0, BEHAVIOR[:2])
    J.behavior_lines_hourly_job(line_stream(spark, folder), loc).finish()
    assert len(rows(J.hourly_table(spark, loc))) == 2
    put_lines(spark, folder, 2, BEHAVIOR[2:])
    J.behavior_lines_hourly_job(line_stream(spark, folder), loc, close_at_end=False).finish()
    found = rows(J.hourly_table(spark, loc))
    assert len({r[0] for r in found}) == len(found)
    J.behavior_lines_hourly_job(line_stream(spark, folder), loc).finish()
    assert [r[1] for r in rows(J.hourly_table(spark, loc))] == [3, 1, 2, 1]


def put_views(spark, folder, views):
    """Write (seq, item, second, arrival second) as one file of a typed view each."""
    os.makedirs(folder)
    for seq, item, second, arrived in views:
        row = (seq, seq % 3, item, 1, "pv", DAY + second, dt.datetime.fromtimestamp(DAY + arrived, dt.UTC))
        path = os.path.join(folder, f"{seq}.parquet")
        frame = spark.createDataFrame([row], BEHAVIOR_SCHEMA).toPandas()
        frame.astype({"category_id": "int32", "arrival_time": "datetime64[us]"}).to_parquet(path, index=False)
        os.utime(path, (DAY + seq, DAY + seq))


def test_upserted_traffic_is_the_same_for_any_grouping_and_after_a_replay(spark, tmp_path):
    folder = str(tmp_path / "feed")
    seconds = [(0, 10, 10), (1, 7300, 3605), (2, 20, 3610), (3, 3590, 3620), (4, 9000, 7205), (5, 7205, 7210)]
    put_views(spark, folder, [(seq, 5, second, arrived) for seq, second, arrived in seconds])
    found = []
    for files in (1, 10):
        loc = locations(tmp_path, str(files))
        J.hourly_traffic_upsert_job(behavior_stream(spark, folder, files), loc).finish()
        found.append(rows(J.traffic_table(spark, loc)))
    assert found[0] == found[1]
    assert sum(pv for _, pv, _ in found[0]) == len(seconds)

    loc = locations(tmp_path, "1")
    forget_last_commit(tmp_path / "1" / "check" / "events")
    J.hourly_traffic_upsert_job(behavior_stream(spark, folder, 1), loc).finish()
    assert rows(J.traffic_table(spark, loc)) == found[0]


def test_changelog_keeps_one_count_for_all_windows_of_a_view(spark, tmp_path):
    folder = str(tmp_path / "feed")
    views = [(0, 5, 10, 10), (1, 6, 90000, 90000), (2, 6, 20, 90010)]
    put_views(spark, folder, views)
    want = Counter((DAY + s // 300 * 300 + 300 * i, item) for _, item, s, _ in views for i in range(1, 13))

    def live(loc):
        found = set()
        for change in J.changelog_table(spark, loc).orderBy("change_seq").collect():
            row = tuple(change)[2:]
            assert (row in found) != change.is_add
            found ^= {row}
        return {(end // 1000, item): n for end, _, item, n in found}

    for files in (1, 10):
        loc = locations(tmp_path, str(files))
        J.hot_items_changelog_job(behavior_stream(spark, folder, files), loc).finish()
        assert live(loc) == want
        assert spark.read.parquet(loc.table("counts")).count() == len(views)
    forget_last_commit(tmp_path / "1" / "check" / "counts")
    J.hot_items_changelog_job(behavior_stream(spark, folder, 1), locations(tmp_path, "1")).finish()
    assert live(locations(tmp_path, "1")) == want


def test_jobs_read_plain_text_files(spark, tmp_path):
    for i, (name, lines) in enumerate(BEHAVIOR):
        path = tmp_path / "feed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (DAY + i, DAY + i))
    loc = locations(tmp_path, "job")
    J.behavior_lines_hourly_job(text_stream(spark, str(tmp_path / "feed" / "behavior"), 2), loc).finish()
    assert [r[1] for r in rows(J.hourly_table(spark, loc))] == [3, 1, 2, 1]


def windows_of(seconds):
    return Counter((DAY + s // 5 * 5 + 5 * i, url) for url, at in seconds.items() for s in at for i in range(1, 121))


def test_lines_of_a_batch_are_parsed_once(spark, tmp_path, monkeypatch):
    folder, loc, seen, parse = str(tmp_path / "feed"), locations(tmp_path, "job"), spark.sparkContext.accumulator(0), J.parse_access_lines

    def counted(line):
        seen.add(1)
        return line

    monkeypatch.setattr(J, "parse_access_lines", lambda lines: parse(lines.withColumn("line", F.udf(counted)("line"))))
    put_lines(spark, folder, 0, ACCESS)
    J.hot_pages_job(line_stream(spark, folder), loc, close_at_end=False).finish()
    assert seen.value == sum(len(lines) for _, lines in ACCESS)


@pytest.mark.parametrize(("job", "table"), [
    (J.hot_items_job, J.hot_items_job_ranking), (J.behavior_lines_hourly_job, J.hourly_table), (J.hot_items_sql_job, J.changelog_table)])
def test_extreme_times_pass_through(spark, tmp_path, job, table):
    """A time near the limit of its type lies in no window; one before 1970 lies in its own."""
    folder, loc = str(tmp_path / "feed"), locations(tmp_path, "job")
    put_lines(spark, folder, 0, [("behavior/20260302/00/a.csv", ["1,5,1,pv,9223372036854775000", "1,5,1,pv,-100"])])
    job(line_stream(spark, folder), loc).finish()
    ends = sorted(r.window_end for r in table(spark, loc).collect())
    assert ends == ([0] if job is J.behavior_lines_hourly_job else list(range(0, 3_600_000, 300_000)))


def test_text_files_keep_their_lines(spark, tmp_path):
    folder = tmp_path / "access" / "20260302" / "00"
    folder.mkdir(parents=True)
    (folder / "a.log").write_bytes("\ufeffone\r\n\n\ntwo\rthree\none\n".encode())
    (folder / "b.log").write_bytes(b"")
    (folder / "c.log").write_bytes(b"\nopen end")
    got = text_lines(spark, str(tmp_path / "access")).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in got] == [
        *(("access/20260302/00/a.log", i, line) for i, line in enumerate(["\ufeffone\r", "", "", "two\rthree", "one"], 1)),
        ("access/20260302/00/c.log", 1, ""), ("access/20260302/00/c.log", 2, "open end")]
    assert len({r.line_id for r in got}) == len(got)


def test_ranks_have_no_gap_after_any_change(spark):
    schema = "window_end long, rk long, item_id long, cnt long"
    old = [(1, 1, 5, 9), (1, 2, 6, 8), (1, 3, 7, 7), (2, 1, 5, 1), (3, 1, 4, 4), (3, 2, 5, 4)]
    new = [(1, 1, 5, 9), (1, 2, 8, 9), (1, 3, 7, 7), (1, 4, 6, 1), (2, 1, 5, 1), (3, 1, 5, 6), (4, 1, 1, 1)]
    log = changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "item_id", 2).orderBy("change_seq").collect()
    live = set(old)
    for change in log:
        row = tuple(change)[2:]
        assert (row in live) != change.is_add
        live ^= {row}
        ranks = sorted(rk for end, rk, _, _ in live if end == change.window_end)
        assert ranks == list(range(1, len(ranks) + 1))
    assert live == set(new) and all(c.window_end != 2 and (c.window_end, c.rk) != (1, 1) for c in log)


def test_open_windows_are_kept_as_runs_and_not_one_by_one(spark):
    gets = spark.createDataFrame([("/a", 1000), ("/a", 1001), ("/b", 1003)], "url string, t long")
    runs = window_runs(gets, F.col("t"), F.lit(None).cast("long"), ["url"], 600, 5)
    assert sorted(map(tuple, runs.collect())) == [("/a", 201, 320, 2), ("/b", 201, 320, 1)]
    final, still_open = split_runs(merge_runs(runs, runs, ["url"]), 250)
    assert sorted(map(tuple, final.collect())) == [("/a", 201, 250, 4), ("/b", 201, 250, 2)]
    assert sorted(map(tuple, still_open.collect())) == [("/a", 251, 320, 4), ("/b", 251, 320, 2)]


def test_watermarks_of_a_batch_are_read_at_once(spark, tmp_path):
    table = str(tmp_path / "marks")
    advance_marks(spark.createDataFrame([("a", 50), ("b", 90)], "folder string, t long"), table, "folder", F.col("t"), 0)
    batch = spark.createDataFrame([("b", 95), ("c", 70)], "folder string, t long")
    spark.sparkContext.setJobGroup("all of it", "")
    marks = advance_marks(batch, table, "folder", F.col("t"), 1)
    spark.sparkContext.setJobGroup("one look", "")
    before = marks.newest_before
    spark.sparkContext.setJobGroup("", "")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    assert (marks.after, before, marks.newest_after) == (95, 90, 95)
    assert sorted(map(tuple, marks.by_folder.collect())) == [("a", None), ("b", 50), ("c", 95)]
    assert len(jobs("one look")) > 0, "only jobs that need the newest event before a batch look it up"
