"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.operators.arrival import with_arrival_prefix, with_prior_max, with_running_count
from clicktide.operators.changelog import table_diff
from clicktide.operators.dedup import first_arrival
from clicktide.operators.sketches import heavy_hitters
from clicktide.operators.topn import top_n
from clicktide.operators.windows import AT, UNTIL, best_of_batch, ranked_windows


def test_prior_max_and_running_count_match_a_scan(spark):
    rng = random.Random(7)
    # Many rows share an arrival stamp, so the order key is only unique with seq.
    rows = [(i, rng.randint(0, 40), rng.randint(0, 1000), rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, arrival long, v long, k long")
    got = with_prior_max(df, F.col("v"), ["arrival", "seq"], "m", buckets=7).toPandas()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best, want = None, {}
    for seq, _, v, _ in ordered:
        want[seq] = best
        best = v if best is None else max(best, v)
    assert {int(r.seq): (None if pd.isna(r.m) else int(r.m)) for r in got.itertuples()} == want

    counted = with_running_count(df, ["k"], ["arrival", "seq"], "n", buckets=5).toPandas()
    seen: dict[int, int] = {}
    want_n = {}
    for seq, _, _, k in ordered:
        seen[k] = seen.get(k, 0) + 1
        want_n[seq] = seen[k]
    assert dict(zip(counted["seq"].astype(int), counted["n"].astype(int))) == want_n

    both = with_arrival_prefix(df, ["arrival", "seq"], F.col("v"), "m", "pos", buckets=3).toPandas()
    position = {seq: i + 1 for i, (seq, *_rest) in enumerate(ordered)}
    assert dict(zip(both["seq"].astype(int), both["pos"].astype(int))) == position


def test_first_arrival_keeps_one_row_per_event_with_null_keys(spark):
    rows = [
        (1, None, "pv", 10, 5),
        (2, None, "pv", 10, 3),
        (3, 7, "pv", 10, 3),
        (4, 7, "pv", 10, 3),
        (5, 7, None, 10, 1),
        (6, 7, None, 10, 1),
    ]
    df = spark.createDataFrame(rows, "seq long, cat int, behavior string, ts long, arrival long")
    got = sorted(first_arrival(df, ["cat", "behavior", "ts"], ["arrival", "seq"]).select("seq").toPandas()["seq"])
    assert got == [2, 3, 5]


def test_top_n_orders_ties_by_key(spark):
    rows = [(1, k, c) for k, c in [(5, 2), (3, 2), (9, 7), (1, 1), (2, 2), (4, 2)]]
    df = spark.createDataFrame(rows, "w long, k long, c long")
    got = top_n(df, ["w"], [F.desc("c"), F.asc("k")], 4).orderBy("rk").select("k", "rk").collect()
    assert [(r.k, r.rk) for r in got] == [(9, 1), (2, 2), (3, 3), (4, 4)]


def test_table_diff_round_trip(spark):
    old = spark.createDataFrame([(1, 1, "a", 3), (1, 2, "b", 2), (2, 1, "c", 1)], "w long, rk long, u string, c long")
    new = spark.createDataFrame([(1, 1, "a", 3), (1, 2, "d", 2), (3, 1, "e", 4)], "w long, rk long, u string, c long")
    diff = table_diff(old, new, ["w", "rk"], ["u", "c"]).collect()
    retracted = {(r.w, r.rk, r.u, r.c) for r in diff if not r.is_add}
    added = {(r.w, r.rk, r.u, r.c) for r in diff if r.is_add}
    start = {tuple(r) for r in old.collect()}
    assert (start - retracted) | added == {tuple(r) for r in new.collect()}


def test_heavy_hitters_on_a_skewed_feed(spark):
    rng = random.Random(3)
    rows = []
    for day in range(3):
        for _ in range(20000):
            r = rng.random()
            item = 1 if r < 0.3 else (2 if r < 0.32 else (3 if r < 0.3295 else rng.randint(10, 100000)))
            rows.append((day, item))
    df = spark.createDataFrame(rows, "day long, item long").repartition(9)
    got = heavy_hitters(df, F.col("day"), F.col("item"), 0.01).toPandas()
    exact = pd.DataFrame(rows, columns=["day", "item"]).value_counts().rename("c").reset_index()
    totals = pd.DataFrame(rows, columns=["day", "item"]).groupby("day").size()
    for day, n in totals.items():
        mine = got[got["grp"] == day].set_index("item")["est_cnt"]
        ex = exact[exact["day"] == day].set_index("item")["c"]
        must = set(ex[ex >= 0.01 * n].index)
        assert must == set(mine.index)
        assert all(ex[item] == count for item, count in mine.items())
        assert int(got[got["grp"] == day]["total_rows"].iloc[0]) == n


def test_approx_distinct_within_bounds(spark, small_dir):
    from clicktide.plans import behavior

    approx = behavior.approx_unique_visitors_hourly(spark, small_dir).toPandas()
    exact = behavior.unique_visitors_hourly(spark, small_dir).toPandas()
    both = approx.merge(exact, on="window_end")
    assert len(both) == len(exact) == len(approx)
    err = (both["uv_estimate"] - both["uv"]).abs() / both["uv"]
    assert err.max() <= 0.10 and err.mean() <= 0.03


def test_empty_input_gives_empty_results(spark):
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("arrival", T.LongType()),
                           T.StructField("v", T.LongType())])
    empty = spark.createDataFrame([], schema)
    assert with_prior_max(empty, F.col("v"), ["arrival", "seq"], "m", buckets=2).count() == 0


def test_run_totals_match_a_per_index_sum(spark):
    from clicktide.operators.windows import run_totals

    rng = random.Random(11)
    rows = []
    for _ in range(600):
        lo = rng.randint(-30, 200)
        hi = lo + rng.randint(0, 25)
        key = rng.choice(["a", "b", "c", None])
        rows.append((key, lo, hi, rng.randint(1, 4), rng.randint(0, 2)))
    # Runs that end where another starts, and two that cancel out exactly on one index.
    rows += [("a", 10, 19, 2, 0), ("a", 20, 29, 2, 0), ("d", 5, 5, 3, 0), ("d", 5, 5, -3, 0)]
    df = spark.createDataFrame(rows, "k string, lo long, hi long, x long, y long")
    got = run_totals(df, ["k"], ["x", "y"], bucket_span=12).toPandas()
    want: dict[tuple, list[int]] = {}
    for k, lo, hi, x, y in rows:
        for i in range(lo, hi + 1):
            cell = want.setdefault((k, i), [0, 0])
            cell[0] += x
            cell[1] += y
    want = {key: tuple(v) for key, v in want.items() if v != [0, 0]}
    have = {
        (None if pd.isna(k) else k, int(i)): (int(x), int(y))
        for k, i, x, y in zip(got["k"], got["_index"], got["x"], got["y"])
    }
    assert len(got) == len(have)
    assert have == want
    single = run_totals(df, ["k"], ["x", "y"], bucket_span=12, combine=False).toPandas()
    assert {
        (None if pd.isna(k) else k, int(i)): (int(x), int(y))
        for k, i, x, y in zip(single["k"], single["_index"], single["x"], single["y"])
    } == want

    no_keys = run_totals(df, [], ["x"], bucket_span=7).toPandas()
    per_index: dict[int, int] = {}
    for _, lo, hi, x, _ in rows:
        for i in range(lo, hi + 1):
            per_index[i] = per_index.get(i, 0) + x
    assert dict(zip(no_keys["_index"].astype(int), no_keys["x"].astype(int))) == {
        i: v for i, v in per_index.items() if v
    }


def test_sliding_distinct_counts_match_brute_force(spark):
    from clicktide.operators.windows import sliding_counts, sliding_distinct_counts

    rng = random.Random(5)
    # Repeated users in one pane, a hot key and seconds on window edges.
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 6), rng.choice([0, 59, 60, 61, 119, 120]) + 60 * rng.randint(0, 20))
            for _ in range(800)]
    df = spark.createDataFrame(rows, "key long, user long, t long")
    got = sliding_distinct_counts(df, F.col("t"), ["key"], "user", 300, 60, "users").toPandas()
    counts = sliding_counts(df, F.col("t"), ["key"], 300, 60).toPandas()
    want_users: dict[tuple, set] = {}
    want_rows: dict[tuple, int] = {}
    for key, user, t in rows:
        for i in range(t // 60 + 1, t // 60 + 6):
            want_users.setdefault((i * 60000, key), set()).add(user)
            want_rows[(i * 60000, key)] = want_rows.get((i * 60000, key), 0) + 1
    have = {(int(r.window_end), int(r.key)): (int(r.users), int(r.cnt)) for r in got.itertuples()}
    assert have == {w: (len(u), want_rows[w]) for w, u in want_users.items()}
    assert {(int(r.window_end), int(r.key)): int(r.cnt) for r in counts.itertuples()} == want_rows


def test_median_by_histogram_matches_a_sort(spark):
    from statistics import median

    from clicktide.plans.behavior import median_by_histogram

    rng = random.Random(9)
    rows = []
    # Groups with odd and even sizes, many ties, one single-row group and a null group key.
    for g, size in [(1, 1), (2, 2), (3, 7), (4, 10), (5, 501), (None, 4)]:
        rows += [(g, rng.choice([1, 1, 1, 2, 3, 50])) for _ in range(size)]
    df = spark.createDataFrame(rows, "g long, v long")
    got = median_by_histogram(df, "g", "v").toPandas()
    want: dict = {}
    for g, v in rows:
        want.setdefault(g, []).append(v)
    have = {(None if pd.isna(g) else int(g)): (int(u), float(m)) for g, u, m in zip(got["g"], got["_users"], got["_median"])}
    assert have == {g: (len(vs), float(median(vs))) for g, vs in want.items()}


def test_daily_hot_items_and_hourly_addresses_against_exact_counts(spark, small_dir, duck):
    from clicktide.plans import behavior, requests

    got = {(str(r.day), r.item_id): (r.est_cnt, r.total_views) for r in behavior.approx_hot_items_daily(spark, small_dir).collect()}
    want = duck.sql("""
        SELECT CAST(epoch_ms(ts // 86400 * 86400000) AS DATE) AS day, item_id, count(*) AS c, sum(count(*)) OVER (PARTITION BY ts // 86400) AS n
        FROM user_behavior WHERE behavior = 'pv' GROUP BY ts // 86400, item_id QUALIFY c >= 0.01 * n""").fetchall()
    assert got == {(str(day), item): (c, n) for day, item, c, n in want}

    approx = requests.approx_unique_ips_hourly(spark, small_dir).toPandas()
    exact = duck.sql("SELECT (epoch(event_time)::BIGINT // 3600 + 1) * 3600000 AS window_end, count(DISTINCT ip) AS n FROM page_requests GROUP BY 1").df()
    both = approx.merge(exact, on="window_end")
    estimate = both[next(c for c in approx.columns if "ip" in c)]
    assert len(both) == len(exact) == len(approx)
    assert ((estimate - both["n"]).abs() / both["n"]).max() <= 0.10


def test_rankings_take_a_few_candidates_per_window_from_each_batch(spark):
    rng = np.random.default_rng(3)
    rows = [(f"k{i:04d}", int(at), int(at + rng.integers(1, 12)), int(rng.integers(1, 9)), "ab"[i % 2]) for i, at in enumerate(rng.integers(0, 40, 3000))]
    rows.append((None, 5, 7, 8, "a"))
    names = ["key", AT, UNTIL, "cnt", "kind"]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)
    expected = {}
    for key, at, until, cnt, kind in rows:
        for index in range(at, until):
            expected.setdefault((kind, index), []).append((-cnt, key or "", key))
    expected = {w: [(-c, key) for c, _, key in sorted(found)[:5]] for w, found in expected.items()}
    got = {}
    best = best_of_batch(batch, ["kind"], ["key"], ["cnt"], 5).to_pylist()
    for r in best:
        got.setdefault((r["kind"], r["_index"]), []).append((r["cnt"], r["key"]))
    assert got == expected
    ranked = ranked_windows(spark.createDataFrame(rows, "key string, _at long, _until long, cnt long, kind string"), ["key"], ["cnt"], ["cnt"], 5, 1, ["kind"])
    placed = sorted((r.kind, r.window_end // 1000, r.rk, r.cnt, r.key) for r in ranked.collect())
    assert placed == sorted((*w, i + 1, *found) for w, rows in expected.items() for i, found in enumerate(rows))
