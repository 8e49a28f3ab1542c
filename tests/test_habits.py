"""Unusual hours, busy clients, joint purchases and usual categories, on small tables built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations
from statistics import median

from clicktide.plans import alerts, journeys, repair, requests

DAY = 1_772_409_600  # 2026-03-02 00:00 UTC
EVENTS = "seq long, user_id long, item_id long, category_id int, behavior string, ts long, arrival_time timestamp"


def test_unusual_hours_match_a_plain_count(spark):
    rng = random.Random(3)
    hours = [(d, h) for d in (0, 1, 2, 5) for h in range(24) if (d, h) not in {(1, 3), (2, 3), (5, 9)} and (d > 0 or h > 2)]
    times = [DAY + d * 86400 + h * 3600 + rng.randrange(3600) for d, h in hours for _ in range(rng.choice([1, 2, 3, 9]))]
    odd = [(9, "cart"), (2**62, "pv"), (-(2**62), "pv")]
    got = alerts.traffic_alerts(spark.createDataFrame([(t, "pv") for t in times] + odd, "ts long, behavior string"))
    seen = Counter(t // 3600 for t in times)
    judged = [h for d in {h // 24 for h in seen} for h in range(d * 24, d * 24 + 24) if min(seen) <= h <= max(seen)]
    want = []
    for h in judged:
        usual = median(seen[o] for o in judged if o != h and (o - h) % 24 == 0)
        if seen[h] > 2 * usual or seen[h] < usual / 2:
            want.append(((h + 1) * 3_600_000, "high" if seen[h] > 2 * usual else "low", seen[h], usual))
    assert sorted(map(tuple, got.collect())) == sorted(want) and any(row[2] == 0 for row in want)
    one_day = spark.createDataFrame([(DAY, "pv"), (DAY + 9000, "pv")], "ts long, behavior string")
    assert alerts.traffic_alerts(one_day).count() == alerts.traffic_alerts(one_day.where("false")).count() == 0


def test_peaks_cross_the_hour(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = {"a": [0, 3541, 3599, 3600, 3600, 3601, 7200], "b": [59, 0, 60], "c": [5]}
    rows = [(i, ip, "-", start + dt.timedelta(seconds=s), "GET", f"/{i}", start) for ip, times in at.items() for i, s in enumerate(times)]
    rows += [(i + 100, *row[1:-1], start + dt.timedelta(hours=1)) for i, row in enumerate(rows)]  # all delivered twice
    schema = "seq long, ip string, user_id string, event_time timestamp, method string, url string, arrival_time timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "page_requests.parquet"))
    got = {r.ip: (r.requests, r.peak, int(r.peak_start.timestamp() - start.timestamp())) for r in requests.client_peak_rates(spark, str(tmp_path)).collect()}
    assert got == {"a": (7, 4, 3541), "b": (3, 2, 0), "c": (1, 1, 5)}


def test_joint_purchases_match_a_plain_count(spark, tmp_path):
    rng = random.Random(6)
    bought = {(rng.randrange(12), rng.randrange(9)) for _ in range(60)}
    rows = [(i, user, item, 1, "buy", DAY, None) for i, (user, item) in enumerate(sorted(bought) * 2)] + [(900, 1, 50, 1, "pv", DAY, None)]
    spark.createDataFrame(rows, EVENTS).write.parquet(str(tmp_path / "user_behavior.parquet"))
    buyers, users = Counter(item for _, item in bought), len({user for user, _ in bought})
    common = Counter(pair for u in range(12) for pair in permutations([i for v, i in bought if v == u], 2))
    want = []
    for item in buyers:
        ranked = sorted((-n, buyers[b], b) for (a, b), n in common.items() if a == item)[:5]
        want += [(item, rk, b, -n, -n / buyers[item], -n * users / (buyers[item] * buyers[b])) for rk, (n, _, b) in enumerate(ranked, 1)]
    assert sorted(map(tuple, journeys.bought_together(spark, str(tmp_path)).collect())) == sorted(want)


def test_usual_categories_survive_a_second_repair(spark):
    given = {1: [5, 5, 6, None], 2: [9, 8], 3: [None, None]}
    rows = [(10 * item + i, 1, item, c, None, DAY, None) for item, all_given in given.items() for i, c in enumerate(all_given)]
    once = repair.repair_categories(spark.createDataFrame(rows, EVENTS))
    assert [(r.category_id, r.status) for r in once.orderBy("seq").collect()] == [
        (5, "kept"), (5, "kept"), (5, "changed"), (5, "filled"), (8, "changed"), (8, "kept"), (None, "unknown"), (None, "unknown")]
    twice = repair.repair_categories(once.drop("status"))
    assert {r.status for r in twice.collect()} == {"kept", "unknown"}
