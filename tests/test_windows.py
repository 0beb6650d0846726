"""Sliding windows from panes against Spark's window() and a brute force.
Small event rows built inside tests are made up for them."""

import pytest
from pyspark.sql import functions as F

from logtide.operators import events as ev
from logtide.operators import windows as win

from . import brute
from .conftest import data_dir


@pytest.fixture(scope="module")
def events(spark):
    topic = spark.read.parquet(f"{data_dir('sf0.001')}/access_topic.parquet")
    return ev.access_events(topic).cache()


def test_panes_equal_direct_windows(events):
    a = win.sliding_count(events)
    b = win.sliding_count_direct(events)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sliding_count_brute_force_and_law(events):
    timed = [(r.endpoint, int(r.ts.timestamp() * 1000)) for r in events.where(F.col("ts").isNotNull()).collect()]
    exp = brute.sliding_counts(timed)
    got = {(int(r.window_start.timestamp()) // 60, r.endpoint): r["count"] for r in win.sliding_count(events).collect()}
    assert got == dict(exp)
    assert sum(got.values()) == 10 * len(timed)


def test_panes_add_over_disjoint_inputs(events):
    a, b = events.randomSplit([0.5, 0.5], seed=3)
    whole = win.minute_panes(events)
    parts = win.minute_panes(a).unionByName(win.minute_panes(b)).groupBy("endpoint", "minute").agg(
        F.sum("count").alias("count")
    )
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_top_per_window(events):
    counts = win.sliding_count(events)
    top = win.top_per_window(counts, 3).collect()
    by_window = {}
    for r in counts.collect():
        by_window.setdefault(r.window_start, []).append((-r["count"], r.endpoint.encode("utf-8"), r.endpoint))
    exp = set()
    for w, lst in by_window.items():
        for rank, (_, _, ep) in enumerate(sorted(lst)[:3], 1):
            exp.add((w, rank, ep))
    assert {(r.window_start, r.rank, r.endpoint) for r in top} == exp


def test_error_rate_alert_threshold(spark):
    import datetime as dt

    rows = [(dt.datetime(2024, 1, 1, 0, 0, s), "/pay", 500 if s < 10 else 200) for s in range(20)]
    events = spark.createDataFrame(rows, "ts timestamp, endpoint string, status int")
    alerts = win.error_rate_alerts(events).collect()
    assert len(alerts) == 10 and all(r.error_rate_pct == 50.0 and r.requests == 20 for r in alerts)
    assert win.error_rate_alerts(events.where(F.col("ts") > dt.datetime(2024, 1, 1, 0, 0, 0))).count() == 0


def test_latency_alerts_brute_force(events):
    import math
    from collections import defaultdict

    per = defaultdict(list)
    for r in events.where(F.col("ts").isNotNull() & F.col("response_ms").isNotNull()).collect():
        m = int(r.ts.timestamp()) // 60
        for k in range(10):
            per[(m - k, r.endpoint)].append(r.response_ms)
    exp = {}
    for key, vals in per.items():
        if len(vals) >= 3:
            vals.sort()
            v = vals[math.ceil(95 * len(vals) / 100) - 1]
            if v >= 150:
                exp[key] = (len(vals), v)
    got = {(int(r.window_start.timestamp()) // 60, r.endpoint): (r.requests, r.p95)
           for r in win.latency_alerts(events, threshold_ms=150, min_requests=3).collect()}
    assert got == exp and len(got) > 0
