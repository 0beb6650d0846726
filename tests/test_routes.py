"""Availability, slow clients and routes against plain Python."""

import math
from collections import defaultdict

from logtide.operators import events as ev
from logtide.operators import routes as ro
from logtide.plans import tables
from tests.conftest import data_dir, ts


def events(spark):
    return ev.access_events(tables.access_topic(spark, data_dir("sf0.001")))


def half_up(x):
    return math.floor(x * 100 + 0.5 + 1e-9) / 100


def test_availability_and_slow_clients(spark):
    df = events(spark)
    rows = df.collect()
    minutes, latencies, clients = defaultdict(list), defaultdict(list), defaultdict(lambda: [0, 0])
    for r in rows:
        if r.ts is not None:
            minutes[r.ts.date(), r.endpoint, r.ts.replace(second=0, microsecond=0)].append(r.status >= 500)
            if r.response_ms is not None:
                latencies[r.ts.date(), r.endpoint].append(r.response_ms)
    want = defaultdict(lambda: [0, 0])
    for (day, endpoint, _), failed in minutes.items():
        want[day, endpoint][0] += 1
        want[day, endpoint][1] += 100 * sum(failed) < 5 * len(failed)
    got = {(r.day, r.endpoint): (r.minutes, r.available_minutes, r.availability_pct) for r in ro.endpoint_availability(df).collect()}
    assert got == {k: (n, ok, half_up(ok / n * 100)) for k, (n, ok) in want.items()}
    p95 = {k: sorted(v)[math.ceil(len(v) * 95 / 100) - 1] for k, v in latencies.items()}
    for r in rows:
        if r.ts is not None and r.response_ms is not None and r.source_ip is not None:
            clients[r.source_ip][0] += 1
            clients[r.source_ip][1] += r.response_ms > p95[r.ts.date(), r.endpoint]
    got = {r.source_ip: (r.requests, r.slow_requests) for r in ro.slow_clients(df).collect()}
    assert got == {k: tuple(v) for k, v in clients.items()}


def test_routes(spark):
    cases = {" /Catalog/": "/catalog", "/product/42/detail": "/product/{id}/detail", " / ": "/", "": "/", "/a/7 /": "/a/{id}",
             "/Ünï/١": "/ünï/١", "/a?q=1/2": "/a?q=1/{id}", "/x//": "/x", "//5": "//{id}"}
    df = spark.createDataFrame([(k, ts("2024-01-01 00:00:00")) for k in cases] * 2, "endpoint string, ts timestamp")
    variants = ro.route_variants(df)
    assert {r.endpoint: r.route for r in variants.collect()} == cases
    again = variants.select(ro.route(variants.route).alias("again"), "route").collect()
    assert all(r.again == r.route for r in again)
    total = {r.route: (r.requests, r.variants) for r in ro.routes(variants).collect()}
    assert total["/"] == (4, 2) and sum(n for n, _ in total.values()) == 2 * len(cases)
