"""Endpoint insights, their rollups and the publishing job."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtide.operators import events as ev
from logtide.operators import insights as ins
from logtide.sources.dimension import validated
from logtide.schemas import DIMENSION

from .conftest import data_dir, make_topic, ts


def access(t, endpoint, status, latency):
    d = {"timestamp": t, "metodo": "GET", "endpoint": endpoint, "ip_origem": "10.0.0.1"}
    if status is not None:
        d["status"] = status
    d["tempo_resposta_ms"] = latency
    return json.dumps(d)


# Hand-made access log: nulls, an unknown endpoint and a row without status.
ROWS = [
    ("2024-01-01T00:00:10Z", "/login", 200, 100),
    ("2024-01-01T00:00:20Z", "/login", 400, 201),
    ("2024-01-01T00:00:30Z", "/login", 500, None),
    ("garbage", "/checkout", 399, 50),
    ("2024-01-01T00:00:40Z", "/health", 503, 10),
    ("2024-01-01T00:00:50Z", "/login", None, 999),
]
DIM = [("/login", "autenticacao"), ("/checkout", "vendas"), ("/produtos", "catalogo")]


@pytest.fixture(scope="module")
def topic(spark):
    return make_topic(spark, [(access(*r), 0, i, ts("2024-01-01 00:01:00")) for i, r in enumerate(ROWS)])


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame(DIM, DIMENSION)


def test_endpoint_insights_hand_made(topic, dim):
    rows = {r.endpoint: r for r in ins.endpoint_insights(ev.access_events(topic), dim).collect()}
    assert set(rows) == {"/login", "/checkout", "/health"}
    login = rows["/login"]
    assert (login.category, login.total_requests, login.avg_response_ms) == ("autenticacao", 3, 150.5)
    assert (login.errors_5xx, login.errors_4xx_5xx, login.error_rate_pct) == (1, 2, 66.67)
    assert login.last_event == dt.datetime(2024, 1, 1, 0, 0, 30)
    assert rows["/checkout"].last_event is None and rows["/checkout"].error_rate_pct == 0.0
    assert rows["/health"].category is None and rows["/health"].error_rate_pct == 100.0


def test_category_insights(topic, dim):
    rows = {r.category: r for r in ins.category_insights(ev.access_events(topic), dim).collect()}
    assert rows[None].endpoints == 1 and rows[None].total_requests == 1
    assert rows["autenticacao"].avg_response_ms == 150.5


def test_repeated_dimension_key_fails(spark, topic):
    dup = spark.createDataFrame(DIM + [("/login", "other")], DIMENSION)
    with pytest.raises(Exception):
        validated(dup).collect()


def _half_up(x, places=2):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_insights_match_brute_force(spark):
    base = data_dir("sf0.001")
    topic = spark.read.parquet(f"{base}/access_topic.parquet")
    dim = spark.read.parquet(f"{base}/endpoint_categories.parquet")
    events = ev.access_events(topic).collect()
    cats = dict(dim.collect())
    acc = defaultdict(lambda: {"n": 0, "lat": [], "e5": 0, "e4": 0, "last": None})
    for e in events:
        a = acc[e.endpoint]
        a["n"] += 1
        if e.response_ms is not None:
            a["lat"].append(e.response_ms)
        a["e5"] += e.status >= 500
        a["e4"] += e.status >= 400
        if e.ts is not None and (a["last"] is None or e.ts > a["last"]):
            a["last"] = e.ts
    got = {r.endpoint: r for r in ins.endpoint_insights(ev.access_events(topic), validated(dim)).collect()}
    assert set(got) == set(acc)
    for ep, a in acc.items():
        r = got[ep]
        assert r.category == cats.get(ep)
        assert r.total_requests == a["n"] and r.errors_5xx == a["e5"] and r.errors_4xx_5xx == a["e4"]
        exp_avg = _half_up(sum(a["lat"]) / len(a["lat"])) if a["lat"] else None
        assert r.avg_response_ms == exp_avg
        assert r.error_rate_pct == _half_up(a["e4"] / a["n"] * 100)
        assert r.last_event == a["last"]


def test_hourly_history_replaces_only_present_days(spark, workdir):
    from logtide.sinks.files import write_day_partitions

    day1 = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), "/a", 1)], "hour timestamp, endpoint string, n int")
    day2 = spark.createDataFrame([(dt.datetime(2024, 1, 2, 7), "/a", 2)], "hour timestamp, endpoint string, n int")
    path = f"{workdir}/hist"
    write_day_partitions(day1.unionByName(day2), path)
    write_day_partitions(day2.withColumn("n", F.lit(5)), path)
    rows = sorted((str(r.day), r.n) for r in spark.read.parquet(path).collect())
    assert rows == [("2024-01-01", 1), ("2024-01-02", 5)]


def test_method_errors_brute_force(spark):
    base = data_dir("sf0.001")
    events = ev.access_events(spark.read.parquet(f"{base}/access_topic.parquet"))
    acc = defaultdict(lambda: [0, 0, 0])
    for r in events.collect():
        a = acc[(r.endpoint, r.method)]
        a[0] += 1
        a[1] += 400 <= r.status <= 499
        a[2] += r.status >= 500
    got = {(r.endpoint, r.method): [r.requests, r.errors_4xx, r.errors_5xx, r.pct_4xx, r.pct_5xx]
           for r in ins.method_errors(events).collect()}
    assert got == {k: [n, e4, e5, _half_up(e4 / n * 100), _half_up(e5 / n * 100)] for k, (n, e4, e5) in acc.items()}
