"""Single-step jobs on a few hand-written messages, made up for the test."""

import datetime as dt
import json
from collections import Counter

import pytest

from logtide.plans import steps, traffic
from logtide.sinks import console

from .conftest import make_topic, ts


def event(time, endpoint, status, ms, ip="10.0.0.1"):
    return json.dumps({"timestamp": time, "metodo": "GET", "endpoint": endpoint, "status": status, "tempo_resposta_ms": ms, "ip_origem": ip})


def count(endpoint, time, n):
    return json.dumps({"endpoint": endpoint, "timestamp": int(ts(time).timestamp() * 1000), "count": n})


MESSAGES = [
    event("2031-01-01T10:00:30Z", "/a", 200, 10),
    event("2031-01-01T10:05:00.123456Z", "/a", 404, 25),
    event("2031-01-01 10:04:00", "/a", 500, None),
    event("2031-01-01T10:05:00+00:00", "/b", 499, 1),
    event("2031-01-01T12:00:00Z", "/b", 503, 2),
    event("2031-01-01T11:00:00Z", "/b", 399, 2, None),  # an hour behind the event before
    event("soon", "/c", 599, 7),
    count("search", "2031-01-01 10:00:00", 2), count("search", "2031-01-01 10:09:59", 3), count("home", "2031-01-01 10:00:00", 0),
    "not JSON", None,
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("steps"))
    rows = [(m, 0, i, ts("2031-01-01 12:00:00") + dt.timedelta(seconds=i)) for i, m in enumerate(MESSAGES)]
    make_topic(spark, rows).write.parquet(f"{folder}/access_topic.parquet")
    spark.createDataFrame([("/a", "shop")], "endpoint string, category string").write.parquet(f"{folder}/endpoint_categories.parquet")
    return folder


def found(df):
    return {r[0]: r[1] if len(r) == 2 else tuple(r[1:]) for r in df.collect()}


def utc(text):
    """A time as Spark returns it: local, without a zone."""
    return ts(text).astimezone().replace(tzinfo=None)


def test_aggregates(spark, base):
    assert found(steps.request_count(spark, base)) == {"/a": ("shop", 3), "/b": (None, 3), "/c": (None, 1)}
    assert found(steps.avg_response(spark, base)) == {"/a": 17.5, "/b": 1.67, "/c": 7.0}
    assert found(steps.server_errors(spark, base)) == {"/a": 1, "/b": 1, "/c": 1}
    assert found(steps.all_errors(spark, base)) == {"/a": 2, "/b": 2, "/c": 1}
    assert found(steps.error_rate(spark, base)) == {"/a": 66.67, "/b": 66.67, "/c": 100.0}
    assert found(steps.last_event(spark, base)) == {"/a": utc("2031-01-01 10:05:00.123456"), "/b": utc("2031-01-01 12:00:00"), "/c": None}
    assert steps.insight_count(spark, base).collect() == [(3,)]


def test_event_times(spark, base):
    got = {r.ts_text: r.ts for r in steps.parse_iso_timestamp_step(spark, base).collect() if r.ts_text and r.ts_text.startswith(("2", "s"))}
    assert got == {
        "2031-01-01T10:00:30Z": utc("2031-01-01 10:00:30"), "2031-01-01T10:05:00.123456Z": utc("2031-01-01 10:05:00.123456"),
        "2031-01-01 10:04:00": utc("2031-01-01 10:04:00"), "2031-01-01T10:05:00+00:00": utc("2031-01-01 10:05:00"),
        "2031-01-01T12:00:00Z": utc("2031-01-01 12:00:00"), "2031-01-01T11:00:00Z": utc("2031-01-01 11:00:00"), "soon": None,
    }


def test_forecast_without_far_dates(spark, tmp_path):
    """One event dated years ahead does not move the hour that is forecast."""
    messages = [event("2031-01-01T11:20:00Z", "/a", 200, 1), event("2099-01-01T00:00:00Z", "/a", 200, 1)]
    make_topic(spark, [(m, 0, i, ts("2031-01-01 11:30:00")) for i, m in enumerate(messages)]).write.parquet(f"{tmp_path}/access_topic.parquet")
    assert [r.forecast_hour for r in traffic.request_forecast(spark, str(tmp_path)).collect()] == [utc("2031-01-01 12:00:00")]


def test_status_flags(spark, base):
    got = {r.status: (r.is_5xx, r.is_4xx_5xx) for r in steps.status_flags(spark, base).collect()}
    assert got == {200: (0, 0), 399: (0, 0), 404: (0, 1), 499: (0, 1), 500: (1, 1), 503: (1, 1), 599: (1, 1)}


def test_windows(spark, base):
    windows = [r for r in steps.sliding_windows(spark, base).collect() if r.offset == 0]
    assert sorted(r.window_start for r in windows) == [utc("2031-01-01 09:51:00") + dt.timedelta(minutes=i) for i in range(10)]
    assert {r.window_end - r.window_start for r in windows} == {dt.timedelta(minutes=10)}
    sums = Counter((r.endpoint, r.total) for r in steps.sliding_sum(spark, base).collect())
    # only the window from 10:00 holds both; nine others hold one of them each
    assert sums == {("search", 5): 1, ("search", 2): 9, ("search", 3): 9, ("home", 0): 10}


def test_events_behind_the_watermark(spark, base):
    routes = {r.offset: r.route for r in steps.route_events(spark, base).collect()}
    assert routes[5] == "side" and {routes[i] for i in (0, 1, 4)} == {"main"}
    late = [r.value for r in steps.event_to_json(spark, base).collect()]
    assert late == [
        '{"timestamp":"2031-01-01T11:00:00Z","metodo":"GET","endpoint":"/b","status":399,"tempo_resposta_ms":2,"ip_origem":null}'
    ]


def test_console(spark, capsys):
    text = "x" * 60
    df = console.show(spark.createDataFrame([(text,), ("second",)], "endpoint string"), 1)
    printed = capsys.readouterr().out
    assert text in printed and "second" not in printed and df.count() == 2
