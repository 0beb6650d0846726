"""Payload parsers on hand-made messages, including malformed ones.

All messages here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from logtide.operators import events as ev

from .conftest import make_topic, ts

BASE = {
    "timestamp": "2026-05-04T10:00:00.123456Z",
    "metodo": "GET",
    "endpoint": "/catalog",
    "status": 200,
    "tempo_resposta_ms": 120,
    "ip_origem": "10.0.0.1",
}


def msg(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = {
    # name: (payload, kept by permissive insight events, strict outcome)
    "clean": (msg(), True, "kept"),
    "extra_key": (json.dumps({**BASE, "trace_id": "abc"}), True, "dropped"),
    "no_status": (msg(status=...), False, "kept"),
    "quoted_status": (msg(status="200"), False, "kept"),
    "fractional_status": (msg(status=200.7), False, "kept"),
    "slow_latency": (msg(tempo_resposta_ms="slow"), True, "dropped"),
    "no_endpoint": (msg(endpoint=...), False, "dropped"),
    "bad_time": (msg(timestamp="x"), True, "quarantined"),
    "single_quotes": (msg().replace('"', "'"), True, "dropped"),
    "truncated": (msg()[:40], False, "dropped"),
    "json_null": ("null", False, "dropped"),
    "array": ("[1]", False, "dropped"),
    "empty": ("", False, "dropped"),
    "count_event": ('{"endpoint": "search", "timestamp": 1777888800000, "count": 2}', False, "dropped"),
    "bad_utf8": (b'{"endpoint": "/\xff", "status": 200}', False, "dropped"),
    "null_value": (None, False, "dropped"),
    "epoch_time": (msg(timestamp=1777888800000), True, "quarantined"),
    "missing_time": (msg(timestamp=...), True, "quarantined"),
    "object_status": (msg(status={"a": 1}), False, "dropped"),
    "unicode_escape": ('{"timestamp": "2026-05-04T10:00:00Z", "metodo": "GET", "endpoint": "/caf\\u00e9", '
                       '"status": 200, "tempo_resposta_ms": 5, "ip_origem": "2001:db8::1"}', True, "kept"),
}


@pytest.fixture(scope="module")
def topic(spark):
    msgs = [(payload, 0, i, ts("2026-05-04 10:00:00")) for i, (payload, _, _) in enumerate(CASES.values())]
    return make_topic(spark, msgs)


def names_at(offsets):
    keys = list(CASES)
    return {keys[o] for o in offsets}


def test_permissive_insight_events(topic):
    kept = names_at(r.offset for r in ev.access_events(topic).collect())
    assert kept == {k for k, (_, keep, _) in CASES.items() if keep}


def test_permissive_field_values(topic):
    rows = {r.offset: r for r in ev.access_events(topic).collect()}
    keys = list(CASES)
    slow = rows[keys.index("slow_latency")]
    assert slow.response_ms is None and slow.status == 200
    bad = rows[keys.index("bad_time")]
    assert bad.ts is None
    assert rows[keys.index("epoch_time")].ts is None
    assert rows[keys.index("unicode_escape")].endpoint == "/café"
    clean = rows[keys.index("clean")]
    assert clean.ts == ts("2026-05-04 10:00:00.123456").replace(tzinfo=None) or clean.ts.replace(tzinfo=None) == ts(
        "2026-05-04 10:00:00.123456"
    ).replace(tzinfo=None)


def test_parsed_permissive_keeps_objects_only(topic):
    got = names_at(r.offset for r in ev.parsed_permissive(topic).collect())
    not_objects = {"truncated", "json_null", "array", "empty", "bad_utf8", "null_value"}
    assert got == set(CASES) - not_objects


def test_quarantine_reasons_cover_rejections(topic):
    reasons = {r.offset: r.reason for r in ev.quarantine_reasons(topic).collect()}
    keys = list(CASES)
    assert reasons[keys.index("null_value")] == "null_value"
    assert reasons[keys.index("bad_utf8")] == "bad_utf8"
    assert reasons[keys.index("truncated")] == "not_json_object"
    assert reasons[keys.index("no_endpoint")] == "missing_endpoint"
    assert reasons[keys.index("quoted_status")] == "missing_status"
    assert reasons[keys.index("count_event")] == "missing_status"
    accepted = {r.offset for r in ev.access_events(topic).collect()}
    assert accepted.isdisjoint(reasons) and len(accepted) + len(reasons) == len(CASES)


def test_strict_outcomes(topic):
    kept = {r.offset: r for r in ev.strict_events(topic).collect()}
    quarantined = {r.offset for r in ev.strict_quarantine(topic).collect()}
    keys = list(CASES)
    for name, (_, _, outcome) in CASES.items():
        o = keys.index(name)
        assert (o in kept) == (outcome == "kept"), name
        assert (o in quarantined) == (outcome == "quarantined"), name
    assert kept[keys.index("no_status")].status == 0
    assert kept[keys.index("quoted_status")].status == 200
    assert kept[keys.index("fractional_status")].status == 200
    clean = kept[keys.index("clean")]
    assert clean.ts_text == BASE["timestamp"]
    assert clean.t % 1000 == 123  # whole milliseconds, truncated


def test_strict_time_offsets(spark):
    t = make_topic(spark, [(msg(timestamp="2026-05-04T12:00:00.9999+02:00"), 0, 0, ts("2026-05-04 10:00:00")),
                           (msg(timestamp="2026-05-04 10:00:00Z"), 0, 1, ts("2026-05-04 10:00:00"))])
    rows = {r.offset: r for r in ev.strict_events(t).collect()}
    assert list(rows) == [0]
    assert rows[0].t == 1777888800999


@pytest.mark.parametrize("text, good", [
    (msg(), True), (msg() + " \n", True), ('{"timestamp": "2026-05-04T10:00:00.123456+02:00", "x": {"y": [1]}}', True),
    (msg() + " trailing", False), (msg() + msg(), False), (msg() + ", 1", False), (msg() + "] [", False), (msg().replace('"', "'"), False), ("[1", False), (None, False), (b"\xff", False),
    ('{"timestamp": "2026-05-04"}', False), ('{"timestamp": "2026-05-04T10:00:00", "metodo": 5}', False), ('{"timestamp": "2026-05-04T10:00:00", "status": 200.0}', False),
    ('{"timestamp": "2026-05-04T10:00:00", "status": 3000000000}', False), ('{"timestamp": "2026-05-04T10:00:00", "status": null}', True), ("{}", False),
])
def test_fail_fast(spark, text, good):
    topic = make_topic(spark, [(msg(), 0, 0, ts("2026-05-04 10:00:00")), (text, 0, 1, ts("2026-05-04 10:00:00"))])
    assert ev.well_formed(topic).count() == 1 + good
    rows = ev.fail_fast_events(topic)
    if good:
        assert all(r.ts.microsecond % 1000 == 0 for r in rows.collect())
    else:
        with pytest.raises(Exception, match="malformed message in partition 0, offset 1"):
            rows.count()


def test_count_events(spark):
    t = make_topic(spark, [
        ('{"endpoint": "search", "timestamp": 1777888800000, "count": 2}', 0, 0, ts("2026-05-04 10:00:00")),
        ('{"endpoint": "Search", "timestamp": 1777888800000, "count": 0}', 0, 1, ts("2026-05-04 10:00:00")),
        ('{"endpoint": "search", "timestamp": "1777888800000", "count": 2}', 0, 2, ts("2026-05-04 10:00:00")),
        ('{"endpoint": "search", "timestamp": 1777888800000, "count": 1.5}', 0, 3, ts("2026-05-04 10:00:00")),
        (msg(), 0, 4, ts("2026-05-04 10:00:00")),
    ])
    rows = sorted((r.offset, r.endpoint, r["count"]) for r in ev.count_events(t).collect())
    assert rows == [(0, "search", 2), (1, "Search", 0)]


def test_accepted_plus_quarantined_is_everything(spark):
    from .conftest import data_dir

    topic = spark.read.parquet(f"{data_dir('sf0.001')}/access_topic.parquet")
    accepted = ev.access_events(topic).select("partition", "offset")
    rejected = ev.quarantine_reasons(topic).select("partition", "offset")
    assert accepted.intersect(rejected).count() == 0
    assert accepted.count() + rejected.count() == topic.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_permissive_parse_matches_python(spark, folder):
    import os

    from . import brute
    from .conftest import data_dir

    base = data_dir(folder) if folder != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    topic = spark.read.parquet(f"{base}/access_topic.parquet")
    exp = {}
    for r in topic.select("partition", "offset", "value").collect():
        p = brute.permissive_parse(r.value)
        if p is not None:
            exp[(r.partition, r.offset)] = p
    got = {(r.partition, r.offset): (r.ts, r.method, r.endpoint, r.status, r.response_ms, r.source_ip)
           for r in ev.parsed_permissive(topic).collect()}
    assert set(got) == set(exp)
    diff = [(k, got[k], exp[k]) for k in got if got[k] != exp[k]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strict_parse_matches_python(spark, folder):
    import os

    from . import brute
    from .conftest import data_dir

    base = data_dir(folder) if folder != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    topic = spark.read.parquet(f"{base}/access_topic.parquet")
    ok, quarantined = {}, set()
    for r in topic.select("partition", "offset", "value").collect():
        kind, fields = brute.strict_parse(r.value)
        if kind == "ok":
            ok[(r.partition, r.offset)] = fields
        elif kind == "quarantine":
            quarantined.add((r.partition, r.offset))
    got = {(r.partition, r.offset): (r.t, r.method, r.endpoint, r.status, r.response_ms, r.source_ip, r.ts_text)
           for r in ev.strict_events(topic).collect()}
    assert set(got) == set(ok)
    diff = [(k, got[k], ok[k]) for k in got if got[k] != ok[k]]
    assert not diff, diff[:5]
    assert {(r.partition, r.offset) for r in ev.strict_quarantine(topic).collect()} == quarantined
