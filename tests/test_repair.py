"""Resent blocks, repairs and comparisons against sequential Python.
The hand-written messages are made up for the test."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtide.operators import comparisons, repair, resent
from logtide.operators import events as ev
from logtide.operators.routes import route
from logtide.plans import tables, traffic

from .conftest import data_dir, make_topic, ts

T0 = ts("2031-01-01 10:00:00")


def blocks_by_replay(rows, least):
    """Walk each partition once, with the last position of every value in memory."""
    last, runs = {}, []
    for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.offset)):
        value = None if r.value is None else bytes(r.value)
        before = last.get((r.topic, r.partition, value))
        last[r.topic, r.partition, value] = r
        if before is None:
            continue
        distance = r.offset - before.offset
        if runs and runs[-1][:2] == [r.topic, r.partition] and runs[-1][3] == r.offset - 1 and runs[-1][4] == distance:
            runs[-1][3] = r.offset
        else:
            micros = round((r.timestamp - before.timestamp).total_seconds() * 1e6)
            runs.append([r.topic, r.partition, r.offset, r.offset, distance, micros // 1000])
    return {tuple(x) for x in runs if x[3] - x[2] + 1 >= least}


@pytest.mark.parametrize("span", [7, 100_000])
def test_resent_blocks(spark, span):
    """Also where a block lies across ranges of offsets, and where one value fills a long stretch."""
    lines = [f"line {i}" for i in range(40)]
    sent = lines + lines[28:40] + ["more", None, None] + ["same"] * 30 + lines[5:14] + [None] + lines[:11]
    rows = [(v, p, 100 + i + (i > 90) * p, T0) for p in (0, 1) for i, v in enumerate(sent)]
    made = make_topic(spark, rows).unionByName(tables.access_topic(spark, data_dir("sf0.001")))
    found = resent.resent_blocks(resent.repeated_messages(made, span), 10, span)
    got = {(r.topic, r.partition, r.first_offset, r.last_offset, r.distance, r.delay_ms) for r in found.collect()}
    assert got == blocks_by_replay(made.collect(), 10)
    assert ("web-access", 0, 140, 151, 12, 0) in got
    offsets = resent.offsets_of(found, span)
    assert offsets.count() == sum(last - first + 1 for _, _, first, last, _, _ in got)


def test_certain_int(spark):
    cases = {'"200"': 200, '" +404 "': 404, "200.7": 200, "-1.9": -1, "2e2": 200, '"200.7"': None, '"ok"': None, "null": None, "true": None,
             "2147483647.5": 2147483647, "2147483648": None, '"2147483648"': None, '"NaN"': None, '"99999999999999999999"': None, "[5]": None, '""': None}
    df = spark.createDataFrame([(k, '{"status": ' + k + "}") for k in cases], "case string, payload string")
    assert {r.case: r.n for r in df.select("case", repair.certain_int(F.col("payload"), "status").alias("n")).collect()} == cases
    assert df.limit(1).select(repair.certain_int(F.lit("{'status': '7'}"), "status").alias("n")).first().n == 7


def test_host_comparison(spark):
    events = comparisons.host_events(tables.log_lines(spark, data_dir("sf0.01")))
    pages, hosts = defaultdict(list), defaultdict(list)
    for r in events.where("ts is not null").collect():
        pages[r.ts.date(), r.endpoint].append(r)
        hosts[r.ts.date(), r.host].append(r)
    mean = lambda x: sum(x) / len(x) if x else None
    share = {k: mean([r.status >= 500 for r in v]) for k, v in pages.items()}
    latency = {k: mean([r.response_ms for r in v if r.response_ms is not None]) for k, v in pages.items()}
    got = {(r.day, r.host): r for r in comparisons.host_comparison(events).collect()}
    assert got.keys() == hosts.keys() and len({h for _, h in hosts}) > 1
    for (day, host), rows in hosts.items():
        r, timed = got[day, host], [x for x in rows if x.response_ms is not None]
        assert (r.requests, r.errors_5xx) == (len(rows), sum(x.status >= 500 for x in rows))
        assert r.expected_5xx == pytest.approx(sum(share[day, x.endpoint] for x in rows))
        assert r.avg_response_ms == pytest.approx(mean([x.response_ms for x in timed]))
        assert r.expected_response_ms == pytest.approx(mean([latency[day, x.endpoint] for x in timed]))


def test_release_comparison(spark):
    base = data_dir("sf0.001")
    events = ev.access_events(tables.access_topic(spark, base)).withColumn("route", route(F.substring_index("endpoint", "?", 1)))
    sides = defaultdict(lambda: ([], []))
    for r in events.where("ts >= '2026-05-04' and ts < '2026-05-06'").collect():
        sides[r.route][r.ts.replace(tzinfo=None) >= traffic.RELEASE.replace(tzinfo=None)].append(r)

    def one(rows):
        times = sorted(r.response_ms for r in rows if r.response_ms is not None)
        errors = sum(r.status >= 400 for r in rows)
        return len(rows), errors, errors / len(rows) if rows else None, times[(len(times) + 1) // 2 - 1] if times else None

    got = {r.route: r for r in traffic.release_comparison(spark, base).collect()}
    assert got.keys() == sides.keys()
    for name, (before, after) in sides.items():
        r, (n1, e1, p1, m1), (n2, e2, p2, m2) = got[name], one(before), one(after)
        assert (r.requests_before, r.requests_after, r.median_ms_before, r.median_ms_after) == (n1, n2, m1, m2)
        assert r.error_pct_before == (None if p1 is None else pytest.approx(100 * p1))
        assert r.error_pct_after == (None if p2 is None else pytest.approx(100 * p2))
        p = (e1 + e2) / (n1 + n2)
        certain = n1 == 0 or n2 == 0 or p in (0, 1)
        assert r.error_z == (None if certain else pytest.approx((p2 - p1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))))
