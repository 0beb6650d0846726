"""Funnels, recovery, concurrency, archive, drift and audit against sequential replays.
The hand-written events are made up for the test."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from logtide.operators import concurrency, insights, journeys
from logtide.operators import events as ev
from logtide.plans import tables
from logtide.sinks import archive, fs

from .conftest import UTC, data_dir, ts

EVENT = "endpoint string, ts timestamp, source_ip string, status int, response_ms int"


@pytest.fixture(scope="module")
def events(spark):
    """The access events of a small topic, and hand-written ones at the edges of the rules."""
    at = lambda text: ts(f"2031-01-01 {text}")
    made = [
        ("/s", at("10:00:00"), "a", 500, 100), ("/s", at("10:30:00"), "a", 200, 100),  # exactly 30 minutes
        ("/s", at("11:00:00"), "a", 503, 0), ("/s", at("11:30:00.001"), "a", 200, None),  # one more
        ("/s", at("12:00:00"), "b", 200, 60_000), ("/s", at("12:00:00"), "b", 500, 1), ("/s", at("12:00:00"), "b", 500, 1),  # equal times
        ("/s", at("13:59:59.999"), "c", 500, 7_200_000), ("/s", at("14:00:00"), "c", 404, 1), ("/s", at("14:00:01"), "c", 302, 1),
        ("/s", at("23:59:59"), "d", 500, 2_000), ("/s", None, "d", 200, 5), ("/s", at("09:00:00"), None, 200, 5),
        ("/b", at("10:00:00"), "v", 200, 5), ("/c", at("10:00:00"), "v", 200, 5), ("/p", at("09:59:59"), "v", 200, 5),
        ("/b", at("10:00:00"), "w", 200, 5), ("/c", at("10:00:01"), "w", 500, 5), ("/c", at("10:00:02"), "w", 302, 5), ("/p", at("10:00:02"), "w", 200, 5),
        ("/c", ts("2031-01-02 00:00:00"), "w", 200, 5), ("/b", ts("2031-01-03 00:00:00"), "w", 200, 5),
    ]
    real = ev.access_events(tables.access_topic(spark, data_dir("sf0.001"))).select("endpoint", "ts", "source_ip", "status", "response_ms")
    return real.unionByName(spark.createDataFrame(made, EVENT)).persist()


@pytest.fixture(scope="module")
def categories(spark):
    own = spark.createDataFrame([("/b", "browse"), ("/c", "cart"), ("/p", "payments")], "endpoint string, category string")
    return tables.dimension(spark, data_dir("sf0.001")).select("endpoint", "category").unionByName(own)


def share(part, whole):
    return float((Decimal(part) / Decimal(whole) * 100).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_purchase_funnel(events, categories):
    category = {r.endpoint: r.category for r in categories.collect()}
    step, visitors = {}, defaultdict(lambda: [0, 0, 0])
    rows = [r for r in events.collect() if r.ts and r.source_ip is not None and r.status < 400]
    order = {c: i for i, c in enumerate(journeys.STAGES)}
    for r in sorted(rows, key=lambda r: (r.ts, order.get(category.get(r.endpoint), 9))):
        key = (r.ts.astimezone(UTC).date(), r.source_ip)
        if order.get(category.get(r.endpoint)) == step.get(key, 0):
            step[key] = step.get(key, 0) + 1
            visitors[key[0]][step[key] - 1] += 1
    expected = {(day, i + 1, journeys.STAGES[i], v, share(v, n[0])) for day, n in visitors.items() for i, v in enumerate(n)}
    found = journeys.purchase_funnel(events, categories).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert visitors[dt.date(2031, 1, 1)] == [2, 2, 1] and visitors[dt.date(2031, 1, 3)] == [1, 0, 0]


def test_error_recovery(events):
    clients = defaultdict(list)
    for r in events.collect():
        if r.ts and r.source_ip is not None and (r.status < 400 or r.status >= 500):
            clients[r.endpoint, r.source_ip].append((r.ts, r.status < 400))
    expected = defaultdict(lambda: [0, 0, 0, set()])
    for (endpoint, client), seen in clients.items():
        last = None
        for at, ok in [*sorted(seen), (None, True)]:
            if ok and last:
                row, good = expected[endpoint], at is not None and at - last <= dt.timedelta(minutes=30)
                row[0] += 1
                row[1 if good else 2] += 1
                if not good:
                    row[3].add(client)
            last = None if ok else at
    found = {tuple(r) for r in journeys.error_recovery(events).collect()}
    assert found == {(e, n, good, bad, len(who), share(bad, n)) for e, (n, good, bad, who) in expected.items()}
    assert expected["/s"][:3] == [5, 3, 2]


def test_peak_concurrency(spark, events):
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    micros = lambda t: (t - epoch) // dt.timedelta(microseconds=1)
    spans = [(micros(r.ts.astimezone(UTC)), micros(r.ts.astimezone(UTC)) + r.response_ms * 1000) for r in events.collect() if r.ts and (r.response_ms or 0) > 0]
    changes, hour = Counter(), 3_600_000_000
    for a, b in spans:
        changes[a] += 1
        changes[b] -= 1
        for h in range(a // hour, (b - 1) // hour + 1):
            changes[h * hour] += 0
    now, peaks, started = 0, {}, Counter(a // hour for a, _ in spans)
    for at in sorted(changes):
        now += changes[at]
        if now > peaks.get(at // hour, (0, 0))[0]:
            peaks[at // hour] = (now, at)
    when = lambda us: epoch + dt.timedelta(microseconds=us)
    expected = {(when(h * hour), n, when(at), started[h]) for h, (n, at) in peaks.items()}
    assert {(r.hour.astimezone(UTC), r.peak, r.peak_at.astimezone(UTC), r.started) for r in concurrency.peak_concurrency(spark, events).collect()} == expected
    assert (ts("2031-01-01 15:00:00"), 1, ts("2031-01-01 15:00:00"), 0) in expected


def test_archive(spark, workdir):
    messages = tables.access_topic(spark, data_dir("sf0.001")).persist()
    path = f"{workdir}/history"
    assert archive.read_archive(spark, path).count() == 0
    middle = messages.selectExpr("percentile_approx(offset, 0.5)").first()[0]
    archive.archive_messages(spark, messages.where(F.col("offset") <= middle), path)
    # a run that stopped before its record: its messages do not count and come again
    archive.archive_messages(spark, messages, path)
    fs.delete(spark, f"{path}/run=000002/{archive.RECORD}")
    assert archive.read_archive(spark, path).count() == messages.where(F.col("offset") <= middle).count()
    for _ in range(2):
        archive.archive_messages(spark, messages, path)
    kept = archive.read_archive(spark, path)
    assert kept.drop("day").exceptAll(messages).count() == 0 and kept.count() == messages.count()
    day = kept.selectExpr("min(day)").first()[0]
    one = archive.read_archive(spark, path, day)
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString() and one.count() == kept.where(F.col("day") == day).count()
    total = archive.archive_summary(kept).agg(F.sum("messages"), F.sum("value_bytes")).first()
    assert tuple(total) == (messages.count(), messages.selectExpr("sum(coalesce(octet_length(value), 0))").first()[0])
    dim = tables.dimension(spark, data_dir("sf0.001"))
    again, before = (insights.endpoint_insights(ev.access_events(m), dim) for m in (kept, messages))
    assert again.exceptAll(before).count() == 0
    messages.unpersist()  # plans of later tests would read the cached topic
