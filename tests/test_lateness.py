"""The per-record watermark rule: batch replay, SQL form and the stream.
The worked example's events are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtide.operators import events as ev
from logtide.operators import lateness as lt
from logtide.plans import lateness as plans
from logtide.streaming import hop_counts

from . import brute
from .conftest import data_dir, make_topic, ts as utc

MIN = 60_000


def event(t: str, endpoint="/login"):
    return json.dumps({"timestamp": t, "metodo": "GET", "endpoint": endpoint, "status": 200,
                       "tempo_resposta_ms": 10, "ip_origem": "10.0.0.1"})


# Event times in arrival order; a small worked example of the rule.
WORKED = ["2024-01-01T00:00:10Z", "2024-01-01T00:01:00Z", "2024-01-01T00:20:00Z", "2024-01-01T00:19:45Z",
          "2024-01-01T00:15:00Z", "2024-01-01T00:10:00Z", "2024-01-01T00:09:59Z", "2024-01-01T00:40:00Z"]


@pytest.fixture(scope="module")
def worked(spark):
    base = utc("2024-01-01 01:00:00")
    return make_topic(spark, [(event(t), 0, i, base + dt.timedelta(seconds=i)) for i, t in enumerate(WORKED)])


def classified_of(topic):
    return lt.classify(lt.with_watermark(ev.strict_events(topic)))


def test_worked_example(worked):
    c = classified_of(worked)
    closed = lt.closed_windows(c).collect()
    assert len(closed) == 22 and sum(r["count"] for r in closed) == 47
    per_end = {r.window_end.minute + 60 * r.window_end.hour: r["count"] for r in closed}
    assert per_end[1] == 1 and per_end[10] == 2 and per_end[11] == 1 and per_end[25] == 3 and per_end[30] == 1
    late = [r.offset for r in lt.late_events(c).collect()]
    assert late == [6]
    behind = sorted(r.offset for r in lt.element_split(c).collect() if r.behind)
    assert behind == [4, 5, 6]


def _brute_from(topic):
    rows = ev.strict_events(topic).collect()
    events = [
        {"order": (r.arrival, r.partition, r.offset), "t": r.t, "endpoint": r.endpoint, "pos": (r.partition, r.offset)}
        for r in rows
    ]
    return brute.watermark_replay(events)


@pytest.fixture(scope="module")
def real_topic(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/access_topic.parquet")


def test_matches_sequential_replay(real_topic):
    closed_exp, late_exp, behind_exp, seen_max, totals = _brute_from(real_topic)
    c = classified_of(real_topic).cache()
    closed = {(r.window_start.timestamp() * 1000 // MIN, r.endpoint): r["count"] for r in lt.closed_windows(c).collect()}
    closed = {(int(k[0]), k[1]): v for k, v in closed.items()}
    assert closed == closed_exp
    assert {(r.partition, r.offset) for r in lt.late_events(c).collect()} == late_exp
    assert {(r.partition, r.offset) for r in lt.element_split(c).collect() if r.behind} == behind_exp
    assert late_exp <= behind_exp  # late for every window implies behind the watermark
    marks = {(r.partition, r.offset): r.max_before for r in lt.watermark_rows(c).collect()}
    got = {k: (None if v is None else int(v.timestamp() * 1000)) for k, v in marks.items()}
    assert got == seen_max
    corr = lt.trend_correction(c).collect()
    exp_corr = {k: (closed_exp.get(k, 0), v) for k, v in totals.items() if v > closed_exp.get(k, 0)}
    got_corr = {(int(r.window_start.timestamp() * 1000 // MIN), r.endpoint): (r.stream_count, r.batch_count) for r in corr}
    assert got_corr == exp_corr


def test_prefix_max_independent_of_bucket_width(real_topic):
    strict = ev.strict_events(real_topic)
    a = lt.with_watermark(strict).select("partition", "offset", "max_before")
    from logtide.operators.arrival import prefix_max

    b = prefix_max(strict, "t", coarse_ms=60_000, fine_ms=60_000).select("partition", "offset", "max_before")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_rate_by_partition(real_topic):
    from collections import Counter

    _, late_exp, _, _, _ = _brute_from(real_topic)
    rows = ev.strict_events(real_topic).collect()
    events = Counter((r.partition, r.arrival.replace(minute=0, second=0, microsecond=0)) for r in rows)
    late = Counter((r.partition, r.arrival.replace(minute=0, second=0, microsecond=0))
                   for r in rows if (r.partition, r.offset) in late_exp)
    got = {(r.partition, r.arrival_hour): (r.events, r.late_events)
           for r in lt.late_rate_by_partition(classified_of(real_topic)).collect()}
    assert got == {k: (n, late.get(k, 0)) for k, n in events.items()}


def test_count_events_behind_watermark(spark, real_topic):
    from .conftest import data_dir

    rows = sorted(ev.count_events(real_topic).collect(), key=lambda r: (r.arrival, r.partition, r.offset))
    exp, m = set(), None
    for r in rows:
        if m is not None and r.ts_ms < m - 30_001:
            exp.add((r.partition, r.offset))
        m = r.ts_ms if m is None else max(m, r.ts_ms)
    got = {(r.partition, r.offset) for r in plans.count_events_behind_watermark(spark, data_dir("sf0.001")).collect()}
    assert got == exp


@pytest.fixture(scope="module")
def by_partition(spark, real_topic, tmp_path_factory):
    """The topic as six files: two stretches of offsets for each of three sets of partitions."""
    folder = str(tmp_path_factory.mktemp("topic"))
    half = F.ntile(2).over(Window.partitionBy("partition").orderBy("offset"))
    marked = real_topic.withColumn("file", F.col("partition") % 3 * 2 + half).persist()
    for i in range(1, 7):
        marked.where(F.col("file") == i).drop("file").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_sql_counts_on_a_stream(spark, real_topic, by_partition, workdir):
    exp = lt.closed_windows(classified_of(real_topic)).withColumnRenamed("count", "cnt")
    path = f"{workdir}/marked"
    q = hop_counts.start_marked_events(spark, path, checkpoint=f"{workdir}/a", source_path=by_partition, available_now=True, max_files_per_trigger=2)
    q.awaitTermination()
    for last in (False, True):  # the second run goes on where the first one stopped
        if last:
            hop_counts.finish(spark, path)
        q = hop_counts.start_hop_counts(spark, path, f"{workdir}/counts", checkpoint=f"{workdir}/b", available_now=True, print_rows=3)
        q.awaitTermination()
    got = hop_counts.read_counts(spark, f"{workdir}/counts")
    assert got.count() == exp.count() and got.exceptAll(exp).count() == 0


def test_backlog_files_follow_arrival_order(spark, real_topic, by_partition, workdir):
    import glob
    import os

    from logtide.sources.topic import cut_backlog

    cut_backlog(spark, by_partition, f"{workdir}/cut", 300)
    files = sorted(glob.glob(f"{workdir}/cut/*.parquet"), key=os.path.getmtime)
    assert len({os.path.getmtime(f) for f in files}) == len(files) > 3
    read = [[tuple(r) for r in spark.read.parquet(f).select("timestamp", "partition", "offset").collect()] for f in files]
    assert max(map(len, read)) <= 300
    rows = [r for part in read for r in part]
    assert rows == sorted(rows) and len(rows) == real_topic.count()


def test_watermark_of_few_rows(spark, real_topic):
    strict = ev.strict_events(real_topic).persist()
    for seed in (None, F.lit(strict.agg(F.percentile_approx("t", 0.5)).first()[0])):
        a = lt.with_watermark(strict, seed)
        b = lt.with_watermark(strict, seed, few=True).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_state_of_sql_counts_is_narrow(spark, real_topic, workdir):
    hop_counts._mark(spark, real_topic, 0, workdir, partitions=[10**6])  # a partition that never comes: all events wait
    held = spark.read.parquet(f"{workdir}/state/v=000001/held")
    assert held.count() == ev.strict_events(real_topic).count()
    assert held.where("ts_text IS NOT NULL OR method IS NOT NULL OR source_ip IS NOT NULL").count() == 0
