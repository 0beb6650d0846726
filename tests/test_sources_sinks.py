"""Readers, writers and the incremental and streaming variants of the insights."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from logtide.operators import events as ev
from logtide.operators import insights as ins
from logtide.plans.incremental import IncrementalInsights
from logtide.sources.dimension import validated
from logtide.sources.topic import first_messages
from logtide.streaming import ingest
from logtide.streaming import insights as si
from logtide.streaming import topic as st

from .conftest import data_dir, make_topic, ts


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def small(spark):
    base = data_dir("sf0.001")
    return (spark.read.parquet(f"{base}/access_topic.parquet"),
            validated(spark.read.parquet(f"{base}/endpoint_categories.parquet")))


def test_incremental_equals_full(spark, small, workdir):
    topic, dim = small
    full = ins.endpoint_insights(ev.access_events(topic), dim)
    state = IncrementalInsights(spark, f"{workdir}/inc")
    lo, hi = topic.agg(F.min("timestamp"), F.max("timestamp")).first()
    mid = lo + (hi - lo) / 2
    state.run(topic.where(F.col("timestamp") <= mid))
    state.run(topic.where(F.col("timestamp") <= mid))  # a repeated run adds nothing
    state.run(topic)
    state.run(topic)
    assert _same(state.insights(dim), full)


def test_topic_stream_exactly_once(spark, small, workdir):
    topic, _ = small
    src = f"{workdir}/topic"
    topic.repartition(3).write.parquet(src)
    for _ in range(2):
        st.start_topic_copy(spark, sink_path=f"{workdir}/sink", checkpoint=f"{workdir}/ck", source_path=src,
                            starting_offsets="earliest", available_now=True).awaitTermination()
    got = st.read_copied(spark, f"{workdir}/sink")
    assert got.count() == topic.count()
    assert got.select("partition", "offset").distinct().count() == topic.count()


def test_ingest_keeps_lines_unchanged(spark, workdir):
    # made-up log lines, including blanks, noise and a cut-off line
    lines = [("web-1", "/var/log/a.log", 1, '{"endpoint": "/x"'), ("web-1", "/var/log/a.log", 2, "  "),
             ("web-1", "/var/log/a.log", 3, "-"), ("web-2", "/var/log/a.log", 1, "-"),
             ("web-2", "/var/log/b.log", 1, "café �")]
    df = spark.createDataFrame(lines, "host string, file string, line_no long, line string")
    src = f"{workdir}/files"
    df.repartition("host", "file").write.partitionBy("host", "file").parquet(src)
    for _ in range(2):
        ingest.start_ingest(spark, source_path=src, checkpoint=f"{workdir}/ck", sink_path=f"{workdir}/out",
                            available_now=True, max_files_per_trigger=1).awaitTermination()
    got = sorted((r.host, r.file, r.line_no, bytes(r.value)) for r in ingest.read_forwarded(spark, f"{workdir}/out").collect())
    assert got == sorted((h, f, n, line.encode("utf-8")) for h, f, n, line in lines)


def test_first_messages_order(spark):
    t = make_topic(spark, [("c", 1, 5, ts("2024-01-01 00:00:01")), ("a", 0, 9, ts("2024-01-01 00:00:00")),
                           ("b", 1, 4, ts("2024-01-01 00:00:00")), (b"\xff", 0, 10, ts("2024-01-01 00:00:02"))])
    got = [(r.position, r.payload) for r in first_messages(t, 4).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, None)]


def test_streaming_insights_restart(spark, small, workdir):
    # half of the files arrive, the stream stops; the rest arrive and it restarts
    import glob
    import shutil
    import time

    topic, dim = small
    parts = f"{workdir}/parts"
    topic.repartition(4, "partition").write.parquet(parts)
    files = sorted(glob.glob(f"{parts}/*.parquet"))
    src = f"{workdir}/topic"
    os.makedirs(src)

    def arrive(fs):
        for f in fs:
            shutil.copy(f, src)
            time.sleep(0.05)

    def run():
        si.start_streaming_insights(spark, dim=dim, result_path=f"{workdir}/res", checkpoint=f"{workdir}/ck",
                                    serving_path=f"{workdir}/serving", source_path=src, available_now=True,
                                    max_files_per_trigger=1).awaitTermination()

    arrive(files[:2])
    run()
    arrive(files[2:])
    run()
    full = ins.endpoint_insights(ev.access_events(topic), dim)
    assert _same(si.current_insights(spark, f"{workdir}/res", dim), full)


def test_lines_stay_in_file_order(spark):
    from pyspark.sql import functions as F

    lines = spark.range(3000).select(
        F.concat(F.lit("h"), F.col("id") % 2).alias("host"), F.concat(F.lit("f"), F.col("id") % 5).alias("file"),
        (3000 - F.col("id")).alias("line_no"), F.lpad((3000 - F.col("id")).cast("string"), 5, "0").alias("line"),
    )
    sent = ingest.in_file_order(ingest.log_messages(lines.repartition(7))).select(F.spark_partition_id().alias("task"), "key", "value").collect()
    tasks, files = {}, {}
    for r in sent:
        tasks.setdefault(bytes(r.key), set()).add(r.task)
        files.setdefault(bytes(r.key), []).append(bytes(r.value))
    assert len(files) == 10 and len(sent) == 3000
    assert all(len(t) == 1 for t in tasks.values()) and all(v == sorted(v) for v in files.values())


def test_ingest_raw_text_files(spark, workdir):
    # made-up rotated log files: a blank line, noise, a cut-off last line
    root = f"{workdir}/logs"
    files = {
        "web-1/var/log/shop/access-20260504T00.log": '{"endpoint": "/x", "status": 200}\n\n-\n',
        "web-1/var/log/shop/access-20260504T01.log": '{"endpoint": "/y"}\n{"endpoint": "/z", "sta',
        "web-2/var/log/shop/access-20260504T00.log": "café line\n",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w", encoding="utf-8") as fh:
            fh.write(text)
    for _ in range(2):
        ingest.start_text_ingest(spark, root=root, checkpoint=f"{workdir}/ck", sink_path=f"{workdir}/out",
                                 available_now=True).awaitTermination()
    got = sorted((r.host, r.file, r.line_no, bytes(r.value).decode("utf-8"))
                 for r in ingest.read_forwarded(spark, f"{workdir}/out").collect())
    assert got == [
        ("web-1", "/var/log/shop/access-20260504T00.log", 1, '{"endpoint": "/x", "status": 200}'),
        ("web-1", "/var/log/shop/access-20260504T00.log", 2, ""),
        ("web-1", "/var/log/shop/access-20260504T00.log", 3, "-"),
        ("web-1", "/var/log/shop/access-20260504T01.log", 1, '{"endpoint": "/y"}'),
        ("web-1", "/var/log/shop/access-20260504T01.log", 2, '{"endpoint": "/z", "sta'),
        ("web-2", "/var/log/shop/access-20260504T00.log", 1, "café line"),
    ]


def test_kafka_paths_use_the_kafka_source(spark):
    # the connector is not on this classpath: the reader must ask Spark for
    # the "kafka" source with the subscription options, and fail only there
    from logtide.sources.topic import read_topic, read_topic_stream

    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, kafka={"kafka.bootstrap.servers": "localhost:1"}, topic="web-access")
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic_stream(spark, kafka={"kafka.bootstrap.servers": "localhost:1"}, topic="web-access")
