"""The trend counts as one SQL statement on a view of a stream.

A first stream writes the strict events in arrival order, each with the greatest
event time before it.  The view ``watermarked_events`` reads them as a stream, and
the statement counts them in hopping windows.  Spark closes a window when its own
watermark, 30 seconds behind the greatest event time read, reaches the window's end.
That watermark never overtakes the one an event saw, because the events come in
order, so no event that counts is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.config import use_utc
from logtide.operators import events as ev
from logtide.schemas import TOPIC
from logtide.sinks import fs
from logtide.sinks.console import show
from logtide.sources.topic import read_topic_stream, spread, stored_partitions
from logtide.streaming import order

MARKED = "endpoint string, ts timestamp, max_before long"
COUNTS = "window_start timestamp, window_end timestamp, endpoint string, cnt long"

#: Ten-minute windows, one starting each minute.  (Other SQL dialects name the slide first.)
HOP_COUNT_SQL = """
SELECT w.start AS window_start, w.end AS window_end, endpoint, count(*) AS cnt
FROM (SELECT window(ts, '10 minutes', '1 minute') AS w, endpoint, max_before FROM watermarked_events)
WHERE max_before IS NULL OR unix_millis(w.end) > max_before - 30000
GROUP BY w, endpoint
"""


def _mark(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, partitions: Iterable[int] = (), idle_ms: int | None = None) -> None:
    use_utc(spark)
    state = f"{path}/state"
    if order.committed(spark, state, batch_id + 1):
        return
    strict = ev.strict_events(spread(spark, batch))
    for c in ("ts_text", "method", "source_ip"):  # the statement does not count by them
        strict = strict.withColumn(c, F.lit(None).cast("string"))
    strict = strict.persist()
    try:
        turn = order.take_turn(spark, strict, state, batch_id, partitions, idle_ms)
        target = f"{path}/events/{batch_id:09d}"
        if not fs.exists(spark, target):  # else written by a run that stopped before its commit, and perhaps read since
            turn.ready.select("endpoint", "ts", "max_before").write.mode("overwrite").parquet(f"{path}/new/{batch_id:09d}")
            fs.move(spark, f"{path}/new/{batch_id:09d}", target)  # all files of a batch appear at once
        greatest = spark.read.schema(MARKED).parquet(target).agg(F.max(F.unix_millis("ts"))).first()[0]
        known = [t for t in (greatest, turn.progress.greatest) if t is not None]
        order.keep_waiting(turn, state)
        order.commit(spark, turn, state, max(known, default=None))
    finally:
        strict.unpersist()


def start_marked_events(
    spark: SparkSession, path: str, *, checkpoint: str, source_path: str | None = None, kafka: dict[str, str] | None = None,
    topic: str | None = None, partitions: Iterable[int] | None = None, idle_ms: int | None = None, available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Write strict events in arrival order, with the greatest event time before each, under ``path``."""
    if partitions is None:
        partitions = [] if source_path is None else stored_partitions(spark, source_path)
    stream = read_topic_stream(spark, source_path, kafka=kafka, topic=topic, starting_offsets="earliest", max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: _mark(spark, batch, batch_id, path, partitions, idle_ms))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finish(spark: SparkSession, path: str) -> None:
    """Declare that the topic has ended, so that no event waits any longer."""
    _mark(spark, spark.createDataFrame([], TOPIC), order.LAST, path)


def start_hop_counts(spark: SparkSession, path: str, counts: str, *, checkpoint: str, available_now: bool = False, print_rows: int = 20):
    """Run the statement on the events under ``path``; closed windows go to ``counts`` and to the console."""
    use_utc(spark)
    events = spark.readStream.schema(MARKED).parquet(f"{path}/events/*")
    events.withWatermark("ts", "30 seconds").createOrReplaceTempView("watermarked_events")

    def keep(batch: DataFrame, batch_id: int) -> None:
        target = f"{counts}/batch={batch_id:09d}"
        batch.write.mode("overwrite").parquet(target)
        if print_rows:
            show(spark.read.schema(COUNTS).parquet(target).orderBy(F.col("window_end").desc(), "endpoint"), print_rows)

    writer = spark.sql(HOP_COUNT_SQL).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(keep)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The windows closed so far."""
    return spark.read.schema(COUNTS).parquet(counts).select("window_start", "window_end", "endpoint", "cnt")
