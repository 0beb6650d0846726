"""Endpoint insights maintained continuously from the access topic.

A stateful streaming aggregation keeps the mergeable partial metrics per
endpoint (no watermark: a late event still updates its endpoint).  In update
mode each micro-batch carries only the endpoints that changed, with their
full running partials; ``foreachBatch`` appends them to a result log as
a batch named by stream and batch id (a replayed batch rewrites its own folder) and upserts
their serving rows.  The current result is the newest row of each endpoint,
so a batch costs the size of the change, not of the table.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logtide.operators import events as ev
from logtide.operators import insights as ins
from logtide.plans.incremental import PARTIALS
from logtide.sinks import cell_log, fs
from logtide.sinks.serving import ServingTable
from logtide.sources.topic import read_topic_stream


RESULT = StructType(PARTIALS.fields + [StructField("batch", LongType())])


def _apply_batch(spark: SparkSession, result_path: str, serving_path: str | None, dim: DataFrame, checkpoint: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        # a stream with a new checkpoint counts its batches from 0 again, so batches carry the stream's id
        writer = json.loads(fs.read_text(spark, f"{checkpoint}/metadata"))["id"].replace("-", "")
        now = int(time.time() * 1000)
        changed = changed.select(*PARTIALS.fieldNames()).persist()
        try:
            cell_log.append(changed.withColumn("batch", F.lit(now).cast("long")), result_path, batch_id, writer)
            if serving_path is not None:
                ServingTable(spark, serving_path).upsert(ins.finish_insights(changed, dim), batch_id, writer)
        finally:
            changed.unpersist()

    return apply


def start_streaming_insights(
    spark: SparkSession,
    *,
    dim: DataFrame,
    result_path: str,
    checkpoint: str,
    serving_path: str | None = None,
    source_path: str | None = None,
    kafka: dict[str, str] | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    stream = read_topic_stream(
        spark, source_path, kafka=kafka, topic=topic, starting_offsets=starting_offsets,
        max_files_per_trigger=max_files_per_trigger,
    )
    state = ins.partials(ev.access_events(stream))
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_apply_batch(spark, result_path, serving_path, dim, checkpoint))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_insights(spark: SparkSession, result_path: str, dim: DataFrame) -> DataFrame:
    """The maintained result: one row per endpoint seen so far (its newest
    partials), with the final metrics."""
    log = cell_log.read(spark, result_path, RESULT)
    cols = [c for c in PARTIALS.fieldNames() if c != "endpoint"]
    newest = log.groupBy("endpoint").agg(F.max_by(F.struct(*cols), "batch").alias("p")).select("endpoint", "p.*")
    return ins.finish_insights(newest.where(F.col("endpoint").isNotNull()), dim)
