"""Streaming reads of a topic into an exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.topic import decoded, read_topic_stream


def start_topic_copy(
    spark: SparkSession,
    *,
    sink_path: str,
    checkpoint: str,
    source_path: str | None = None,
    kafka: dict[str, str] | None = None,
    topic: str | None = None,
    starting_offsets: str = "latest",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Stream every message (position, broker time, decoded payload) into
    Parquet files.  The file sink's commit log and the checkpointed read
    positions make each message land exactly once across restarts."""
    stream = read_topic_stream(
        spark, source_path, kafka=kafka, topic=topic, starting_offsets=starting_offsets,
        max_files_per_trigger=max_files_per_trigger,
    )
    writer = decoded(stream).writeStream.format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_copied(spark: SparkSession, sink_path: str) -> DataFrame:
    """What the copy has written so far (only committed files are read)."""
    return spark.read.parquet(sink_path)
