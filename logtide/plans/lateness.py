"""Batch replays of the trend stream's watermark rule over the stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.config import scratch_dir
from logtide.operators import events as ev
from logtide.operators import lateness as lt
from logtide.plans import tables
from logtide.sinks.staging import stage

#: Columns of the strict parse result.
STRICT_COLUMNS = ("partition", "offset", "ts", "method", "endpoint", "status", "response_ms", "source_ip", "ts_text")


def _classified(spark: SparkSession, base: str) -> DataFrame:
    strict = stage(spark, ev.strict_events(tables.access_topic(spark, base)), "strict-events")
    return lt.classify(lt.with_watermark(strict))


def parse_events_strict(spark: SparkSession, base: str) -> DataFrame:
    """Strictly parsed access events; messages with unreadable time are
    written to a quarantine table beside the run's other outputs."""
    staged = stage(spark, ev.strict_stage(tables.access_topic(spark, base)), "strict-stage")
    quarantine = scratch_dir(spark, "strict-quarantine")
    ev.quarantined(staged).write.mode("overwrite").parquet(quarantine)
    return ev.accepted(staged).select(*STRICT_COLUMNS)


def closed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Window counts the trend stream emits under its 30-second watermark."""
    return lt.closed_windows(_classified(spark, base))


def late_window_events(spark: SparkSession, base: str) -> DataFrame:
    """Events that arrive after every window holding them has closed."""
    return lt.late_events(_classified(spark, base))


def late_element_split(spark: SparkSession, base: str) -> DataFrame:
    """Each strict event with whether it is behind the watermark on arrival."""
    return lt.element_split(_classified(spark, base))


def watermark(spark: SparkSession, base: str) -> DataFrame:
    """The watermark each strict event sees on arrival."""
    strict = stage(spark, ev.strict_events(tables.access_topic(spark, base)), "strict-events")
    return lt.watermark_rows(lt.with_watermark(strict))


def trend_correction(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows the stream under-counted, with the missed events."""
    return lt.trend_correction(_classified(spark, base))


def count_events_behind_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Count events behind the watermark of earlier count-event arrivals."""
    counts = stage(spark, ev.count_events(tables.access_topic(spark, base)).withColumnRenamed("ts_ms", "t"), "count-events")
    marked = lt.with_watermark(counts)
    return marked.where(F.col("t") < F.col("max_before") - F.lit(30001)).select(
        "partition", "offset", "endpoint", "ts", "count"
    )


def late_rate_per_partition(spark: SparkSession, base: str) -> DataFrame:
    """Share of strict events reaching the late topic, per topic partition and
    broker-arrival hour."""
    return lt.late_rate_by_partition(_classified(spark, base))
