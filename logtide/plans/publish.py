"""The batch insight job with its three outputs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from logtide.config import use_utc
from logtide.operators import events as ev
from logtide.operators import insights as ins
from logtide.sinks.files import write_catalog_table, write_snapshot
from logtide.sinks.serving import ServingTable
from logtide.sources.dimension import read_dimension, validated
from logtide.sources.topic import read_topic


def run_endpoint_insights(
    spark: SparkSession,
    *,
    topic_path: str | None,
    dimension_path: str,
    snapshot_path: str,
    database: str,
    table: str,
    serving_path: str,
    kafka: dict[str, str] | None = None,
    topic: str | None = None,
    database_location: str | None = None,
) -> int:
    """Read the whole topic, compute endpoint insights once and publish them:
    replace the Parquet snapshot, replace the catalog table (creating the
    database if absent) and upsert the serving table.  Returns the number of
    result rows.  The three writes happen in that order and are not atomic
    together; each one is atomic or idempotent on its own."""
    use_utc(spark)
    events = ev.access_events(read_topic(spark, topic_path, kafka=kafka, topic=topic))
    dim = validated(read_dimension(spark, dimension_path))
    result = ins.endpoint_insights(events, dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = result.count()
        write_snapshot(result, snapshot_path)
        write_catalog_table(spark, result, database, table, database_location)
        ServingTable(spark, serving_path).upsert(result)
        return rows
    finally:
        result.unpersist()
