"""Topics as DataFrames.

A topic is read either from Kafka (``spark.read.format("kafka")``) or from a
Parquet stand-in with the Kafka-source columns ``key, value, topic, partition,
offset, timestamp, timestampType``.  Both give the same schema, so every job
downstream is transport-agnostic.  Arrival order is broker timestamp, then
partition, then offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8
from logtide.schemas import TOPIC
from logtide.sinks import fs

#: Arrival order of topic messages.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")
#: Full files that a task writes of a backlog; only its last one is shorter.
FILES_PER_RANGE = 10


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: dict[str, str] | None = None,
    topic: str | None = None,
    offset_floor: DataFrame | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Every message of a topic, earliest to latest offset.

    ``path`` names a Parquet stand-in (file or folder); ``kafka`` holds Kafka
    options (``kafka.bootstrap.servers`` ...) and ``topic`` the topic name.
    ``offset_floor`` (columns ``partition, offset``) keeps only messages above
    the recorded offset of their partition, for incremental runs.
    ``min_partitions`` is the least number of Kafka read tasks (default: the
    session's cores); large partitions are split by offset for it, without a shuffle.
    """
    if kafka is not None:
        reader = spark.read.format("kafka").options(**kafka)
        if topic:
            reader = reader.option("subscribe", topic)
        reader = reader.option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
        df = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
    else:
        df = spread(spark, spark.read.schema(TOPIC).parquet(path))
    if offset_floor is not None:
        floor = offset_floor.select("partition", F.col("offset").alias("_floor"))
        df = df.join(F.broadcast(floor), "partition", "left").where(
            F.col("_floor").isNull() | (F.col("offset") > F.col("_floor"))
        ).drop("_floor")
    return df


def spread(spark: SparkSession, df: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Spread a topic read as fewer splits than the session has cores.

    Payload parsing is the costliest step of every job.  A small topic
    stored as a single Parquet row group arrives in one task; it is then
    hash-partitioned by message position (``keys``) over the cores
    (deterministic, so a retried task sees the same rows).  A topic with at least as many splits
    as cores -- every large input -- is left as it is, without a shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file is turned into a
    one-file glob, a folder stays a folder."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return re.sub(r"\.parquet$", "[.]parquet", path)
    return path


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka: dict[str, str] | None = None,
    topic: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic.

    With Kafka the starting position is ``starting_offsets`` (default latest,
    as the trend job subscribes); read positions are tracked in the query's
    checkpoint.  The Parquet stand-in is a folder of immutable files, each
    read once; it always starts from the first file.  A micro-batch is
    bounded by ``max_offsets_per_trigger`` (Kafka) or
    ``max_files_per_trigger`` (files).
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka)
        if topic:
            reader = reader.option("subscribe", topic)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.option("startingOffsets", starting_offsets).load()
    reader = spark.readStream.schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def stored_partitions(spark: SparkSession, path: str) -> list[int]:
    """Partition numbers of a stored topic (only that column is read)."""
    rows = spark.read.schema(TOPIC).parquet(stream_path(path)).select("partition").distinct().collect()
    return sorted(r.partition for r in rows)


def cut_backlog(spark: SparkSession, path: str, target: str, most: int) -> None:
    """Write a stored topic anew in files of at most ``most`` messages, for streams that bound their batches.

    The files follow the arrival order, and so do their times, by which a stream reads
    them.  A stream that waits for slower partitions then holds few events back; files
    that hold one partition after another would make it keep nearly the whole topic.
    """
    topic = spark.read.schema(TOPIC).parquet(path)
    ranges = max(1, -(-topic.count() // (FILES_PER_RANGE * most)))
    ordered = topic.repartitionByRange(ranges, *ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER)
    ordered.write.option("maxRecordsPerFile", most).parquet(target)
    fs.date_in_order(spark, target)


def decoded(df: DataFrame, *, with_topic: bool = False) -> DataFrame:
    """Position, broker time and UTF-8 payload (null if null or invalid)."""
    cols: list[Column] = [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        decode_utf8(F.col("value")).alias("payload"),
    ]
    if with_topic:
        cols.insert(0, F.col("topic"))
    return df.select(*cols)


def first_messages(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` messages in arrival order, as a consumer reading from
    the beginning shows them (a top-n: no full sort)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    top = decoded(df).orderBy(*ARRIVAL_ORDER).limit(n)
    # n rows: numbering them in one partition is free
    w = F.row_number().over(Window.orderBy(*ARRIVAL_ORDER))
    return top.select(w.cast("int").alias("position"), "partition", "offset", "payload")
