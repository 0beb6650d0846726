"""An archive of raw topic messages by day.

Each run writes the messages that earlier runs have not, into a folder of its own with
one sub-folder a day, and then a record of the offsets it reached.  A run counts once
that record is there: one that stopped before leaves nothing behind that readers
see, and the next run writes its messages again.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logtide.schemas import TOPIC
from logtide.sinks import fs

RECORD = "_archived.json"
SCHEMA = StructType([*TOPIC.fields, StructField("day", DateType())])


def _runs(spark: SparkSession, path: str) -> list[str]:
    return [n for n in fs.child_dirs(spark, path) if n.startswith("run=") and fs.exists(spark, f"{path}/{n}/{RECORD}")]


def archived_offsets(spark: SparkSession, path: str) -> dict[tuple[str, int], int]:
    """Greatest archived offset of each topic and partition."""
    runs = _runs(spark, path)
    return {(t, p): o for t, p, o in json.loads(fs.read_text(spark, f"{path}/{runs[-1]}/{RECORD}"))} if runs else {}


def archive_messages(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Add the messages beyond the archived offsets, unchanged, by UTC day of their broker time."""
    done, runs = archived_offsets(spark, path), _runs(spark, path)
    if done:
        # one entry for each partition of the topics
        reached = F.create_map(*[F.lit(x) for (t, p), o in done.items() for x in (f"{p}:{t}", o)])
        last = F.try_element_at(reached, F.concat_ws(":", "partition", "topic"))
        messages = messages.where(last.isNull() | (F.col("offset") > last))
    target = f"{path}/run={int(runs[-1][4:]) + 1 if runs else 1:06d}"
    day = F.to_date("timestamp").alias("day")
    messages.select(*TOPIC.fieldNames(), day).write.mode("overwrite").partitionBy("day").parquet(target)
    written = spark.read.schema(SCHEMA).parquet(target)
    for r in written.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).collect():
        done[r.topic, r.partition] = r.offset
    fs.write_text(spark, f"{target}/{RECORD}", json.dumps([[t, p, o] for (t, p), o in done.items()]))


def read_archive(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """Archived messages with their ``day``; of one day only its folders are read."""
    runs = [f"{path}/{run}" for run in _runs(spark, path)]
    if not runs:
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.option("basePath", path).schema(SCHEMA).parquet(*runs).select(*SCHEMA.names)
    return rows if day is None else rows.where(F.col("day") == F.lit(day))


def archive_summary(archive: DataFrame) -> DataFrame:
    """Messages, null values, bytes and offsets of each day, topic and partition."""
    return archive.groupBy("day", "topic", "partition").agg(
        F.count("*").alias("messages"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
    )
