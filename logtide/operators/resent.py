"""Blocks of messages that a restarted collector sent again.

A collector that starts anew sends the last lines of its file once more: the same
bytes in the same order, at new offsets.  Such a block shows as consecutive messages
that all lie equally far behind their earlier copy.  A single repeated message
shows nothing, as equal payloads also occur by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.json import access_columns, with_access_struct
from logtide.functions.text import decode_utf8

#: Offsets that one task looks at together; bounds the rows of a frequent value.
SPAN = 100_000
PARTITION = ("topic", "partition")


def repeated_messages(topic: DataFrame, span: int = SPAN) -> DataFrame:
    """Messages whose value occurred earlier in their partition: ``topic, partition,
    offset, distance`` (to the latest such message) and ``delay_ms`` between the two.

    Values are compared by SHA-256, nulls are equal.  The earlier message is looked for
    within a range of offsets, then among the last ones of the ranges before.
    """
    rows = topic.select(
        *PARTITION, F.struct("offset", "timestamp").alias("at"), F.unhex(F.sha2("value", 256)).alias("digest"),
        F.floor(F.col("offset") / span).alias("range"),
    )
    same = [*PARTITION, "digest"]
    near = rows.withColumn("before", F.lag("at").over(Window.partitionBy(*same, "range").orderBy("at.offset"))).where("before is not null")
    ranges = rows.groupBy(*same, "range").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    far = ranges.withColumn("before", F.lag("last").over(Window.partitionBy(*same).orderBy("range"))).where("before is not null")
    delay = F.floor((F.unix_micros("at.timestamp") - F.unix_micros("before.timestamp")) / 1000)
    found = near.select(*PARTITION, "at", "before").unionByName(far.select(*PARTITION, "at", "before"))
    return found.select(
        *PARTITION, F.col("at.offset").alias("offset"), (F.col("at.offset") - F.col("before.offset")).alias("distance"), delay.alias("delay_ms")
    )


def resent_blocks(repeated: DataFrame, least: int = 10, span: int = SPAN) -> DataFrame:
    """Maximal runs of at least ``least`` consecutive messages at one distance:
    ``topic, partition, first_offset, last_offset, messages, distance, delay_ms``.

    Runs are found within ranges of offsets.  Only those at the edge of a
    range, two in each at most, are then joined across ranges.
    """

    def runs(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*PARTITION, *within).orderBy("first_offset")
        follows = (F.lag("last_offset").over(order) + 1 == F.col("first_offset")) & (F.lag("distance").over(order) == F.col("distance"))
        marked = rows.withColumn("new", F.when(follows, 0).otherwise(1))
        marked = marked.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return marked.groupBy(*PARTITION, *within, "run").agg(
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
            F.first("distance").alias("distance"), F.min_by("delay_ms", "first_offset").alias("delay_ms"),
        )

    number = lambda offset: F.floor(F.col(offset) / span)
    rows = repeated.withColumnRenamed("offset", "first_offset").withColumn("last_offset", F.col("first_offset"))
    found = runs(rows.withColumn("range", number("first_offset")), "range")
    edge = (F.col("first_offset") == F.col("range") * span) | (F.col("last_offset") == (F.col("range") + 1) * span - 1)
    columns = [*PARTITION, "first_offset", "last_offset", "distance", "delay_ms"]
    blocks = found.where(~edge).select(*columns).unionByName(runs(found.where(edge).select(*columns)).select(*columns))
    messages = F.col("last_offset") - F.col("first_offset") + 1
    return blocks.withColumn("messages", messages).where(F.col("messages") >= least)


def offsets_of(blocks: DataFrame, span: int = SPAN) -> DataFrame:
    """One row for each message in the blocks: ``topic, partition, offset, first_offset``."""
    number = lambda offset: F.floor(F.col(offset) / span)
    pieces = blocks.select("*", F.explode(F.sequence(number("first_offset"), number("last_offset"))).alias("range"))
    start, end = F.greatest("first_offset", F.col("range") * span), F.least("last_offset", (F.col("range") + 1) * span - 1)
    return pieces.select(*PARTITION, F.explode(F.sequence(start, end)).alias("offset"), "first_offset")


def without_messages(topic: DataFrame, offsets: DataFrame) -> DataFrame:
    """The topic, all columns, without the messages at ``offsets``."""
    return topic.join(offsets, [*PARTITION, "offset"], "left_anti").select(*topic.columns)


def with_overcounted(blocks: DataFrame, topic: DataFrame, offsets: DataFrame) -> DataFrame:
    """``blocks`` with the number of their messages that insights count as access events."""
    again = topic.join(offsets, [*PARTITION, "offset"]).select(*PARTITION, "first_offset", decode_utf8(F.col("value")).alias("text"))
    events = with_access_struct(again, F.col("text")).select(*PARTITION, "first_offset", *access_columns(F.col("_e")))
    counts = events.where("endpoint is not null and status is not null").groupBy(*PARTITION, "first_offset").agg(F.count("*").alias("events"))
    found = blocks.join(counts, [*PARTITION, "first_offset"], "left")
    return found.select(
        *PARTITION, "first_offset", "last_offset", "messages", "distance", "delay_ms", F.coalesce("events", F.lit(0)).alias("overcounted")
    )
