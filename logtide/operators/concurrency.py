"""Requests in flight: a sweep over the moments at which requests start and end.

The number in flight is a running sum of +1 and -1 over time.  It is put together from
sums of hours, of seconds within an hour and of moments within a second, so
no task sorts more than the moments of one second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.sinks.staging import stage

SECOND, HOUR = 1_000_000, 3_600_000_000


def _before(*keys: str) -> Window:
    return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)


def peak_concurrency(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Per UTC hour with a request in flight: ``hour``, ``peak``, ``peak_at`` (its first moment) and ``started``.

    A request is in flight from ``ts`` until ``response_ms`` later, that moment
    excluded.  Events without a time or with no latency above 0 are left out.
    """
    start = F.unix_micros("ts")
    spans = events.where("ts is not null and response_ms > 0").select(start.alias("start"), (start + F.col("response_ms").cast("long") * 1000).alias("end"))
    spans = stage(spark, spans, "requests")
    hour = lambda at: F.floor(at / HOUR).cast("long")
    steps = F.array(*[F.struct(F.col(at).alias("at"), F.lit(by).alias("change")) for at, by in (("start", 1), ("end", -1))])
    changes = spans.select(F.inline(steps)).groupBy("at").agg(F.sum("change").alias("change"))
    # what runs on from an earlier hour also counts where nothing changes
    covered = spans.select(hour(F.col("start")).alias("first"), hour(F.col("end") - 1).alias("last")).distinct()
    covered = covered.select(F.explode(F.sequence("first", "last")).alias("hour")).distinct()
    changes = changes.unionByName(covered.select((F.col("hour") * HOUR).alias("at"), F.lit(0).cast("long").alias("change")))
    changes = changes.withColumn("hour", hour(F.col("at"))).withColumn("second", F.floor(F.col("at") / SECOND).cast("long"))
    changes = stage(spark, changes, "changes")

    seconds = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    hours = seconds.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = hours.select("hour", F.coalesce(F.sum("change").over(_before("hour")), F.lit(0)).alias("carried"))  # one row an hour
    seconds = seconds.withColumn("within", F.coalesce(F.sum("change").over(_before("hour", "second")), F.lit(0)))
    seconds = seconds.join(carried, "hour").select("second", (F.col("carried") + F.col("within")).alias("base"))
    moments = changes.groupBy("hour", "second", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("second").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("own", F.sum("change").over(so_far)).join(seconds, "second")
    peak = running.groupBy("hour").agg(F.max(F.struct((F.col("base") + F.col("own")).alias("n"), (-F.col("at")).alias("less"))).alias("peak"))
    started = spans.groupBy(hour(F.col("start")).alias("hour")).agg(F.count("*").alias("started"))
    return peak.join(covered, "hour").join(started, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), F.col("peak.n").alias("peak"),
        F.timestamp_micros(-F.col("peak.less")).alias("peak_at"), F.coalesce("started", F.lit(0)).alias("started"),
    )
