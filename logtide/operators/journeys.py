"""What visitors do over time: how far they get, and whether they come back after an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.numbers import pct

STAGES = ("browse", "cart", "payments")
WITHIN_MS = 30 * 60 * 1000


def purchase_funnel(events: DataFrame, categories: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Visitors per UTC day and stage: ``day, stage, category, visitors, pct_of_first``.

    A visitor is one address on one day.  It reaches the first stage with the
    first event of that category, and each later one with the first event of its
    category at or after the moment it reached the stage before.  Events with status
    400 or more, without a time or an address do not count.  Each stage is
    one aggregation and one join with a row per visitor, so a visitor's events are never
    gathered or sorted.
    """
    known = categories.where(F.col("category").isin(*stages)).select("endpoint", "category")
    steps = events.where("ts is not null and source_ip is not null and status < 400").join(known, "endpoint")
    steps = steps.select(F.to_date("ts").alias("day"), "source_ip", "category", "ts")
    reached, counts = None, None
    for number, category in enumerate(stages, 1):
        own = steps.where(F.col("category") == category)
        if reached is not None:
            own = own.join(reached, ["day", "source_ip"]).where("ts >= since")
        reached = own.groupBy("day", "source_ip").agg(F.min("ts").alias("since"))
        found = reached.groupBy("day").agg(F.count("*").alias("visitors")).withColumn("stage", F.lit(number))
        counts = found if counts is None else counts.unionByName(found)
    names = F.array(*map(F.lit, stages))
    by_stage = F.map_from_entries(F.collect_list(F.struct("stage", "visitors")))  # a row for each stage at most
    days = counts.groupBy("day").agg(by_stage.alias("by_stage")).where(F.array_contains(F.map_keys("by_stage"), 1))
    rows = days.select("day", "by_stage", F.posexplode(names).alias("place", "category")).withColumn("stage", F.col("place") + 1)
    visitors = F.coalesce(F.try_element_at("by_stage", F.col("stage")), F.lit(0))
    return rows.select("day", "stage", "category", visitors.alias("visitors"), pct(visitors, F.element_at("by_stage", F.lit(1))).alias("pct_of_first"))


def error_recovery(events: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Per endpoint: runs of server errors that a client got past within ``within_ms``, and those it did not.

    A run is what one client's failures (status 500 or more) at one endpoint form until
    its next success (below 400).  It is recovered if that success comes in time
    after the last failure.  Runs are found within an hour, then across
    the hours of a client, from the first and last event of each.
    """
    outcome = F.when(F.col("status") >= 500, False).when(F.col("status") < 400, True)
    rows = events.where("ts is not null and source_ip is not null").select("endpoint", "source_ip", F.struct("ts", outcome.alias("ok")).alias("event"))
    rows = rows.where("event.ok is not null").withColumn("hour", F.date_trunc("hour", "event.ts"))
    client = ["endpoint", "source_ip"]

    def ends(before: Column, after: Column) -> tuple[Column, Column]:
        """Whether a run ends between two neighbouring events, recovered and lost."""
        end = F.coalesce(~before["ok"] & after["ok"], F.lit(False))
        soon = F.unix_micros(after["ts"]) - F.unix_micros(before["ts"]) <= within_ms * 1000
        return end & soon, end & ~soon

    rows = rows.withColumn("before", F.lag("event").over(Window.partitionBy(*client, "hour").orderBy("event")))
    recovered, lost = ends(F.col("before"), F.col("event"))
    hours = rows.groupBy(*client, "hour").agg(
        F.count_if(recovered).alias("recovered"), F.count_if(lost).alias("lost"), F.min("event").alias("first"), F.max("event").alias("last")
    )
    by_hour = Window.partitionBy(*client).orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(by_hour)).withColumn("end", F.lead("hour").over(by_hour).isNull() & ~F.col("last.ok"))
    recovered, lost = ends(F.col("before"), F.col("first"))
    clients = hours.groupBy(*client).agg(
        F.sum(F.col("recovered") + recovered.cast("long")).alias("recovered"),
        F.sum(F.col("lost") + lost.cast("long") + F.col("end").cast("long")).alias("lost"),
    )
    found = clients.groupBy("endpoint").agg(
        F.sum(F.col("recovered") + F.col("lost")).alias("failure_runs"), F.sum("recovered").alias("recovered"), F.sum("lost").alias("lost"),
        F.count_if(F.col("lost") > 0).alias("lost_clients"),
    )
    return found.where("failure_runs > 0").withColumn("lost_pct", pct(F.col("lost"), F.col("failure_runs")))
