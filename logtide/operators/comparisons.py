"""Comparisons: web hosts with each other, a release with the day before, batch with stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.json import access_columns, with_access_struct
from logtide.operators.routes import route


def host_events(lines: DataFrame) -> DataFrame:
    """Access events of log lines, with their ``host``."""
    parsed = with_access_struct(lines.select("host", "line"), F.col("line")).select("host", *access_columns(F.col("_e")))
    return parsed.where("endpoint is not null and status is not null")


def host_comparison(events: DataFrame) -> DataFrame:
    """Per UTC day and host: server errors and mean latency, beside what all hosts together
    would give for the same mix of endpoints.

    A host that serves slow pages is not slow by that; one that is slower than the
    others on the same pages is.  Works on one row for each day, endpoint and host.
    """
    counts = events.where("ts is not null").groupBy(F.to_date("ts").alias("day"), "endpoint", "host").agg(
        F.count("*").alias("n"), F.count_if(F.col("status") >= 500).alias("errors"),
        F.count("response_ms").alias("timed"), F.coalesce(F.sum("response_ms"), F.lit(0)).alias("ms"),
    )
    page = Window.partitionBy("day", "endpoint")
    share = F.sum("errors").over(page) / F.sum("n").over(page)
    mean = F.try_divide(F.sum("ms").over(page), F.sum("timed").over(page))
    rows = counts.withColumn("expected", F.col("n") * share).withColumn("expected_ms", F.col("timed") * mean)
    timed = F.sum("timed")
    return rows.groupBy("day", "host").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors_5xx"), F.sum("expected").alias("expected_5xx"),
        F.try_divide(F.sum("ms"), timed).alias("avg_response_ms"), F.try_divide(F.sum("expected_ms"), timed).alias("expected_response_ms"),
    )


def release_comparison(events: DataFrame, release: dt.datetime, hours: int = 24) -> DataFrame:
    """Per route, the ``hours`` before and after a release: requests, error share, median latency,
    and how far the error shares lie apart in standard errors (``error_z``).

    Query text is no part of a route here.  Medians come from counts by latency, so no task sorts
    the events of a busy route.
    """
    at, length = F.lit(release), F.expr(f"interval {int(hours)} hours")
    rows = events.where((F.col("ts") >= at - length) & (F.col("ts") < at + length))
    rows = rows.select(route(F.substring_index("endpoint", "?", 1)).alias("route"), (F.col("ts") >= at).alias("after"), "status", "response_ms")
    counts = rows.groupBy("route", "after", "response_ms").agg(F.count("*").alias("n"), F.count_if(F.col("status") >= 400).alias("errors"))
    group, timed = Window.partitionBy("route", "after"), F.when(F.col("response_ms").isNotNull(), F.col("n"))
    upto = F.sum(timed).over(group.orderBy("response_ms").rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumn("middle", 2 * upto >= F.sum(timed).over(group))
    side = lambda value, after: F.when(F.col("after") == after, value)
    total = lambda name, after: F.coalesce(F.sum(side(F.col(name), after)), F.lit(0))
    median = lambda after: F.min(F.when(F.col("middle"), side(F.col("response_ms"), after)))
    sums = counts.groupBy("route").agg(
        total("n", False).alias("requests_before"), total("n", True).alias("requests_after"),
        total("errors", False).alias("e1"), total("errors", True).alias("e2"),
        median(False).alias("median_ms_before"), median(True).alias("median_ms_after"),
    )
    n1, n2 = F.col("requests_before"), F.col("requests_after")
    p1, p2, p = F.try_divide(F.col("e1"), n1), F.try_divide(F.col("e2"), n2), (F.col("e1") + F.col("e2")) / (n1 + n2)
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1), n1) + F.try_divide(F.lit(1), n2)))
    return sums.select(
        "route", n1, n2, (p1 * 100).alias("error_pct_before"), (p2 * 100).alias("error_pct_after"),
        "median_ms_before", "median_ms_after", F.try_divide(p2 - p1, spread).alias("error_z"),
    )


def layer_parity(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per endpoint: messages that both layers accept, and those that only one of them does."""
    key = ["partition", "offset", "endpoint"]
    flagged = batch.select(*key, F.lit(1).alias("b"), F.lit(0).alias("s")).unionByName(
        stream.where("endpoint is not null").select(*key, F.lit(0).alias("b"), F.lit(1).alias("s"))
    )
    messages = flagged.groupBy(*key).agg(F.max("b").alias("b"), F.max("s").alias("s"))
    return messages.groupBy("endpoint").agg(
        F.count_if(F.col("b") + F.col("s") == 2).alias("both"), F.count_if(F.col("s") == 0).alias("batch_only"),
        F.count_if(F.col("b") == 0).alias("stream_only"),
    )
