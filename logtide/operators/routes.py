"""Endpoint health by day, slow clients, and endpoints folded into routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.numbers import pct


def endpoint_availability(events: DataFrame, failing_pct: int = 5) -> DataFrame:
    """Per endpoint and UTC day: minutes with traffic, and those in which fewer
    than ``failing_pct`` percent of the requests failed with 5xx."""
    minutes = events.where("ts is not null").groupBy("endpoint", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count("*").alias("n"), F.count_if(F.col("status") >= 500).alias("failed")
    )
    days = minutes.groupBy(F.to_date("minute").alias("day"), "endpoint").agg(
        F.count("*").alias("minutes"), F.count_if(100 * F.col("failed") < failing_pct * F.col("n")).alias("available_minutes")
    )
    return days.withColumn("availability_pct", pct(F.col("available_minutes"), F.col("minutes")))


def slow_clients(events: DataFrame, percentile: int = 95) -> DataFrame:
    """Per client: requests, and those slower than the nearest-rank percentile
    of their endpoint and UTC day.  Works on counts by latency, not on events."""
    timed = events.where("ts is not null and response_ms is not null").withColumn("day", F.to_date("ts"))
    counts = timed.groupBy("day", "endpoint", "response_ms").agg(F.count("*").alias("n"))
    group = Window.partitionBy("day", "endpoint")
    upto = F.sum("n").over(group.orderBy("response_ms").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("day", "endpoint", "response_ms", upto.alias("upto"), F.sum("n").over(group).alias("all"))
    limits = ranked.where(100 * F.col("upto") >= percentile * F.col("all")).groupBy("day", "endpoint").agg(F.min("response_ms").alias("limit"))
    clients = timed.where("source_ip is not null").groupBy("day", "endpoint", "source_ip", "response_ms").agg(F.count("*").alias("n"))
    slow = F.sum(F.when(F.col("response_ms") > F.col("limit"), F.col("n")).otherwise(0))
    out = clients.join(limits, ["day", "endpoint"]).groupBy("source_ip").agg(F.sum("n").alias("requests"), slow.alias("slow_requests"))
    return out.withColumn("slow_pct", pct(F.col("slow_requests"), F.col("requests")))


def route(endpoint: Column) -> Column:
    """Canonical form of an endpoint: no spaces around it or slashes at its end,
    lower case, and ``{id}`` for each segment of digits."""
    cut = F.lower(F.regexp_replace(F.ltrim(endpoint), r"[ /]+\z", ""))
    parts = F.transform(F.split(cut, "/", -1), lambda p: F.when(p.rlike(r"\A[0-9]+\z"), "{id}").otherwise(p))
    return F.when(cut == "", "/").otherwise(F.array_join(parts, "/"))


def route_variants(events: DataFrame) -> DataFrame:
    """Requests of every endpoint text, with its route."""
    counts = events.groupBy("endpoint").agg(F.count("*").alias("requests"))
    return counts.select(route(F.col("endpoint")).alias("route"), "endpoint", "requests")


def routes(variants: DataFrame) -> DataFrame:
    """Requests and number of variants of each route."""
    return variants.groupBy("route").agg(F.sum("requests").alias("requests"), F.count("*").alias("variants"))
