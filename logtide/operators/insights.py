"""Endpoint insight metrics.

The metrics are computed from *mergeable partials* -- request count, latency
sum and count, error counts and the latest event time -- so the same code
serves a full batch run, incremental runs that merge stored partials, and a
streaming state.  The partial aggregation runs map-side, which absorbs hot
endpoints before the shuffle.  The dimension is joined *after* aggregation
(category depends only on the endpoint, and the dimension has unique keys),
so the join touches one row per endpoint instead of every event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.numbers import mean2, pct
from logtide.sources.dimension import join_side

PARTIAL_COLUMNS = ("requests", "latency_sum", "latency_n", "errors_5xx", "errors_4xx_5xx", "last_event")

INSIGHT_COLUMNS = (
    "endpoint",
    "category",
    "total_requests",
    "avg_response_ms",
    "errors_5xx",
    "errors_4xx_5xx",
    "last_event",
    "error_rate_pct",
)


def partial_aggs() -> list[Column]:
    """Mergeable partial metrics of a group of access events."""
    return [
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("response_ms").cast("long")).alias("latency_sum"),
        F.count("response_ms").alias("latency_n"),
        F.count_if(F.col("status") >= 500).alias("errors_5xx"),
        F.count_if(F.col("status") >= 400).alias("errors_4xx_5xx"),
        F.max("ts").alias("last_event"),
    ]


def merge_aggs() -> list[Column]:
    """Merge partials of the same group (associative and commutative)."""
    return [
        F.sum("requests").alias("requests"),
        F.sum("latency_sum").alias("latency_sum"),
        F.sum("latency_n").alias("latency_n"),
        F.sum("errors_5xx").alias("errors_5xx"),
        F.sum("errors_4xx_5xx").alias("errors_4xx_5xx"),
        F.max("last_event").alias("last_event"),
    ]


def partials(events: DataFrame, keys: Sequence[str] = ("endpoint",)) -> DataFrame:
    return events.groupBy(*keys).agg(*partial_aggs())


def merge_partials(*frames: DataFrame, keys: Sequence[str] = ("endpoint",)) -> DataFrame:
    """Union partial tables and merge them per key."""
    cols = [*keys, *PARTIAL_COLUMNS]
    u = frames[0].select(*cols)
    for f in frames[1:]:
        u = u.unionByName(f.select(*cols))
    return u.groupBy(*keys).agg(*merge_aggs())


def metric_columns(requests: str = "requests") -> list[Column]:
    """Final metrics from partial columns."""
    return [
        F.col(requests).alias("total_requests"),
        mean2(F.col("latency_sum"), F.col("latency_n")).alias("avg_response_ms"),
        F.col("errors_5xx"),
        F.col("errors_4xx_5xx"),
    ]


def with_category(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Left-join the category by exact endpoint text (unknown endpoints keep a
    null category)."""
    return df.join(join_side(dim.select("endpoint", "category")), "endpoint", "left")


def finish_insights(part: DataFrame, dim: DataFrame) -> DataFrame:
    """Endpoint insights from per-endpoint partials."""
    return with_category(part, dim).select(
        "endpoint",
        "category",
        *metric_columns(),
        "last_event",
        pct(F.col("errors_4xx_5xx"), F.col("requests")).alias("error_rate_pct"),
    )


def endpoint_insights(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Per endpoint: category, requests, mean latency, 5xx and 4xx+5xx counts,
    latest event time and error rate."""
    return finish_insights(partials(events), dim)


def category_insights(events: DataFrame, dim: DataFrame) -> DataFrame:
    """The same metrics rolled up per category; unknown endpoints form the
    null-category group.  Endpoints are aggregated first, then merged per
    category, so only per-endpoint rows meet the dimension."""
    per_endpoint = with_category(partials(events), dim)
    rolled = per_endpoint.groupBy("category").agg(F.count("endpoint").alias("endpoints"), *merge_aggs())
    return rolled.select(
        "category",
        "endpoints",
        *metric_columns(),
        pct(F.col("errors_4xx_5xx"), F.col("requests")).alias("error_rate_pct"),
    )


def hourly_insights(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Metrics per endpoint and event-time hour (events without time are
    excluded); ``day`` is the partition column of the history."""
    timed = events.where(F.col("ts").isNotNull()).withColumn("hour", F.date_trunc("hour", F.col("ts")))
    part = partials(timed, ("hour", "endpoint"))
    return with_category(part, dim).select(
        "hour",
        "endpoint",
        "category",
        *metric_columns(),
        pct(F.col("errors_4xx_5xx"), F.col("requests")).alias("error_rate_pct"),
    )


def unknown_endpoints(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Endpoints absent from the dimension, with requests and first/last event
    time.  Aggregated first, then anti-joined, so only per-endpoint rows meet
    the dimension."""
    per = events.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    return per.join(join_side(dim.select("endpoint")), "endpoint", "left_anti")


def status_class(status: Column) -> Column:
    """'1xx'..'5xx' from the hundreds digit for 100-599, else 'other'."""
    return F.when(status.between(100, 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def status_class_breakdown(events: DataFrame) -> DataFrame:
    """Requests per endpoint and status class with the class's share of the
    endpoint's traffic.  The share uses a window over at most six rows per
    endpoint, after aggregation."""
    from pyspark.sql import Window

    per = events.groupBy("endpoint", status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = F.sum("requests").over(Window.partitionBy("endpoint"))
    return per.select("endpoint", "status_class", "requests", pct(F.col("requests"), total).alias("share_pct"))


def method_mix(events: DataFrame) -> DataFrame:
    """Requests per endpoint and method text as sent (null is its own group)."""
    return events.groupBy("endpoint", F.col("method")).agg(F.count(F.lit(1)).alias("requests"))


def method_errors(events: DataFrame) -> DataFrame:
    """Per endpoint and method text as sent (null is its own group):
    requests and the 4xx and 5xx shares, to spot methods an endpoint rejects."""
    per = events.groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("errors_4xx"),
        F.count_if(F.col("status") >= 500).alias("errors_5xx"),
    )
    return per.select(
        "endpoint", "method", "requests", "errors_4xx", "errors_5xx",
        pct(F.col("errors_4xx"), F.col("requests")).alias("pct_4xx"),
        pct(F.col("errors_5xx"), F.col("requests")).alias("pct_5xx"),
    )
