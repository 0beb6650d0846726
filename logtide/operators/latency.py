"""Latency distribution operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.numbers import pct

PERCENTILES = (50, 95, 99)


def _with_latency(events: DataFrame) -> DataFrame:
    return events.where(F.col("response_ms").isNotNull())


def percentiles_exact(events: DataFrame, ps: Sequence[int] = PERCENTILES) -> DataFrame:
    """Nearest-rank percentiles per endpoint: the p-th is the smallest L with
    at least p% of the n values <= L, i.e. the value at rank ceil(p n / 100).

    Values are first counted per (endpoint, latency); the running count
    then runs over distinct latencies, which are bounded by the latency
    domain, not by traffic, so a hot endpoint is cheap.
    """
    hist = _with_latency(events).groupBy("endpoint", "response_ms").agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy("endpoint").orderBy("response_ms")
    cum = hist.select(
        "endpoint",
        "response_ms",
        F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(Window.partitionBy("endpoint")).alias("n"),
    )

    def rank(p: int):
        return F.floor((F.col("n") * F.lit(p) + F.lit(99)) / F.lit(100))  # ceil(p n / 100), exact

    aggs = [F.min(F.when(F.col("cum") >= rank(p), F.col("response_ms"))).alias(f"p{p}") for p in ps]
    return cum.groupBy("endpoint").agg(F.max("n").alias("samples"), *aggs)


def percentiles_approx(events: DataFrame, ps: Sequence[int] = PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per endpoint with rank error at most n / accuracy
    (Spark's mergeable quantile summaries, one pass, partial aggregation)."""
    q = F.percentile_approx("response_ms", [p / 100 for p in ps], accuracy)
    agg = _with_latency(events).groupBy("endpoint").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    return agg.select("endpoint", "samples", *[F.col("_q")[i].cast("int").alias(f"p{p}") for i, p in enumerate(ps)])


def latency_slo(events: DataFrame, limit_ms: int = 300) -> DataFrame:
    """Daily share of requests per endpoint served within ``limit_ms``."""
    ok = _with_latency(events).where(F.col("ts").isNotNull())
    per = ok.groupBy(F.to_date("ts").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_ms") <= limit_ms).alias("fast")
    )
    return per.select("day", "endpoint", "requests", "fast", pct(F.col("fast"), F.col("requests")).alias("fast_pct"))


def slowest_requests(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` slowest requests (latency descending, then partition, offset).
    A top-n: each task keeps its own n best rows, no global sort."""
    order = [F.col("response_ms").desc(), F.col("partition").asc(), F.col("offset").asc()]
    top = _with_latency(events).select("partition", "offset", "endpoint", "response_ms", "ts").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partition", "offset", "endpoint", "response_ms", "ts",
    )


def hourly_p95_trend(events: DataFrame, p: int = 95) -> DataFrame:
    """Exact nearest-rank p-th percentile latency per endpoint and event-time
    hour, with its change from the endpoint's previous calendar hour (null
    when that hour had no timed latency).

    Built like :func:`percentiles_exact` on (endpoint, hour, latency)
    histograms; the hour-over-hour step is a window over per-hour rows,
    which are bounded by the time span.
    """
    timed = _with_latency(events).where(F.col("ts").isNotNull())
    hour = F.date_trunc("hour", F.col("ts")).alias("hour")
    hist = timed.groupBy("endpoint", hour, "response_ms").agg(F.count(F.lit(1)).alias("c"))
    key = Window.partitionBy("endpoint", "hour")
    cum = hist.select(
        "endpoint", "hour", "response_ms",
        F.sum("c").over(key.orderBy("response_ms").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(key).alias("n"),
    )
    rank = F.floor((F.col("n") * F.lit(p) + F.lit(99)) / F.lit(100))
    per_hour = cum.groupBy("endpoint", "hour").agg(
        F.max("n").alias("samples"), F.min(F.when(F.col("cum") >= rank, F.col("response_ms"))).alias(f"p{p}")
    )
    by_hour = Window.partitionBy("endpoint").orderBy("hour")
    prev_hour = F.lag("hour").over(by_hour)
    prev_p = F.lag(f"p{p}").over(by_hour)
    consecutive = F.unix_seconds(F.col("hour")) - F.unix_seconds(prev_hour) == 3600
    return per_hour.select(
        "endpoint", "hour", "samples", f"p{p}",
        F.when(consecutive, F.col(f"p{p}") - prev_p).alias(f"p{p}_change"),
    )
