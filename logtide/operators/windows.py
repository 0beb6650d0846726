"""Sliding event-time windows computed from one-minute panes.

A sliding window of size S and slide 1 minute holds S/1 minute panes.  Events
are first aggregated into panes (one row per key and minute, partially
aggregated map-side), and each *pane* -- not each event -- is expanded into
the S/slide windows that contain it before the final sum ("No Pane, No Gain",
Li et al., 2005).  This shrinks the Expand step from events x 10 to
panes x 10 and gives the same counts as Spark's ``window()`` grouping.
Windows are half-open ``[start, start + size)``, aligned to the epoch, and
empty windows produce no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.config import WINDOW_SIZE_MS, WINDOW_SLIDE_MS
from logtide.functions.numbers import pct
from logtide.functions.times import minutes_to_timestamp

MINUTE_MS = 60_000


def _check(size_ms: int, slide_ms: int) -> tuple[int, int]:
    if slide_ms % MINUTE_MS or size_ms % slide_ms:
        raise ValueError("slide must be whole minutes and size a multiple of the slide")
    return size_ms // MINUTE_MS, slide_ms // MINUTE_MS


def minute_of(ts: Column) -> Column:
    """Whole epoch minute holding a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long")


def minute_panes(events: DataFrame, keys: Sequence[str] = ("endpoint",), aggs: Sequence[Column] | None = None) -> DataFrame:
    """One row per key and minute holding at least one timed event:
    ``*keys, minute`` (epoch minutes) and the aggregates (default ``count``)."""
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("count")]
    timed = events.where(F.col("ts").isNotNull())
    return timed.groupBy(*keys, minute_of(F.col("ts")).alias("minute")).agg(*aggs)


def panes_to_windows(
    panes: DataFrame,
    keys: Sequence[str] = ("endpoint",),
    sums: Sequence[str] = ("count",),
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
) -> DataFrame:
    """Sum panes into sliding windows: ``window_start, window_end, *keys, *sums``.

    A pane at minute m lies in the windows whose start is a multiple of the
    slide in ``(m - size, m]``.
    """
    size_min, slide_min = _check(size_ms, slide_ms)
    n = size_min // slide_min
    last_start = F.col("minute") - F.col("minute") % F.lit(slide_min)
    expanded = panes.select(
        *keys, *sums, last_start.alias("_last"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k")
    )
    start = (F.col("_last") - F.col("_k") * F.lit(slide_min)).alias("start")
    summed = expanded.groupBy(start, *keys).agg(*[F.sum(c).alias(c) for c in sums])
    return summed.select(
        minutes_to_timestamp(F.col("start")).alias("window_start"),
        minutes_to_timestamp(F.col("start") + F.lit(size_min)).alias("window_end"),
        *keys,
        *sums,
    )


def sliding_count(events: DataFrame, size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS) -> DataFrame:
    """Requests per endpoint in every sliding window, ignoring arrival order."""
    return panes_to_windows(minute_panes(events), size_ms=size_ms, slide_ms=slide_ms)


def sliding_count_direct(events: DataFrame, size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS) -> DataFrame:
    """The same counts with Spark's ``window()`` grouping (works on streams
    with a watermark; every event is expanded into all its windows)."""
    w = F.window("ts", f"{size_ms // 1000} seconds", f"{slide_ms // 1000} seconds")
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(w.alias("w"), "endpoint")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "endpoint", "count")
    )


def sliding_weighted_sum(counts: DataFrame, size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS) -> DataFrame:
    """Sum of the ``count`` weight of count events per endpoint and window
    (zero weights still create rows): ``window_start, window_end, endpoint, total``."""
    panes = minute_panes(counts, aggs=[F.sum("count").alias("total")])
    return panes_to_windows(panes, sums=("total",), size_ms=size_ms, slide_ms=slide_ms)


def error_rate_alerts(
    events: DataFrame,
    min_requests: int = 20,
    threshold_pct: int = 50,
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
) -> DataFrame:
    """Windows where an endpoint's 5xx rate reaches ``threshold_pct`` on at
    least ``min_requests`` requests."""
    panes = minute_panes(
        events,
        aggs=[F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors_5xx")],
    )
    win = panes_to_windows(panes, sums=("requests", "errors_5xx"), size_ms=size_ms, slide_ms=slide_ms)
    hit = (F.col("requests") >= min_requests) & (F.col("errors_5xx") * F.lit(100) >= F.lit(threshold_pct) * F.col("requests"))
    return win.where(hit).select(
        "window_start", "window_end", "endpoint", "requests", "errors_5xx",
        pct(F.col("errors_5xx"), F.col("requests")).alias("error_rate_pct"),
    )


def top_per_window(window_counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest endpoints of each window (count descending, then
    endpoint in binary order).  ``row_number() <= k`` is planned as a
    per-window group limit that runs before the shuffle."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("endpoint").asc())
    return (
        window_counts.select("window_start", "window_end", "endpoint", "count", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "endpoint", "count")
    )


def panes_output(panes: DataFrame) -> DataFrame:
    """Minute panes with the minute as a timestamp: ``endpoint, minute_start, count``."""
    return panes.select("endpoint", minutes_to_timestamp(F.col("minute")).alias("minute_start"), "count")


def latency_alerts(
    events: DataFrame,
    threshold_ms: int = 1_000,
    min_requests: int = 20,
    p: int = 95,
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
) -> DataFrame:
    """Sliding windows where an endpoint's exact nearest-rank p-th percentile
    latency is at least ``threshold_ms`` on at least ``min_requests`` timed
    requests with a latency: ``window_start, window_end, endpoint, requests,
    p95``.

    Latency histograms per (endpoint, minute) are the panes; they are
    summed into windows and the percentile is read from a running count
    over each window's distinct latencies, so a window partition is bounded
    by the latency domain, not by traffic.
    """
    timed = events.where(F.col("response_ms").isNotNull())
    panes = minute_panes(timed, keys=("endpoint", "response_ms"))
    win = panes_to_windows(panes, keys=("endpoint", "response_ms"), size_ms=size_ms, slide_ms=slide_ms)
    key = Window.partitionBy("window_start", "endpoint")
    cum = win.select(
        "window_start", "window_end", "endpoint", "response_ms",
        F.sum("count").over(key.orderBy("response_ms").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("count").over(key).alias("n"),
    ).where(F.col("n") >= min_requests)
    rank = F.floor((F.col("n") * F.lit(p) + F.lit(99)) / F.lit(100))
    per = cum.groupBy("window_start", "window_end", "endpoint").agg(
        F.max("n").alias("requests"), F.min(F.when(F.col("cum") >= rank, F.col("response_ms"))).alias(f"p{p}")
    )
    return per.where(F.col(f"p{p}") >= threshold_ms)
