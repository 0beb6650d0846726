"""The trend stream's per-record watermark rule, over a stored topic or one
micro-batch.

For each strict event with time ``t`` (epoch ms) let ``M`` be the greatest
``t`` among earlier arrivals (null for the first).  Windows are ten minutes,
sliding by one minute, so an event lies in ten windows.

* counted: the event counts in a window only if ``window end > M - delay``;
* emitted: a window is emitted when ``end <= T - delay`` where ``T`` is the
  greatest ``t`` seen so far;
* late: all ten windows were closed, ``floor_minute(t) + size <= M - delay``
  (the side output of late events);
* behind: ``t < M - delay - 1 ms`` (the event is behind the watermark itself).

Counted windows of an event are always its *latest* ``c`` windows, so events
are aggregated by ``(endpoint, minute, c)`` before any window expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.config import WATERMARK_DELAY_MS, WINDOW_SIZE_MS
from logtide.functions.json import access_event_json
from logtide.functions.times import millis_to_timestamp, minutes_to_timestamp
from logtide.operators.arrival import prefix_max, prefix_max_of_few

MINUTE_MS = 60_000


def with_watermark(events: DataFrame, seed: Column | None = None, few: bool = False) -> DataFrame:
    """Strict events with ``max_before`` (M) and ``max_total`` (T); ``few`` if one task can sort them."""
    return (prefix_max_of_few if few else prefix_max)(events, "t", seed=seed)


def counted_windows(
    max_before: Column, t: Column, size_ms: int = WINDOW_SIZE_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> Column:
    """How many of the event's windows (its latest ones) it counts in."""
    n = size_ms // MINUTE_MS
    minute_start = F.floor(t / F.lit(MINUTE_MS)) * F.lit(MINUTE_MS)
    first_end = minute_start + F.lit(size_ms)  # end of the event's latest window
    room = first_end - (max_before - F.lit(delay_ms))  # ms by which that window is still open
    c = F.floor((room + F.lit(MINUTE_MS - 1)) / F.lit(MINUTE_MS)).cast("int")
    return F.when(max_before.isNull(), F.lit(n)).otherwise(F.least(F.lit(n), F.greatest(F.lit(0), c)))


def classify(
    watermarked: DataFrame, size_ms: int = WINDOW_SIZE_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Add ``counted`` (windows counted), ``late`` and ``behind``."""
    m = F.col("max_before")
    counted = counted_windows(m, F.col("t"), size_ms, delay_ms)
    behind = F.coalesce(F.col("t") < m - F.lit(delay_ms + 1), F.lit(False))
    return watermarked.withColumn("counted", counted).withColumn("late", counted == 0).withColumn("behind", behind)


def window_contributions(classified: DataFrame, size_ms: int = WINDOW_SIZE_MS, *, all_windows: bool = False) -> DataFrame:
    """Per (endpoint, window start minute): ``counted`` events (and ``total``
    events regardless of lateness when ``all_windows``)."""
    n = size_ms // MINUTE_MS
    groups = classified.groupBy(
        "endpoint", F.floor(F.col("t") / F.lit(MINUTE_MS)).cast("long").alias("minute"), "counted", "max_total"
    ).agg(F.count(F.lit(1)).alias("n"))
    if not all_windows:
        groups = groups.where(F.col("counted") > 0)
        span = F.sequence(F.lit(0), F.col("counted") - 1)
    else:
        span = F.sequence(F.lit(0), F.lit(n - 1))
    exploded = groups.select("endpoint", "minute", "counted", "max_total", "n", F.explode(span).alias("k"))
    start = (F.col("minute") - F.col("k")).alias("start")
    aggs = [F.sum(F.when(F.col("k") < F.col("counted"), F.col("n")).otherwise(0)).alias("counted_n")]
    if all_windows:
        aggs.append(F.sum("n").alias("total_n"))
    # max_total is one value for the whole input; carrying it as a key keeps
    # the emission test a plain filter instead of a join with a scalar.
    return exploded.groupBy("endpoint", start, "max_total").agg(*aggs)


def emitted_filter(start_minute: Column, t_max: Column, size_ms: int = WINDOW_SIZE_MS, delay_ms: int = WATERMARK_DELAY_MS) -> Column:
    """A window starting at ``start_minute`` is closed once ``end <= T - delay``."""
    end_ms = start_minute * F.lit(MINUTE_MS) + F.lit(size_ms)
    return end_ms <= t_max - F.lit(delay_ms)


def closed_windows(classified: DataFrame, size_ms: int = WINDOW_SIZE_MS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Window counts the stream emits: ``window_start, window_end, endpoint, count``."""
    contrib = window_contributions(classified, size_ms)
    closed = contrib.where(
        emitted_filter(F.col("start"), F.col("max_total"), size_ms, delay_ms) & (F.col("counted_n") > 0)
    )
    return closed.select(
        minutes_to_timestamp(F.col("start")).alias("window_start"),
        minutes_to_timestamp(F.col("start") + F.lit(size_ms // MINUTE_MS)).alias("window_end"),
        "endpoint",
        F.col("counted_n").alias("count"),
    )


def closing_events(classified: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Events that closed windows: ``minute`` (end of the last window each one closed, in
    epoch minutes), event time ``t`` and ``arrival``.

    Only an event later than all before it can close windows.  Of those that
    reach the same minute, the first one in arrival order comes back.
    """
    ahead = classified.where(F.col("max_before").isNull() | (F.col("t") > F.col("max_before")))
    minute = F.floor((F.col("t") - F.lit(delay_ms)) / F.lit(MINUTE_MS)).cast("long").alias("minute")
    first = F.min(F.struct("t", "arrival")).alias("first")
    return ahead.groupBy(minute).agg(first).select("minute", "first.t", "first.arrival")


def closed_at(windows: DataFrame, closings: DataFrame) -> DataFrame:
    """``windows`` with ``closed_at``, the broker time of the event that closed each, and ``delay_ms`` since its end."""
    first = closings.groupBy("minute").agg(F.min(F.struct("t", "arrival")).alias("first"))
    ends = windows.withColumn("minute", (F.unix_seconds("window_end") / 60).cast("long"))
    # one row for each minute of the topic; the closing event is the first one that reached the end or a later minute
    later = Window.orderBy("minute").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = ends.select("minute").distinct().join(first, "minute", "full").withColumn("first", F.first("first", ignorenulls=True).over(later))
    closed = F.col("first.arrival")
    delay = F.floor((F.unix_micros(closed) - F.unix_micros("window_end")) / 1000).cast("long")
    return ends.join(every, "minute").select(*windows.columns, closed.alias("closed_at"), delay.alias("delay_ms"))


def trend_correction(classified: DataFrame, size_ms: int = WINDOW_SIZE_MS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Closed windows where the stream under-counted because events arrived
    after the window closed."""
    contrib = window_contributions(classified, size_ms, all_windows=True)
    closed = contrib.where(
        emitted_filter(F.col("start"), F.col("max_total"), size_ms, delay_ms) & (F.col("total_n") > F.col("counted_n"))
    )
    return closed.select(
        minutes_to_timestamp(F.col("start")).alias("window_start"),
        minutes_to_timestamp(F.col("start") + F.lit(size_ms // MINUTE_MS)).alias("window_end"),
        "endpoint",
        F.col("counted_n").alias("stream_count"),
        F.col("total_n").alias("batch_count"),
        (F.col("total_n") - F.col("counted_n")).alias("missed"),
    )


def late_events(classified: DataFrame) -> DataFrame:
    """Events late for all their windows, with their strictly parsed fields."""
    return classified.where(F.col("late")).select(
        "partition",
        "offset",
        F.col("ts_text").alias("timestamp"),
        F.col("method").alias("metodo"),
        "endpoint",
        "status",
        F.col("response_ms").alias("tempo_resposta_ms"),
        F.col("source_ip").alias("ip_origem"),
    )


def late_event_messages(late: DataFrame) -> DataFrame:
    """Late events as JSON messages with the six wire fields in order, nulls kept."""
    return late.select(
        "partition",
        "offset",
        access_event_json(
            F.col("timestamp"), F.col("metodo"), F.col("endpoint"), F.col("status"),
            F.col("tempo_resposta_ms"), F.col("ip_origem"),
        ).alias("value"),
    )


def watermark_rows(watermarked: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per event: ``event_time``, ``max_before`` and the watermark it sees."""
    m = F.col("max_before")
    return watermarked.select(
        "partition",
        "offset",
        millis_to_timestamp(F.col("t")).alias("event_time"),
        millis_to_timestamp(m).alias("max_before"),
        millis_to_timestamp(m - F.lit(delay_ms + 1)).alias("watermark"),
    )


def element_split(classified: DataFrame) -> DataFrame:
    """Per event: whether it is behind the watermark on arrival (side output)."""
    return classified.select(
        "partition", "offset", "endpoint", millis_to_timestamp(F.col("t")).alias("event_time"), "behind"
    )


def late_rate_by_partition(classified: DataFrame) -> DataFrame:
    """Per topic partition and broker-arrival hour: strict events, events
    late for all their windows, and the late share in percent."""
    from logtide.functions.numbers import pct

    per = classified.groupBy("partition", F.date_trunc("hour", F.col("arrival")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("late")).alias("late_events")
    )
    return per.select("partition", "arrival_hour", "events", "late_events",
                      pct(F.col("late_events"), F.col("events")).alias("late_pct"))
