"""Incidents, anomalies and forecasts over per-minute and per-hour rollups.

Everything starts from a rollup keyed by (endpoint, minute) or (endpoint,
hour), partially aggregated map-side; windows then run over rollup rows,
whose number is bounded by the time span, never by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.times import minutes_to_timestamp
from logtide.operators.windows import minute_panes
from logtide.sinks.staging import stage
from logtide.sources.dimension import join_side


def error_incidents(events: DataFrame, min_requests: int = 5) -> DataFrame:
    """Maximal runs of consecutive bad minutes per endpoint.  A bad minute has
    at least ``min_requests`` events and at least half of them 5xx."""
    panes = minute_panes(
        events, aggs=[F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors_5xx")]
    )
    bad = panes.where((F.col("requests") >= min_requests) & (F.col("errors_5xx") * 2 >= F.col("requests")))
    island = F.col("minute") - F.row_number().over(Window.partitionBy("endpoint").orderBy("minute"))
    runs = bad.withColumn("_island", island).groupBy("endpoint", "_island").agg(
        F.min("minute").alias("first"),
        F.max("minute").alias("last"),
        F.count(F.lit(1)).alias("minutes"),
        F.sum("requests").alias("requests"),
        F.sum("errors_5xx").alias("errors_5xx"),
    )
    return runs.select(
        "endpoint",
        minutes_to_timestamp(F.col("first")).alias("started"),
        minutes_to_timestamp(F.col("last") + 1).alias("ended"),
        "minutes", "requests", "errors_5xx",
    )


def _span(df: DataFrame, col: str) -> tuple[int, int] | None:
    """(min, max) of a column as driver-side scalars (one tiny action)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return None if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def _minutes_per_hour_of_day(first_minute: int, last_minute: int) -> dict[int, int]:
    """How many minutes of ``[first, last]`` fall in each UTC hour of day."""

    def before(minute: int, hour: int) -> int:
        days, rest = divmod(minute, 1440)
        return 60 * days + min(max(rest - 60 * hour, 0), 60)

    return {h: before(last_minute + 1, h) - before(first_minute, h) for h in range(24)}


def traffic_anomalies(
    spark: SparkSession, events: DataFrame, dim: DataFrame, min_requests: int = 10, sigmas: float = 4.0
) -> DataFrame:
    """Minutes whose request count is far above the endpoint's baseline for
    that hour of day.

    Baseline: mean and population standard deviation of the per-minute count
    over *every* minute of the span in that hour of day, empty minutes
    included as zeros.  The zeros are never materialised: with ``M`` span
    minutes in the hour of day, ``S1 = sum c`` and ``S2 = sum c^2`` over the
    non-empty minutes, ``mean = S1 / M`` and ``var = (M S2 - S1^2) / M^2``
    (computed exactly in decimals).
    """
    known = events.join(join_side(dim.select("endpoint")), "endpoint", "left_semi")
    # the rollup is staged once: the span and the baseline both read it
    panes = stage(spark, minute_panes(known), "anomaly-panes")
    span = _span(panes, "minute")
    if span is None:
        return panes.select(
            "endpoint", minutes_to_timestamp(F.col("minute")).alias("minute_start"),
            F.col("count").alias("requests"), F.lit(None).cast("double").alias("baseline_mean"),
            F.lit(None).cast("double").alias("baseline_std"), F.lit(None).cast("double").alias("z"),
        ).limit(0)
    per_hod = _minutes_per_hour_of_day(*span)
    m_lookup = F.create_map(*[x for h, m in per_hod.items() for x in (F.lit(h), F.lit(m))])
    hod = F.pmod(F.floor(F.col("minute") / 60), F.lit(24)).cast("int")
    panes = panes.withColumn("hod", hod)
    c = F.col("count").cast("decimal(38,0)")
    stats = panes.groupBy("endpoint", "hod").agg(F.sum(c).alias("s1"), F.sum(c * c).alias("s2"))
    m = F.element_at(m_lookup, F.col("hod")).cast("decimal(38,0)")
    stats = stats.select(
        "endpoint", "hod",
        (F.col("s1").cast("double") / m.cast("double")).alias("baseline_mean"),
        F.sqrt(((m * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")) / (m * m).cast("double")).alias("baseline_std"),
    )
    flagged = panes.where(F.col("count") >= min_requests).join(stats, ["endpoint", "hod"])
    flagged = flagged.where(F.col("count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    return flagged.select(
        "endpoint",
        minutes_to_timestamp(F.col("minute")).alias("minute_start"),
        F.col("count").alias("requests"),
        "baseline_mean",
        "baseline_std",
        F.when(F.col("baseline_std") > 0, (F.col("count") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
    )


def request_forecast(spark: SparkSession, events: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Forecast of each endpoint's requests in the hour after the last event hour.

    Model: exponentially weighted level of the hourly counts (weights
    ``(1 - alpha)^age``, zero-filled hours included) times an hour-of-day
    index (mean count at the target hour of day over the mean hourly count).
    The weighted level has a closed form, so it is one aggregation per
    endpoint; no sequential loop and no zero-filled table.
    """
    timed = events.where(F.col("ts").isNotNull())
    hourly = timed.groupBy("endpoint", F.floor(F.unix_seconds("ts") / 3600).cast("long").alias("h")).agg(
        F.count(F.lit(1)).alias("x")
    )
    # the rollup is staged once: the span and the model both read it
    hourly = stage(spark, hourly, "forecast-hourly")
    span = _span(hourly, "h")
    if span is None:
        return hourly.select(
            "endpoint", F.lit(None).cast("timestamp").alias("forecast_hour"), F.lit(None).cast("double").alias("forecast"),
            F.lit(None).cast("double").alias("level"), F.lit(None).cast("double").alias("hour_of_day_index"),
            F.lit(None).cast("long").alias("history_hours"),
        ).limit(0)
    last = span[1]
    target = last + 1
    target_hod = target % 24
    decay = 1.0 - alpha
    per = hourly.groupBy("endpoint").agg(
        F.min("h").alias("first_h"),
        F.sum(F.col("x") * F.pow(F.lit(decay), F.lit(last) - F.col("h"))).alias("weighted"),
        F.sum("x").alias("total"),
        F.sum(F.when(F.col("h") % 24 == target_hod, F.col("x")).otherwise(0)).alias("at_hod"),
    )
    n_hours = F.lit(last) - F.col("first_h") + 1
    n_at_hod = F.floor((F.lit(last) - F.lit(target_hod)) / 24) - F.floor((F.col("first_h") - 1 - F.lit(target_hod)) / 24)
    level = F.col("weighted") * F.lit(alpha) / (F.lit(1.0) - F.pow(F.lit(decay), n_hours))
    mean_all = F.col("total") / n_hours
    index = F.when(n_at_hod > 0, (F.col("at_hod") / n_at_hod) / mean_all).otherwise(F.lit(1.0))
    return per.select(
        "endpoint",
        F.timestamp_seconds(F.lit(target * 3600)).alias("forecast_hour"),
        F.round(level * index, 3).alias("forecast"),
        F.round(level, 3).alias("level"),
        F.round(index, 4).alias("hour_of_day_index"),
        n_hours.cast("long").alias("history_hours"),
    )
