"""Single-step jobs: each runs one operator of the pipelines over whole
tables, to inspect an intermediate result or to use the operator alone.

They share the operators of the full jobs; nothing here is computed in
another way than in the pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.config import scratch_dir
from logtide.functions.json import trend_json
from logtide.functions.numbers import mean2, pct, round2
from logtide.functions.text import decode_utf8
from logtide.functions.times import millis_to_timestamp, parse_iso_timestamp, window_label
from logtide.operators import events as ev
from logtide.operators import insights as ins
from logtide.operators import lateness as lt
from logtide.operators import trends as tr
from logtide.operators import windows as win
from logtide.plans import tables
from logtide.plans.trends import DASHBOARD_RECORDS
from logtide.sinks.serving import insight_cells
from logtide.sinks.staging import stage


def _events(spark, base):
    return ev.access_events(tables.access_topic(spark, base))


def _classified(spark, base):
    strict = stage(spark, ev.strict_events(tables.access_topic(spark, base)), "strict-events")
    return lt.classify(lt.with_watermark(strict))


def _last(spark, base):
    return tr.last_records(tr.trend_records(tables.trend_topic(spark, base)), DASHBOARD_RECORDS)


# -- projections and filters -------------------------------------------------

def decode_payload(spark: SparkSession, base: str) -> DataFrame:
    """Message bytes to UTF-8 text (null for invalid bytes)."""
    t = tables.access_topic(spark, base)
    return t.select("partition", "offset", decode_utf8(F.col("value")).alias("payload"))


def require_fields(spark: SparkSession, base: str) -> DataFrame:
    """Permissively parsed events with non-null endpoint and status."""
    return _events(spark, base)


def require_endpoint(spark: SparkSession, base: str) -> DataFrame:
    """Strictly parsed events (failed binds and null endpoints dropped)."""
    return ev.strict_events(tables.access_topic(spark, base)).select(
        "partition", "offset", "ts", "method", "endpoint", "status", "response_ms", "source_ip"
    )


def enrich_category(spark: SparkSession, base: str) -> DataFrame:
    """Every access event with its category (left join; unknown endpoints keep null)."""
    return ins.with_category(_events(spark, base), tables.dimension(spark, base))


def error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint: round(4xx+5xx / requests * 100, 2)."""
    part = ins.partials(_events(spark, base))
    return part.select("endpoint", pct(F.col("errors_4xx_5xx"), F.col("requests")).alias("error_rate_pct"))


# -- single aggregates ---------------------------------------------------------

def request_count(spark: SparkSession, base: str) -> DataFrame:
    """Requests per endpoint and category (null category is a group)."""
    part = ins.with_category(ins.partials(_events(spark, base)), tables.dimension(spark, base))
    return part.select("endpoint", "category", F.col("requests").alias("total_requests"))


def avg_response(spark: SparkSession, base: str) -> DataFrame:
    """Mean latency per endpoint, nulls skipped, rounded to two decimals."""
    return _events(spark, base).groupBy("endpoint").agg(round2(F.avg("response_ms")).alias("avg_response_ms"))


def server_errors(spark: SparkSession, base: str) -> DataFrame:
    """Requests with status >= 500 per endpoint."""
    return _events(spark, base).groupBy("endpoint").agg(F.count_if(F.col("status") >= 500).alias("errors_5xx"))


def all_errors(spark: SparkSession, base: str) -> DataFrame:
    """Requests with status >= 400 per endpoint."""
    return _events(spark, base).groupBy("endpoint").agg(F.count_if(F.col("status") >= 400).alias("errors_4xx_5xx"))


def last_event(spark: SparkSession, base: str) -> DataFrame:
    """Latest event time per endpoint."""
    return _events(spark, base).groupBy("endpoint").agg(F.max("ts").alias("last_event"))


def insight_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of endpoint insight rows."""
    part = ins.partials(_events(spark, base))
    return part.agg(F.count(F.lit(1)).alias("insights"))


def sum_by_endpoint(spark: SparkSession, base: str) -> DataFrame:
    """Summed window counts per endpoint over the last trend records."""
    return tr.endpoint_totals(_last(spark, base)).select("endpoint", "count")


def distinct_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct endpoints among the last trend records."""
    return tr.summary(_last(spark, base)).select("endpoints")


def total_count(spark: SparkSession, base: str) -> DataFrame:
    """Summed window counts of the last trend records."""
    return tr.summary(_last(spark, base)).select("windowed_count_sum")


def latest_window(spark: SparkSession, base: str) -> DataFrame:
    """Greatest window end of the last trend records, as a label."""
    return tr.summary(_last(spark, base)).select("latest_window")


def latest_n(spark: SparkSession, base: str) -> DataFrame:
    """The last 20 valid trend records in arrival order."""
    return _last(spark, base)


# -- scalar functions ----------------------------------------------------------

def parse_iso_timestamp_step(spark: SparkSession, base: str) -> DataFrame:
    """Event-time text of every object message read as an ISO-8601 date-time."""
    from logtide.functions.json import access_struct

    t = tables.access_topic(spark, base)
    s = access_struct(decode_utf8(F.col("value")))
    return t.select("partition", "offset", s["timestamp"].alias("ts_text"), parse_iso_timestamp(s["timestamp"]).alias("ts"))


def event_time_millis(spark: SparkSession, base: str) -> DataFrame:
    """Strict event times as epoch milliseconds (truncated)."""
    return ev.strict_events(tables.access_topic(spark, base)).select("partition", "offset", "ts_text", "t")


def millis_to_timestamp_step(spark: SparkSession, base: str) -> DataFrame:
    """Count-event epoch milliseconds as timestamps."""
    c = ev.count_events(tables.access_topic(spark, base))
    return c.select("partition", "offset", "ts_ms", millis_to_timestamp(F.col("ts_ms")).alias("ts"))


def format_window_label(spark: SparkSession, base: str) -> DataFrame:
    """Trend-record window ends as dashboard labels."""
    r = tr.trend_records(tables.trend_topic(spark, base))
    return r.select("partition", "offset", window_label(F.col("window_end")).alias("label"))


def round_metric(spark: SparkSession, base: str) -> DataFrame:
    """Mean latency and error rate per endpoint, rounded half up to two places."""
    part = ins.partials(_events(spark, base))
    return part.select(
        "endpoint",
        mean2(F.col("latency_sum"), F.col("latency_n")).alias("avg_response_ms"),
        pct(F.col("errors_4xx_5xx"), F.col("requests")).alias("error_rate_pct"),
    )


def status_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per event: 0/1 flags for 5xx and for 4xx-or-5xx status."""
    e = _events(spark, base)
    return e.select(
        "partition", "offset", "status",
        F.when(F.col("status") >= 500, 1).otherwise(0).alias("is_5xx"),
        F.when(F.col("status") >= 400, 1).otherwise(0).alias("is_4xx_5xx"),
    )


def trend_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Closed window counts as result-topic messages."""
    w = lt.closed_windows(_classified(spark, base))
    return w.select(trend_json(F.col("window_start"), F.col("window_end"), F.col("endpoint"), F.col("count")).alias("value"))


def event_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Late events as late-topic messages (six wire fields, nulls kept)."""
    return lt.late_event_messages(lt.late_events(_classified(spark, base)))


def encode_cells(spark: SparkSession, base: str) -> DataFrame:
    """Endpoint insights as serving-table text cells."""
    dim = tables.dimension(spark, base)
    return insight_cells(ins.endpoint_insights(_events(spark, base), dim))


# -- windows and routing ------------------------------------------------------

def sliding_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each timed event with the ten 10-minute windows holding it."""
    e = _events(spark, base).where(F.col("ts").isNotNull())
    w = F.window("ts", "10 minutes", "1 minute")
    return e.select("partition", "offset", "endpoint", w.start.alias("window_start"), w.end.alias("window_end"))


def sliding_sum(spark: SparkSession, base: str) -> DataFrame:
    """Weighted sliding sums of count events."""
    return win.sliding_weighted_sum(ev.count_events(tables.access_topic(spark, base)))


def mergeable_count(spark: SparkSession, base: str) -> DataFrame:
    """Sliding counts merged from per-minute partial counts."""
    return win.sliding_count(_events(spark, base))


def window_result(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows with their bounds, endpoint and count."""
    return lt.closed_windows(_classified(spark, base))


def route_events(spark: SparkSession, base: str) -> DataFrame:
    """Each strict event with its route: 'main' or 'side' (behind the watermark)."""
    c = _classified(spark, base)
    return c.select("partition", "offset", "endpoint", F.when(F.col("behind"), "side").otherwise("main").alias("route"))


# -- sinks ------------------------------------------------------------------------

def write_parquet_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Endpoint insights written as a Parquet snapshot and read back."""
    from logtide.sinks.files import write_snapshot

    path = scratch_dir(spark, "snapshot")
    write_snapshot(ins.endpoint_insights(_events(spark, base), tables.dimension(spark, base)), path)
    return spark.read.parquet(path)


def publish_json(spark: SparkSession, base: str) -> DataFrame:
    """Closed window counts published to a topic stand-in and read back."""
    from logtide.sinks.topic import publish, read_published

    path = scratch_dir(spark, "result-topic")
    publish(trend_to_json(spark, base), "trend-topics-result", path=path)
    return read_published(spark, path).select(F.col("value").cast("string").alias("value"))


def publish_late_events(spark: SparkSession, base: str) -> DataFrame:
    """Late events published to the late-topic stand-in and read back."""
    from logtide.sinks.topic import publish, read_published

    path = scratch_dir(spark, "late-topic")
    publish(event_to_json(spark, base), "trend-topics-late-events", path=path)
    return read_published(spark, path).select(F.col("value").cast("string").alias("value"))


def fan_out(spark: SparkSession, base: str) -> DataFrame:
    """The batch insight job with its three outputs (snapshot, catalog table,
    serving table) under a new folder; returns the published snapshot."""
    import uuid

    from logtide.config import table_path
    from logtide.plans.publish import run_endpoint_insights

    work = scratch_dir(spark, "fan-out")
    run_endpoint_insights(
        spark, topic_path=table_path(base, tables.ACCESS_TOPIC), dimension_path=table_path(base, tables.DIMENSION),
        snapshot_path=f"{work}/snapshot", database=f"logtide_{uuid.uuid4().hex[:10]}", table="insights_endpoint",
        serving_path=f"{work}/serving", database_location=f"{work}/warehouse",
    )
    return spark.read.parquet(f"{work}/snapshot")


def write_catalog_table(spark: SparkSession, base: str) -> DataFrame:
    """Endpoint insights published as a catalog table in a new database
    (located under the checkpoint folder) and read back by name."""
    import uuid

    from logtide.sinks.files import read_catalog_table, write_catalog_table as write_table

    database = f"logtide_{uuid.uuid4().hex[:10]}"
    result = ins.endpoint_insights(_events(spark, base), tables.dimension(spark, base))
    write_table(spark, result, database, "insights_endpoint", scratch_dir(spark, "catalog"))
    return read_catalog_table(spark, database, "insights_endpoint")
