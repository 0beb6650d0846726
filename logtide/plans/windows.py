"""Sliding-window and pane jobs over access events (event time only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import events as ev
from logtide.operators import windows as win
from logtide.plans import tables


def _events(spark: SparkSession, base: str) -> DataFrame:
    return ev.access_events(tables.access_topic(spark, base))


def minute_panes(spark: SparkSession, base: str) -> DataFrame:
    """One-minute request counts per endpoint: the mergeable rollup of the sliding counts."""
    return win.panes_output(win.minute_panes(_events(spark, base)))


def sliding_count(spark: SparkSession, base: str) -> DataFrame:
    """Backfill of requests per endpoint in every 10-minute window sliding by one minute."""
    return win.sliding_count(_events(spark, base))


def sliding_count_direct(spark: SparkSession, base: str) -> DataFrame:
    """The sliding counts with Spark's window() grouping (every event expanded
    into its ten windows); equal to :func:`sliding_count`."""
    return win.sliding_count_direct(_events(spark, base))


def top_endpoints_per_window(spark: SparkSession, base: str) -> DataFrame:
    """The three busiest endpoints of each sliding 10-minute window."""
    return win.top_per_window(win.sliding_count(_events(spark, base)), 3)


def error_rate_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sliding windows where an endpoint's 5xx rate is at least 50% on at least 20 requests."""
    return win.error_rate_alerts(_events(spark, base))


def parse_count_events(spark: SparkSession, base: str) -> DataFrame:
    """Weighted count events of the access topic: position, endpoint, time and count."""
    return ev.count_events(tables.access_topic(spark, base)).select("partition", "offset", "endpoint", "ts", "count")


def reduce_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total of the count field per endpoint over all count events."""
    from pyspark.sql import functions as F

    return ev.count_events(tables.access_topic(spark, base)).groupBy("endpoint").agg(F.sum("count").alias("count"))


def count_event_trends(spark: SparkSession, base: str) -> DataFrame:
    """Weighted sliding sums of count events per endpoint (lateness ignored)."""
    return win.sliding_weighted_sum(ev.count_events(tables.access_topic(spark, base)))


#: Count events (objects with a count key, text endpoint, integer timestamp
#: and count) of the access topic (DuckDB).
COUNT_EVENTS_SQL = """
WITH m AS (SELECT "partition", "offset", try(decode(value)) AS s FROM access_topic),
o AS (SELECT * FROM m WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT')
SELECT "partition", "offset", json_extract_string(s, '$.endpoint') AS endpoint,
       epoch_ms(CAST(json_extract(s, '$.timestamp') AS BIGINT)) AS ts,
       CAST(json_extract(s, '$.count') AS BIGINT) AS count
FROM o
WHERE json_exists(s, '$.count') AND json_type(s, '$.endpoint') = 'VARCHAR'
  AND json_type(s, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND json_type(s, '$.count') IN ('BIGINT', 'UBIGINT')
"""

#: Total count per endpoint over the count events (DuckDB).
REDUCE_COUNTS_SQL = f"""
SELECT endpoint, CAST(sum(count) AS BIGINT) AS count FROM ({COUNT_EVENTS_SQL}) GROUP BY endpoint
"""


def latency_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sliding 10-minute windows where an endpoint's p95 latency is at least
    one second on at least 20 requests."""
    return win.latency_alerts(_events(spark, base))
