"""Dashboard and correction jobs over the trend-result topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import trends as tr
from logtide.plans import tables
from logtide.sources import topic as tp

#: Number of latest trend records the dashboard shows.
DASHBOARD_RECORDS = 20


def _last(spark: SparkSession, base: str) -> DataFrame:
    return tr.last_records(tr.trend_records(tables.trend_topic(spark, base)), DASHBOARD_RECORDS)


def replay_results(spark: SparkSession, base: str) -> DataFrame:
    """The trend topic replayed from its start, positions kept, nothing committed."""
    return tp.decoded(tables.trend_topic(spark, base))


def parse_trend_records(spark: SparkSession, base: str) -> DataFrame:
    """Trend-result messages as typed rows; corrupt ones skipped."""
    return tr.trend_records(tables.trend_topic(spark, base))


def trend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard figures over the last 20 valid trend records."""
    return tr.summary(_last(spark, base))


def endpoints_by_count(spark: SparkSession, base: str) -> DataFrame:
    """Summed trend counts per endpoint over the last 20 records, largest first."""
    return tr.endpoint_totals(_last(spark, base))


def recent_windows(spark: SparkSession, base: str) -> DataFrame:
    """The last 20 trend records, newest window first."""
    return tr.recent(_last(spark, base))


def trend_latest_values(spark: SparkSession, base: str) -> DataFrame:
    """One current count per window and endpoint, from the latest arrival."""
    return tr.latest_values(tr.trend_records(tables.trend_topic(spark, base)))


#: The trend topic with decoded payloads (DuckDB).
REPLAY_RESULTS_SQL = """
SELECT "partition", "offset", "timestamp", try(decode(value)) AS payload FROM trend_topic
"""


#: Trend records: JSON objects of the trend topic with bounds read as
#: ISO-8601 instants, text endpoint and integer count (DuckDB).
TREND_RECORDS_SQL = r"""
WITH m AS (SELECT "partition", "offset", "timestamp" AS arrival, try(decode(value)) AS s FROM trend_topic),
o AS (SELECT * FROM m WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'),
f AS (
  SELECT "partition", "offset", arrival,
    CASE WHEN json_type(s, '$.window_start') = 'VARCHAR' THEN json_extract_string(s, '$.window_start') END AS ws,
    CASE WHEN json_type(s, '$.window_end') = 'VARCHAR' THEN json_extract_string(s, '$.window_end') END AS we,
    CASE WHEN json_type(s, '$.endpoint') = 'VARCHAR' THEN json_extract_string(s, '$.endpoint') END AS endpoint,
    CASE WHEN json_type(s, '$.count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(s, '$.count') AS BIGINT) END AS count
  FROM o
)
SELECT "partition", "offset", arrival,
  CASE WHEN regexp_full_match(ws, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(ws AS TIMESTAMPTZ) END AS window_start,
  CASE WHEN regexp_full_match(we, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(we AS TIMESTAMPTZ) END AS window_end,
  endpoint, count
FROM f
"""

#: One current count per window and endpoint from the latest arrival (DuckDB).
TREND_LATEST_VALUES_SQL = f"""
SELECT window_start, window_end, endpoint,
       arg_max_null(count, (arrival, "partition", "offset")) AS count, count(*) AS copies
FROM ({TREND_RECORDS_SQL})
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND endpoint IS NOT NULL
GROUP BY window_start, window_end, endpoint
"""

#: Summed counts of the last 20 records per endpoint, ranked (DuckDB).
ENDPOINTS_BY_COUNT_SQL = f"""
WITH last AS (SELECT * FROM ({TREND_RECORDS_SQL}) ORDER BY arrival DESC, "partition" DESC, "offset" DESC LIMIT 20),
per AS (SELECT endpoint, CAST(coalesce(sum(count), 0) AS BIGINT) AS count FROM last WHERE endpoint IS NOT NULL GROUP BY endpoint)
SELECT endpoint, count, CAST(row_number() OVER (ORDER BY count DESC, endpoint ASC) AS INTEGER) AS rank FROM per
"""

#: Dashboard figures over the last 20 records (DuckDB).
TREND_SUMMARY_SQL = f"""
WITH last AS (SELECT * FROM ({TREND_RECORDS_SQL}) ORDER BY arrival DESC, "partition" DESC, "offset" DESC LIMIT 20)
SELECT count(DISTINCT endpoint) AS endpoints,
       CAST(coalesce(sum(CASE WHEN endpoint IS NOT NULL THEN count END), 0) AS BIGINT) AS windowed_count_sum,
       strftime(max(window_end) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M UTC') AS latest_window
FROM last HAVING count(*) > 0
"""


def window_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Trend windows whose published count changed between deliveries."""
    return tr.window_revisions(tr.trend_records(tables.trend_topic(spark, base)))


#: Windows delivered with different counts (DuckDB).
WINDOW_REVISIONS_SQL = f"""
SELECT window_start, window_end, endpoint, count(*) AS deliveries,
       count(DISTINCT coalesce(CAST(count AS VARCHAR), 'null')) AS distinct_counts,
       arg_min_null(count, (arrival, "partition", "offset")) AS first_count,
       arg_max_null(count, (arrival, "partition", "offset")) AS last_count
FROM ({TREND_RECORDS_SQL})
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND endpoint IS NOT NULL
GROUP BY window_start, window_end, endpoint
HAVING count(DISTINCT coalesce(CAST(count AS VARCHAR), 'null')) > 1
"""
