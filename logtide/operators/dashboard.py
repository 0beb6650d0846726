"""Dashboard rows that join recent trend counts with the stored batch insights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.times import parse_iso_timestamp

#: Stored cell, column of the dashboard and its type.
CELLS = (
    ("categoria", "category", "string"), ("total_requisicoes", "total_requests", "bigint"),
    ("tempo_resposta_medio_ms", "avg_response_ms", "double"), ("taxa_erro_pct", "error_rate_pct", "double"),
    ("ultimo_evento", "last_event", "timestamp"),
)


def live_dashboard(latest: DataFrame, served: DataFrame, minutes: int = 10, windows: int = 6) -> DataFrame:
    """Each endpoint's requests in the last hour beside its stored insights.

    ``latest`` has one count for each trend window and endpoint, ``served`` one row of text cells for
    each endpoint.  Windows slide, so only those that end whole window lengths before
    the newest one are summed: they meet without overlap.  A missing cell, the text
    ``None`` and unreadable text give null.
    """
    length = minutes * 60_000_000
    counts = latest.where("count is not null").where(F.col("window_end") == F.col("window_start") + F.expr(f"interval {minutes} minutes"))
    as_of = counts.agg(F.max("window_end")).scalar()
    age = F.unix_micros(as_of) - F.unix_micros("window_end")
    recent = counts.where((age < windows * length) & (age % length == 0))
    recent = recent.groupBy("endpoint").agg(F.sum("count").alias("requests"))
    cells = []
    for name, column, kind in CELLS:
        text = F.when(F.col(name) != "None", F.col(name))
        cells.append((parse_iso_timestamp(text) if kind == "timestamp" else text.try_cast(kind)).alias(column))
    stored = served.select(F.col("row_key").alias("endpoint"), *cells)
    rows = recent.join(stored, "endpoint", "full")
    return rows.select("endpoint", as_of.alias("as_of"), F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests_last_hour"), *[c for _, c, _ in CELLS])
