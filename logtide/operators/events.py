"""Access events from topic messages.

Three readings of the same topic:

* :func:`parsed_permissive` -- every message holding a JSON object, typed
  permissively (bad fields become null);
* :func:`access_events` -- the events the insight jobs count: permissive
  parse with rows lacking endpoint or status dropped.  Identical payloads
  are separate events and all count;
* :func:`strict_events` -- the events the trend stream counts, with the
  quarantined messages available from :func:`strict_quarantine`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.json import (
    access_columns,
    access_struct,
    count_event_columns,
    exact_access_columns,
    is_json_object,
    with_access_struct,
    with_strict_access,
    with_variant,
)
from logtide.functions.text import decode_utf8
from logtide.functions.times import epoch_millis, millis_to_timestamp, parse_iso_timestamp

POSITION = ("partition", "offset")


def parsed_permissive(topic: DataFrame) -> DataFrame:
    """One row per message holding a JSON object (single or double quotes):
    ``partition, offset, ts, method, endpoint, status, response_ms, source_ip``.
    Null values, invalid UTF-8, truncated JSON and non-objects give no row;
    no row is dropped for nulls."""
    staged = with_access_struct(topic.select(*POSITION, decode_utf8(F.col("value")).alias("_text")), F.col("_text"))
    return staged.where(is_json_object(F.col("_text"))).select(*POSITION, *access_columns(F.col("_e")))


def access_events(topic: DataFrame, *, with_arrival: bool = False) -> DataFrame:
    """Access events the insight jobs count.

    Columns ``partition, offset, ts, method, endpoint, status, response_ms,
    source_ip`` (plus ``arrival``, the broker timestamp, when asked).  Rows with
    a null endpoint or a null status are dropped; this also drops count events,
    non-objects and undecodable messages, whose fields all parse to null.
    """
    parsed = with_access_struct(topic.select(*POSITION, "timestamp", "value"), decode_utf8(F.col("value")))
    cols = [*POSITION, *access_columns(F.col("_e"))]
    if with_arrival:
        cols.append(F.col("timestamp").alias("arrival"))
    return parsed.select(*cols).where(F.col("endpoint").isNotNull() & F.col("status").isNotNull())


def quarantine_reasons(topic: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every message the insight jobs reject, with the first reason that applies:
    ``null_value``, ``bad_utf8``, ``not_json_object``, ``missing_endpoint``,
    ``missing_status``.  Columns ``partition, offset, payload, reason``, then those of
    the topic in ``keep``."""
    text = decode_utf8(F.col("value"))
    staged = with_access_struct(topic.select(*POSITION, *keep, F.col("value"), text.alias("payload")), F.col("payload"))
    s = F.col("_e")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("payload").isNull(), F.lit("bad_utf8"))
        .when(~is_json_object(F.col("payload")), F.lit("not_json_object"))
        .when(s["endpoint"].isNull(), F.lit("missing_endpoint"))
        .when(s["status"].isNull(), F.lit("missing_status"))
    )
    return staged.select(*POSITION, "payload", reason.alias("reason"), *keep).where(F.col("reason").isNotNull())


def strict_stage(topic: DataFrame) -> DataFrame:
    """Messages that bind to the strict record, parsed once, with ``time_ok``.
    Feed it to :func:`accepted` and :func:`quarantined` (persist it first when
    both are needed)."""
    return _strict_stage(topic)


def _strict_stage(topic: DataFrame) -> DataFrame:
    parsed = with_variant(topic.select(*POSITION, "timestamp", "value"), decode_utf8(F.col("value")))
    r = F.col("_r")
    return with_strict_access(parsed, F.col("_v")).select(
        *POSITION,
        F.col("timestamp").alias("arrival"),
        F.col("value"),
        # a number out of the int range does not bind
        (r["binds"] & r["status"].isNotNull() & r["response_ms"].isNotNull()).alias("binds"),
        r["ts"].isNotNull().alias("time_ok"),
        r["ts"].alias("_ts"),
        *[r[c].alias(c) for c in ("ts_text", "method", "endpoint", "status", "response_ms", "source_ip")],
    ).where(F.col("binds"))


def strict_events(topic: DataFrame) -> DataFrame:
    """Accepted rows of the strict parse.

    Columns ``partition, offset, arrival, t`` (event time in whole epoch
    milliseconds, truncated), ``ts`` (t as a timestamp), ``ts_text`` (original
    text), ``method, endpoint, status, response_ms, source_ip``.
    """
    return accepted(_strict_stage(topic))


def accepted(stage: DataFrame) -> DataFrame:
    """Accepted rows of a :func:`strict_stage`."""
    staged = stage.where(F.col("time_ok"))
    t = epoch_millis(F.col("_ts"))
    return staged.select(
        *POSITION,
        "arrival",
        t.alias("t"),
        millis_to_timestamp(t).alias("ts"),
        "ts_text",
        "method",
        "endpoint",
        "status",
        "response_ms",
        "source_ip",
    )


def strict_quarantine(topic: DataFrame) -> DataFrame:
    """Messages that bind to the strict record but whose time is not an
    ISO-8601 instant: ``partition, offset, arrival, value_text, reason``."""
    return quarantined(_strict_stage(topic))


def quarantined(stage: DataFrame) -> DataFrame:
    """Quarantined rows of a :func:`strict_stage`."""
    staged = stage.where(~F.col("time_ok"))
    return staged.select(
        *POSITION,
        "arrival",
        decode_utf8(F.col("value")).alias("value_text"),
        F.lit("unreadable_time").alias("reason"),
    )


def _exact(topic: DataFrame) -> DataFrame:
    parsed = with_variant(topic.select("*"), decode_utf8(F.col("value")))
    return parsed.select("*", F.struct(*[c.alias(name) for name, c in exact_access_columns(F.col("_v")).items()]).alias("_c")).drop("_v")


def well_formed(topic: DataFrame) -> DataFrame:
    """The messages that :func:`fail_fast_events` accepts."""
    return _exact(topic).where("_c.ok").select(*topic.columns)


def fail_fast_events(topic: DataFrame) -> DataFrame:
    """Typed access events that fail the whole job on the first malformed message.

    Well-formed is valid UTF-8 with one JSON object whose fields have exactly the
    declared types.  The check is a filter, so no later projection can skip it.
    """
    at = F.concat_ws(", offset ", F.col("partition").cast("string"), F.col("offset").cast("string"))
    fail = F.raise_error(F.concat(F.lit("malformed message in partition "), at)).cast("boolean")
    checked = _exact(topic).where(F.when(F.col("_c.ok"), F.lit(True)).otherwise(fail))
    ts = millis_to_timestamp(epoch_millis(F.col("_c.ts"))).alias("ts")
    return checked.select(*POSITION, ts, *[F.col(f"_c.{c}") for c in ("method", "endpoint", "status", "response_ms", "source_ip")])


def count_events(topic: DataFrame) -> DataFrame:
    """Weighted count events sharing the access topic:
    ``partition, offset, arrival, endpoint, ts_ms, ts, count``."""
    parsed = with_variant(topic.select(*POSITION, "timestamp", "value"), decode_utf8(F.col("value")))
    c = count_event_columns(F.col("_v"))
    return (
        parsed.select(
            *POSITION,
            F.col("timestamp").alias("arrival"),
            c["ok"].alias("_ok"),
            c["endpoint"].alias("endpoint"),
            c["ts_ms"].alias("ts_ms"),
            c["count"].alias("count"),
        )
        .where(F.col("_ok"))
        .select(*POSITION, "arrival", "endpoint", "ts_ms", millis_to_timestamp(F.col("ts_ms")).alias("ts"), "count")
    )
