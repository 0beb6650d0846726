"""Repair of rejected access messages whose meaning is certain.

Some producers write the status as text (``"200"``) or with a fraction.  Insights
reject such messages, though there is only one way to read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.json import access_columns, access_event_json, with_access_struct
from logtide.operators.events import POSITION, quarantine_reasons
from logtide.schemas import TOPIC

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def certain_int(payload: Column, field: str) -> Column:
    """A field that is a JSON number, cut toward zero, or text of one whole number; null
    if it is neither or does not fit 32 bits."""
    read = lambda kind: F.from_json(payload, f"{field} {kind}", {"allowSingleQuotes": "true"})[field]
    number = read("double")  # null for text, but for words such as "NaN"
    text = F.regexp_extract(read("string"), r"\A *([+-]?[0-9]+) *\z", 1)
    whole = F.when(number.isNotNull(), F.when(F.abs(number) < 2**32, number.cast("long"))).otherwise(text.try_cast("long"))
    return F.when(whole.between(INT_MIN, INT_MAX), whole.cast("int"))


def repairs(topic: DataFrame) -> DataFrame:
    """Every message that insights reject: its topic columns but the value, ``payload``, ``reason``,
    and ``event``, the repaired fields and wire text (null if it stays rejected)."""
    kept = [c for c in TOPIC.fieldNames() if c not in (*POSITION, "value")]
    rejected = with_access_struct(quarantine_reasons(topic, keep=kept), F.col("payload"))
    status = F.when(F.col("reason") == "missing_status", certain_int(F.col("payload"), "status"))
    rows = rejected.withColumn("status", status).withColumn("response_ms", certain_int(F.col("payload"), "tempo_resposta_ms"))
    ts, method, endpoint, _, _, source_ip = access_columns(F.col("_e"))
    wire = access_event_json(F.col("_e.timestamp"), method, endpoint, F.col("status"), F.col("response_ms"), source_ip)
    event = F.struct(ts, method, endpoint, "status", "response_ms", source_ip, wire.alias("wire"))
    return rows.select(*kept, *POSITION, "payload", "reason", F.when(F.col("status").isNotNull(), event).alias("event"))


def repaired_events(rows: DataFrame) -> DataFrame:
    """The repaired messages of :func:`repairs` as typed access events."""
    return rows.where("event is not null").select(*POSITION, "event.*").drop("wire")


def repaired_messages(rows: DataFrame) -> DataFrame:
    """The repaired messages of :func:`repairs` in topic form, at their old offsets."""
    value = F.col("event.wire").cast("binary").alias("value")
    return rows.where("event is not null").select(*[value if c == "value" else F.col(c) for c in TOPIC.fieldNames()])


def still_rejected(rows: DataFrame) -> DataFrame:
    """The other messages of :func:`repairs`, with the reason."""
    return rows.where("event is null").select(*POSITION, "payload", "reason")
