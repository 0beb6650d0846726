"""JSON payload parsers and encoders.

Three access-event parsers exist because producers and consumers disagree on
what a valid message is:

* permissive -- the batch reading: single quotes allowed, unknown keys ignored,
  an ill-typed field becomes null while its neighbours survive;
* strict -- the stream reading: the message must bind to the fixed six-field
  record (no unknown keys, no single quotes), numbers are coerced, missing
  ints are 0, and a record whose time is not an ISO-8601 instant is
  quarantined rather than counted;
* fail-fast -- typed parse that stops the job on the first malformed message.

All of them are built-in expressions (``from_json`` and the VARIANT
functions), so parsing stays inside the JVM and is column-pruned by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.times import parse_iso_timestamp, parse_strict_instant, parse_instant
from logtide.schemas import ACCESS_WIRE, ACCESS_WIRE_FIELDS

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INT_TYPES + ("FLOAT", "DOUBLE")


# --------------------------------------------------------------------------
# permissive access events
# --------------------------------------------------------------------------

def single_value(text: Column) -> Column:
    """The text if it holds one JSON value and white space at most; null if more follows.

    The parsers stop after the first value and would take the rest for nothing.
    A flat object ends with its only closing brace, which is quick to see; other
    texts are parsed as the first element of an array, whose second one must be what was put there.
    """
    flat = F.regexp_like(text, F.lit(r"^[^}]*\}[ \t\r\n]*$"))
    wrapped = F.concat(F.lit("["), text, F.lit(', "end"]'))
    alone = (F.json_array_length(wrapped) == 2) & (F.get_json_object(wrapped, "$[1]") == "end")
    return F.when(flat, text).when(alone, text)


def access_struct(text: Column) -> Column:
    """Permissive parse of an access payload into the fixed six-field struct.

    Single quotes are accepted; ``status`` and ``tempo_resposta_ms`` are null
    unless they are JSON integers that fit an int.
    """
    return F.from_json(single_value(text), ACCESS_WIRE, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def is_json_object(text: Column) -> Column:
    """True when the text holds a JSON object (single or double quotes).

    A clean object is recognised by the typed parse itself; only messages the
    typed parse flags as corrupt are parsed a second time as a string map, so
    the extra cost falls on the few dirty messages.
    """
    flagged = F.from_json(
        text,
        ACCESS_WIRE + ", _corrupt STRING",
        {"allowSingleQuotes": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    as_map = F.from_json(text, "MAP<STRING, STRING>", {"allowSingleQuotes": "true"})
    return (
        F.when(single_value(text).isNull(), F.lit(False))
        .when(flagged.isNull(), F.lit(False))
        .when(flagged["_corrupt"].isNull(), F.lit(True))
        .otherwise(as_map.isNotNull())
    )


def access_columns(struct: Column) -> list[Column]:
    """Engine-named columns of a permissively parsed access struct."""
    return [
        parse_iso_timestamp(struct["timestamp"]).alias("ts"),
        struct["metodo"].alias("method"),
        struct["endpoint"].alias("endpoint"),
        struct["status"].alias("status"),
        struct["tempo_resposta_ms"].alias("response_ms"),
        struct["ip_origem"].alias("source_ip"),
    ]


# --------------------------------------------------------------------------
# strict access events (VARIANT based)
# --------------------------------------------------------------------------

def variant_of(text: Column) -> Column:
    """Strict JSON (double quotes only) as a VARIANT; null when unparseable."""
    return F.try_parse_json(single_value(text))


def with_parsed(df, parsed: Column, name: str):
    """``df`` with one parsed value added as column ``name``.

    The parse sits in a one-row ``Generate`` (explode of a one-element
    array), which the optimizer neither inlines into later projections nor
    pushes filters through, so every field read and filter works on the one
    parsed value: the payload is parsed once per message, after any
    repartitioning of the input.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def with_access_struct(df, text: Column, name: str = "_e"):
    """``df`` with the permissive access struct parsed once (see :func:`with_parsed`)."""
    return with_parsed(df, access_struct(text), name)


def with_variant(df, text: Column, name: str = "_v"):
    """``df`` with the payload parsed once as a VARIANT (see :func:`with_parsed`)."""
    return with_parsed(df, variant_of(text), name)


def variant_type(var: Column, field: str) -> Column:
    """JSON type name of one top-level field: null if absent, 'VOID' for JSON
    null, else e.g. 'BIGINT', 'DECIMAL(4,1)', 'DOUBLE', 'STRING', 'OBJECT<..>'."""
    return F.schema_of_variant(F.variant_get(var, f"$.{field}", "variant"))


def object_keys(var: Column) -> Column:
    """Top-level keys of a VARIANT object; null when it is not an object."""
    return F.map_keys(F.try_variant_get(var, "$", "map<string,variant>"))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _is_container(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def coerced_int(var: Column, field: str) -> Column:
    """Strict int binding of one field.

    JSON integer as is; another number truncated toward zero; text holding an
    integer converted; missing or null gives 0.  Anything else (and numbers
    outside the int range) gives null, which means "does not bind".
    """
    t = variant_type(var, field)
    as_text = F.try_variant_get(var, f"$.{field}", "string")
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(0))
        .when(_is_number(t), F.try_variant_get(var, f"$.{field}", "int"))
        .when((t == "STRING") & F.regexp_like(as_text, F.lit(r"^-?[0-9]+$")), as_text.try_cast("int"))
    )


def coerced_text(var: Column, field: str) -> tuple[Column, Column]:
    """Strict text binding: (value, binds).  Scalars are taken as text,
    missing or null gives null; objects and arrays do not bind."""
    t = variant_type(var, field)
    value = F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(var, f"$.{field}", "string")
    )
    binds = t.isNull() | ~_is_container(t)
    return value, binds


def strict_access_columns(var: Column) -> dict[str, Column]:
    """Columns of the strict access parse of a parsed payload (VARIANT).

    Returns ``binds`` (the message binds to the record and has a text
    endpoint), ``time_ok`` (its time is an ISO-8601 instant), the typed fields
    and ``ts_text`` (original timestamp text).  Rows with ``binds`` false are
    dropped; rows that bind but fail ``time_ok`` are quarantined.
    """
    keys = object_keys(var)
    known = F.array(*[F.lit(k) for k in ACCESS_WIRE_FIELDS])
    status = coerced_int(var, "status")
    latency = coerced_int(var, "tempo_resposta_ms")
    method, method_ok = coerced_text(var, "metodo")
    source_ip, ip_ok = coerced_text(var, "ip_origem")
    ts_text, ts_binds = coerced_text(var, "timestamp")
    endpoint_type = variant_type(var, "endpoint")
    endpoint = F.try_variant_get(var, "$.endpoint", "string")
    binds = (
        keys.isNotNull()
        & (F.size(F.array_except(keys, known)) == 0)
        & status.isNotNull()
        & latency.isNotNull()
        & method_ok
        & ip_ok
        & ts_binds
        & (endpoint_type == "STRING")
    )
    ts_type = variant_type(var, "timestamp")
    ts = F.when(ts_type == "STRING", parse_strict_instant(ts_text))
    return {
        "binds": F.coalesce(binds, F.lit(False)),
        "time_ok": ts.isNotNull(),
        "ts": ts,
        "ts_text": ts_text,
        "method": method,
        "endpoint": endpoint,
        "status": status,
        "response_ms": latency,
        "source_ip": source_ip,
    }


#: Shape (as ``schema_of_variant`` writes it, keys sorted) of an access event with all six fields in their own types.
_PLAIN_ACCESS = "OBJECT<" + ", ".join(
    f"{f}: {'BIGINT' if f in ('status', 'tempo_resposta_ms') else 'STRING'}" for f in sorted(ACCESS_WIRE_FIELDS)
) + ">"


def with_strict_access(df, var: Column, name: str = "_r"):
    """``df`` with a struct of the columns of :func:`strict_access_columns` (but ``time_ok``).

    Most messages hold exactly the six fields in their own types.  One look at the
    shape tells, and their fields are then read without a check of each.  The
    checks are a step of their own: in one with the plain reading, the generated code
    gets too long for the JVM to compile.
    """
    text = {f: F.try_variant_get(var, f"$.{f}", "string") for f in ("timestamp", "metodo", "endpoint", "ip_origem")}
    plain = {
        "binds": F.lit(True), "ts": parse_strict_instant(text["timestamp"]), "ts_text": text["timestamp"],
        "method": text["metodo"], "endpoint": text["endpoint"], "status": F.try_variant_get(var, "$.status", "int"),
        "response_ms": F.try_variant_get(var, "$.tempo_resposta_ms", "int"), "source_ip": text["ip_origem"],
    }
    checked = strict_access_columns(var)
    is_plain = F.schema_of_variant(var) == _PLAIN_ACCESS
    df = with_parsed(df, F.when(is_plain, F.struct(*[c.alias(n) for n, c in plain.items()])), "_plain")
    return with_parsed(df, F.coalesce(F.col("_plain"), F.struct(*[checked[n].alias(n) for n in plain])), name).drop("_plain")


def exact_access_columns(var: Column) -> dict[str, Column]:
    """Columns of an access payload (VARIANT) whose fields have exactly the declared types.

    ``ok`` says whether the payload is an object with a date-time text, 32-bit whole
    numbers for status and latency, and texts for the others; all but the time may be
    null or absent, and other keys are ignored.
    """

    def missing_or(field: str, *types: str) -> Column:
        kind = variant_type(var, field)
        return kind.isNull() | kind.isin("VOID", *types)

    numbers = {f: F.try_variant_get(var, f"$.{f}", "int") for f in ("status", "tempo_resposta_ms")}
    ts = F.when(variant_type(var, "timestamp") == "STRING", parse_instant(F.try_variant_get(var, "$.timestamp", "string")))
    ok = object_keys(var).isNotNull() & ts.isNotNull()
    for field, value in numbers.items():
        ok = ok & missing_or(field, *_INT_TYPES) & (value.isNotNull() | missing_or(field))
    for field in ("metodo", "endpoint", "ip_origem"):
        ok = ok & missing_or(field, "STRING")
    text = lambda field: F.try_variant_get(var, f"$.{field}", "string")
    return {
        "ok": F.coalesce(ok, F.lit(False)), "ts": ts, "method": text("metodo"), "endpoint": text("endpoint"),
        "status": numbers["status"], "response_ms": numbers["tempo_resposta_ms"], "source_ip": text("ip_origem"),
    }


# --------------------------------------------------------------------------
# count events and trend records
# --------------------------------------------------------------------------

def count_event_columns(var: Column) -> dict[str, Column]:
    """Weighted count event ``{"endpoint": text, "timestamp": epoch ms, "count": int}``
    from a parsed payload (VARIANT).

    ``ok`` is true when the message is a JSON object with a ``count`` key whose
    endpoint is text and whose timestamp and count are JSON integers.
    """
    keys = object_keys(var)
    ok = (
        keys.isNotNull()
        & F.array_contains(keys, F.lit("count"))
        & (variant_type(var, "endpoint") == "STRING")
        & variant_type(var, "timestamp").isin(*_INT_TYPES)
        & variant_type(var, "count").isin(*_INT_TYPES)
    )
    return {
        "ok": F.coalesce(ok, F.lit(False)),
        "endpoint": F.try_variant_get(var, "$.endpoint", "string"),
        "ts_ms": F.try_variant_get(var, "$.timestamp", "bigint"),
        "count": F.try_variant_get(var, "$.count", "bigint"),
    }


def trend_record_columns(var: Column) -> dict[str, Column]:
    """Trend-result record ``{window_start, window_end, endpoint, count}`` from
    a parsed payload (VARIANT).

    ``ok`` is true for a JSON object.  Bounds are ISO-8601 instants (null if
    missing or unreadable), endpoint is text or null, count is a JSON integer
    or null (quoted numbers are null).
    """
    keys = object_keys(var)

    def text_field(name: str) -> Column:
        return F.when(variant_type(var, name) == "STRING", F.try_variant_get(var, f"$.{name}", "string"))

    return {
        "ok": keys.isNotNull(),
        "window_start": parse_instant(text_field("window_start")),
        "window_end": parse_instant(text_field("window_end")),
        "endpoint": text_field("endpoint"),
        "count": F.when(variant_type(var, "count").isin(*_INT_TYPES), F.try_variant_get(var, "$.count", "bigint")),
    }


# --------------------------------------------------------------------------
# encoders
# --------------------------------------------------------------------------

def trend_json(window_start: Column, window_end: Column, endpoint: Column, count: Column) -> Column:
    """Trend message ``{"window_start":"...Z","window_end":"...Z","endpoint":..,"count":N}``."""
    from logtide.functions.times import iso_instant_text

    return F.to_json(
        F.struct(
            iso_instant_text(window_start).alias("window_start"),
            iso_instant_text(window_end).alias("window_end"),
            endpoint.alias("endpoint"),
            count.alias("count"),
        )
    )


def access_event_json(ts_text, method, endpoint, status, response_ms, source_ip) -> Column:
    """An access event back to its six wire fields, in wire order, nulls kept."""
    return F.to_json(
        F.struct(
            ts_text.alias("timestamp"),
            method.alias("metodo"),
            endpoint.alias("endpoint"),
            status.alias("status"),
            response_ms.alias("tempo_resposta_ms"),
            source_ip.alias("ip_origem"),
        ),
        {"ignoreNullFields": "false"},
    )
