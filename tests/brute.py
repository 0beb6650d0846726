"""Plain-Python computations used to check the Spark jobs on small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

MIN = 60_000


def sliding_counts(events, size_min=10):
    """events: iterable of (endpoint, t_ms) -> {(start_min, endpoint): count}."""
    out = Counter()
    for endpoint, t in events:
        m = t // MIN
        for k in range(size_min):
            out[(m - k, endpoint)] += 1
    return out


def watermark_replay(events, size_ms=600_000, delay_ms=30_000):
    """events: list of dicts with arrival order keys 'order', 't', 'endpoint',
    'pos'.  Sequential replay of the per-record rule.  Returns (closed windows
    {(start_min, endpoint): count}, late positions, behind positions,
    {pos: M}, all window totals)."""
    counted = Counter()
    totals = Counter()
    late, behind, seen_max = set(), set(), {}
    m_max = None
    for e in sorted(events, key=lambda e: e["order"]):
        t = e["t"]
        seen_max[e["pos"]] = m_max
        minute = t // MIN
        n_counted = 0
        for k in range(size_ms // MIN):
            start = minute - k
            end_ms = (start * MIN) + size_ms
            totals[(start, e["endpoint"])] += 1
            if m_max is None or end_ms > m_max - delay_ms:
                counted[(start, e["endpoint"])] += 1
                n_counted += 1
        if n_counted == 0:
            late.add(e["pos"])
        if m_max is not None and t < m_max - delay_ms - 1:
            behind.add(e["pos"])
        m_max = t if m_max is None else max(m_max, t)
    closed = {
        key: c for key, c in counted.items() if key[0] * MIN + size_ms <= m_max - delay_ms
    } if m_max is not None else {}
    total_closed = {
        key: c for key, c in totals.items() if key[0] * MIN + size_ms <= m_max - delay_ms
    } if m_max is not None else {}
    return closed, late, behind, seen_max, total_closed


def sessions(events, gap_ms=30 * 60 * 1000):
    """events: (ip, t_us, endpoint) -> set of (ip, start_us, end_us, n, distinct endpoints)."""
    by_ip = defaultdict(list)
    for ip, t, ep in events:
        by_ip[ip].append((t, ep))
    out = set()
    for ip, evs in by_ip.items():
        evs.sort()
        cur = None
        for t, ep in evs:
            if cur is None or t - cur[1] > gap_ms * 1000:
                if cur:
                    out.add((ip, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [t, t, 0, set()]
            cur[1] = t
            cur[2] += 1
            cur[3].add(ep)
        out.add((ip, cur[0], cur[1], cur[2], len(cur[3])))
    return out


def permissive_parse(value: bytes | None):
    """Plain-Python permissive reading of one access message: None when the
    message is not a JSON object, else the typed fields."""
    import datetime as dt
    import json
    import re

    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        if "'" in text and '"' not in text:  # single-quoted object
            try:
                obj = json.loads(text.replace("'", '"'))
            except ValueError:
                return None
        else:
            return None
    if not isinstance(obj, dict):
        return None

    def as_int(v):
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v
        return None

    def as_text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    ts = obj.get("timestamp")
    t = None
    if isinstance(ts, str) and re.fullmatch(
        r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?", ts
    ):
        try:
            parsed = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
            if parsed.tzinfo is None:
                parsed = parsed.replace(tzinfo=dt.timezone.utc)
            t = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            t = None
    return (t, as_text(obj.get("metodo")), as_text(obj.get("endpoint")), as_int(obj.get("status")),
            as_int(obj.get("tempo_resposta_ms")), as_text(obj.get("ip_origem")))


WIRE = {"timestamp", "metodo", "endpoint", "status", "tempo_resposta_ms", "ip_origem"}


def strict_parse(value: bytes | None):
    """Plain-Python strict reading: ('drop', None), ('quarantine', None) or
    ('ok', (t_ms, method, endpoint, status, latency, ip, ts_text))."""
    import datetime as dt
    import json
    import math
    import re

    if value is None:
        return "drop", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "drop", None
    if not isinstance(obj, dict) or set(obj) - WIRE:
        return "drop", None

    def as_int(v):
        if v is None:
            return 0
        if isinstance(v, bool):
            raise ValueError
        if isinstance(v, int):
            n = v
        elif isinstance(v, float):
            n = math.trunc(v)
        elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            n = int(v)
        else:
            raise ValueError
        if not -(2**31) <= n < 2**31:
            raise ValueError
        return n

    def as_text(v):
        if isinstance(v, (dict, list)):
            raise ValueError
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    try:
        status, latency = as_int(obj.get("status")), as_int(obj.get("tempo_resposta_ms"))
        method, ip, ts_text = as_text(obj.get("metodo")), as_text(obj.get("ip_origem")), as_text(obj.get("timestamp"))
    except ValueError:
        return "drop", None
    endpoint = obj.get("endpoint")
    if not isinstance(endpoint, str):
        return "drop", None
    ts = obj.get("timestamp")
    if not isinstance(ts, str) or not re.fullmatch(
        r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})", ts
    ):
        return "quarantine", None
    frac = re.search(r"\.(\d+)", ts)
    base = re.sub(r"\.\d+", "", ts).replace("Z", "+00:00")
    try:
        when = dt.datetime.fromisoformat(base)
    except ValueError:
        return "quarantine", None
    ms = int(when.timestamp()) * 1000 + (int((frac.group(1) + "000")[:3]) if frac else 0)
    return "ok", (ms, method, endpoint, status, latency, ip, ts_text)
