"""Event-time parsing and formatting.

All parsers return null instead of failing, so one bad message never stops a
job (Spark 4 runs with ANSI mode on, where ``to_timestamp`` would raise).
Results assume the session zone is UTC (see :func:`logtide.config.use_utc`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 date-time as producers write it: 'T' or space, optional seconds,
#: optional fraction and optional zone; a date alone means midnight.
ISO_DATE_TIME = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)

#: The strict instant form: date, 'T', time with seconds, optional fraction
#: and a mandatory Z or +hh:mm/-hh:mm zone.
ISO_INSTANT_STRICT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

#: Instants of trend records: 'T', optional fraction, optional zone (UTC if absent).
ISO_INSTANT_LENIENT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def _checked(text: Column, pattern: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(pattern)), F.try_to_timestamp(text))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; null for anything else
    (garbage, impossible dates, epoch numbers)."""
    return _checked(text, ISO_DATE_TIME)


def parse_strict_instant(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fraction](Z|±hh:mm)`` to a timestamp, else null."""
    return _checked(text, ISO_INSTANT_STRICT)


def parse_instant(text: Column) -> Column:
    """Trend-record bound: ISO-8601 instant with or without fraction, else null."""
    return _checked(text, ISO_INSTANT_LENIENT)


def epoch_millis(ts: Column) -> Column:
    """Timestamp to whole epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def floor_minute_ms(ms: Column) -> Column:
    """Start of the whole minute holding an epoch-millisecond instant, in minutes."""
    return F.floor(ms / F.lit(60000)).cast("long")


def minutes_to_timestamp(minutes: Column) -> Column:
    """Whole epoch minutes to a timestamp."""
    return F.timestamp_seconds(minutes * F.lit(60))


def window_label(ts: Column) -> Column:
    """Dashboard label such as ``2024-01-01 00:10 UTC``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm 'UTC'")


def iso_instant_text(ts: Column) -> Column:
    """Instant text as ``2026-05-04T00:10:00Z`` (seconds precision, as window
    bounds are whole minutes)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
