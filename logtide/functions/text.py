"""Payload decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Message bytes as UTF-8 text; null when the bytes are null or not valid
    UTF-8 (no replacement characters are produced)."""
    return F.try_validate_utf8(value.cast("string"))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space."""
    return F.regexp_like(text, F.lit(r"^\s*$"))
