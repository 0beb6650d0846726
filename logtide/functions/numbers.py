"""Rounded metrics.

Spark's ``round`` on a double rounds half up on the double's shortest decimal
form, which is the rounding the published metrics use.  Operation order is
kept as written (``a / b * 100`` is not ``100 * a / b`` after rounding).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round half up to two decimals."""
    return F.round(x, 2)


def pct(part: Column, whole: Column) -> Column:
    """``round(part / whole * 100, 2)``; null when ``whole`` is zero or null."""
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100), 2)


def mean2(total: Column, n: Column) -> Column:
    """Mean from a sum and a count, rounded to two decimals; null when n is 0."""
    return F.round(F.try_divide(total.cast("double"), n.cast("double")), 2)
